"""Generic DataFrame operators, independent of the incident and childcare domains."""
