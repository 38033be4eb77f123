"""Column expressions: text, addresses, calendar, geometry, projection and verdicts."""
