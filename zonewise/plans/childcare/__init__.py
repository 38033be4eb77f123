"""Jobs that analyse childcare demand."""
