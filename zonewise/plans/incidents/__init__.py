"""Jobs that process municipal guard incidents."""
