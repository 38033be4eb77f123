"""Jobs that clean, locate, grade and repair addresses."""
