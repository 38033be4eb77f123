"""Jobs that load, validate and repair boundary polygons."""
