"""Jobs that load, validate and maintain the stored tables."""
