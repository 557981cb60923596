"""Jobs that run the end-to-end analysis."""
