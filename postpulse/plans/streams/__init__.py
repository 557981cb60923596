"""Entry points for running the streaming jobs over stored tables."""
