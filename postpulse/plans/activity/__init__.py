"""Jobs that analyse engagement by user and over time."""
