"""Feature engineering, training, scoring and evaluation jobs for the popularity model."""
