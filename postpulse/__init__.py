"""Engagement statistics and popularity prediction for social posts, on Apache Spark."""

__version__ = "0.1.0"
