"""Parquet storage for outputs and intermediate results on any file system that Spark supports."""
