"""Popularity models trained with MLlib, and their evaluation metrics."""
