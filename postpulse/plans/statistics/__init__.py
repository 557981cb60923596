"""Descriptive statistics and hypothesis testing jobs for likes and comments per post."""
