"""Joins, window functions and graph algorithms that handle heavily skewed keys."""
