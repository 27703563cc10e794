"""Batch jobs. Each takes a SparkSession and a source directory, and returns its result as a DataFrame."""
