"""Batch jobs. Each takes a SparkSession and the location of the source tables and returns a DataFrame."""
