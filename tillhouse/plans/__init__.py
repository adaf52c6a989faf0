"""Batch jobs grouped by domain. Each job takes a SparkSession and a dataset directory and returns a DataFrame."""
