"""A retail data platform on PySpark: synthetic data, ingestion, lake transformations, quality checks and analytics."""
