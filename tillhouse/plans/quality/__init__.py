"""Data quality jobs: detect, measure and quarantine invalid data."""
