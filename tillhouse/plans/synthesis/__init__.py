"""Synthetic test data: valid tables of any size, and injected anomalies that the other jobs must handle."""
