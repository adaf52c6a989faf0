"""Loyalty member jobs: customer value, purchase behavior and data privacy."""
