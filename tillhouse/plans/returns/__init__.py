"""Analysis of returns against their original sales."""
