"""Machine learning jobs.

Each prediction job trains only on an earlier period, writes predictions for a later period to the gold
zone, and records evaluation metrics in the audit zone.
"""
