"""DataFrame transformations shared across jobs and designed to handle key skew."""
