"""Sales analysis by article, store, time and basket."""
