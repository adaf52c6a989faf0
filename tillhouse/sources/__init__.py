"""Table sources and sinks: datasets, the landing zone, the data lake and SQL databases."""
