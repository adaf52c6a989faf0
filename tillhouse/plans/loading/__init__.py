"""Jobs that move tables between files, SQL databases and the lake, and verify that no data was lost."""
