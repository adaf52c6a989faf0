"""Jobs that refine data through the bronze, silver and gold zones and merge deliveries into existing tables."""
