"""Jobs of the warehouse: bronze loads, silver builds, checks and reports."""
