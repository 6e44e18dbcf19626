"""Bronze, silver and gold models built on the stored tables, with their maintenance and data quality checks."""
