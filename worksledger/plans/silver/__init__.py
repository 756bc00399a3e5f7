"""Bronze to Silver: conformed tables, each with a unique key, and their data quality checks."""
