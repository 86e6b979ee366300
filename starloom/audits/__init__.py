"""Read-only data quality checks. Each takes a folder of raw exports or a warehouse."""
