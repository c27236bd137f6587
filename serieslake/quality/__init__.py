"""Data quality checks and reports for the registry, bronze files, service and series data."""
