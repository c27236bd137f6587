"""Data sources: input tables, the registry, the series service and document directories."""
