"""Batch jobs that load series from the source service through bronze and silver into the relational target."""
