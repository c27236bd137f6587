"""Data sinks. Every write can be retried after a failure without duplicating or losing rows."""
