"""Queries on series, labels, counters and distributions across all services."""
