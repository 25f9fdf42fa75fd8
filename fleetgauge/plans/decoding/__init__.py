"""Queries that decode the raw feeds without validating them."""
