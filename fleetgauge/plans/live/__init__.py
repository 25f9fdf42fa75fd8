"""Streaming views, each run over all available data."""
