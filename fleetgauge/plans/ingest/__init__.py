"""Batch and streaming ingestion, routing and forwarding of the raw feeds."""
