"""Structured Streaming jobs: continuous ingest, deduplication and live views."""
