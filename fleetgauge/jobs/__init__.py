"""Batch jobs that write tables: ingestion, export, maintenance and report publishing."""
