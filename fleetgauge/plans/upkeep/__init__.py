"""Metrics table maintenance: provisioning, validation, rewrites, merges and rollups."""
