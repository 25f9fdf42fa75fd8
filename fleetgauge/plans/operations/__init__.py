"""Operational queries on power, faults, temperature, utilization and data delivery."""
