"""Readers, decoders and writers for telemetry formats and tables."""
