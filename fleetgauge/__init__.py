"""GPU fleet telemetry on Spark: ingestion, table maintenance, analytics and streaming views."""

from fleetgauge.session import configure, create_session
from fleetgauge.sources.metrics_table import MetricsTable

__all__ = ["MetricsTable", "configure", "create_session"]
