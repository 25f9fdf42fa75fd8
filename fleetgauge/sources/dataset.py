"""Access to a fleet's tables, stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schema
from fleetgauge.session import TUNING_SETTINGS, configure
from fleetgauge.sources.folders import Folder, read_files, stream_files
from fleetgauge.sources.metrics_table import MetricsTable

TABLE_SCHEMAS = {
    "otel_metrics": schema.TEXT_METRICS_SCHEMA,
    "replica_metrics": schema.TEXT_METRICS_SCHEMA,
    "scrapes": schema.SCRAPES_SCHEMA,
    "scrape_targets": schema.SCRAPE_TARGETS_SCHEMA,
    "otlp_requests": schema.OTLP_REQUESTS_SCHEMA,
    "collectors": schema.COLLECTORS_SCHEMA,
    "gpu_snapshots": schema.GPU_SNAPSHOTS_SCHEMA,
}

# Record IDs are hex strings, which zstd compresses by half and the default codec cannot compress.
_DATASET_SETTINGS = TUNING_SETTINGS | {"spark.sql.parquet.compression.codec": "zstd"}


class Dataset:
    """A directory with a `<table>.parquet` file or subdirectory per table in `TABLE_SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark, _DATASET_SETTINGS)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_files(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream with its declared schema."""
        return stream_files(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def metrics(self, table: str = "otel_metrics") -> DataFrame:
        """Read a metrics table in its stored encoding."""
        return self.metrics_table(table).read()

    def checked_metrics(self, table: str = "otel_metrics") -> DataFrame:
        """Read a metrics table like `metrics`, but always validate the stored schema first."""
        return MetricsTable.at(self.spark, self.path(table)).read()

    def metrics_table(self, table: str = "otel_metrics") -> MetricsTable:
        """Return a handle to a metrics table.

        A directory may have been written by ingestion, so its encoding is inferred. A single file
        comes from an external system and uses the declared schema, avoiding a schema inference job.
        """
        if Folder(self.spark, self.path(table)).is_file():
            return MetricsTable(self.spark, self.path(table), TABLE_SCHEMAS[table])
        return MetricsTable.at(self.spark, self.path(table))
