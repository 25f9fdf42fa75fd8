"""The date-partitioned Parquet metrics table, accessed by path or through the catalog."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.operators.selection import mark_dates_trusted
from fleetgauge.schema import (
    METRIC_COLUMNS,
    VARIANT_METRICS_SCHEMA,
    require_metrics_schema,
    require_schema,
)
from fleetgauge.sources.dated_files import DatePartitionedFiles, partition_date
from fleetgauge.sources.folders import (
    Folder,
    publish_files,
    read_files,
    stage_files,
    stream_files,
)
from fleetgauge.sources.quarantine import REJECTION_COLUMN

# Table name suffix, and the table property that tells writers which schema version is in use.
TABLE_SUFFIX = "_otel_metrics"
VERSION_PROPERTY = "otel.schemaVersion"
SCHEMA_VERSION = "v2"

# Queries select a few metrics over a short time range, so this order lets them skip most of a file.
APPEND_SORT_COLUMNS = ("name", "time")

_CATALOG_NAME_PATTERN = re.compile(r"\w+(\.\w+)*", re.ASCII)
# Markers in the table directory: dates were validated on every append; some row failed validation.
_DATES_CHECKED = "_dates_checked"
_STRAY_DATES = "_stray_dates"


@dataclass(frozen=True)
class MetricsTable:
    """A handle to a metrics table. Constructing a handle performs no I/O.

    Attributes:
        location: The table's root directory.
        schema: `VARIANT_METRICS_SCHEMA` or `TEXT_METRICS_SCHEMA`. Mismatched writes are rejected.
        name: The table's name in the catalog, if it has one.
    """

    spark: SparkSession
    location: str
    schema: StructType = field(
        default_factory=lambda: VARIANT_METRICS_SCHEMA, repr=False
    )
    name: str | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType = VARIANT_METRICS_SCHEMA,
    ) -> Self:
        """Create an empty table at `location`, or open the existing one if its schema matches."""
        table = cls(spark, location, schema)
        if not table._start_if_empty():
            require_schema(table._as_stored(), schema)
        return table

    @classmethod
    def provision(
        cls,
        spark: SparkSession,
        namespace: str,
        prefix: str,
        location: str | None = None,
    ) -> Self:
        """Create `<namespace>.<prefix>_otel_metrics` and its namespace if they do not exist.

        `location` is the storage path for a new namespace and defaults to the Spark warehouse.
        """
        name = f"{namespace}.{prefix}{TABLE_SUFFIX}"
        if not _CATALOG_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"Not a valid table name: {name!r}")
        location_clause = (
            f"LOCATION {_sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} {location_clause}")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({VARIANT_METRICS_SCHEMA.toDDL()})
            USING parquet PARTITIONED BY (date)
            TBLPROPERTIES ('{VERSION_PROPERTY}' = '{SCHEMA_VERSION}')
        """)
        table = cls.named(spark, name)
        table._start_if_empty()
        return table

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Self:
        """Open the catalog table `name`, validating that it has a metrics schema."""
        schema = require_metrics_schema(spark.table(name))
        details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
        return cls(
            spark,
            details.filter("col_name = 'Location'").first().data_type,
            schema,
            name,
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Open the table at `location`, validating the schema of its files."""
        return cls(
            spark, location, require_metrics_schema(cls(spark, location)._as_stored())
        )

    def files(self) -> DatePartitionedFiles:
        """Return the table's files, for jobs that rewrite date partitions."""
        return DatePartitionedFiles(self.spark, self.location, self.schema)

    def read(self) -> DataFrame:
        """Read all rows, with columns in schema order.

        Lookback queries use partition pruning unless a row with an incorrect date was appended.
        """
        if self.name is None or self.files().is_rewritten():
            rows = self.files().read()
        else:
            self.spark.catalog.refreshTable(self.name)
            rows = self.spark.table(self.name).selectExpr(*METRIC_COLUMNS)
        return mark_dates_trusted(rows) if self._has_right_dates() else rows

    def stream(self, max_files_per_batch: int = 1000) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        # Spark moves the partition column to the end, but only after discovering a partition.
        # Declaring it last keeps the column order stable for a stream started on an empty table.
        storage_schema = StructType(
            sorted(self.schema, key=lambda column: column.name == "date")
        )
        rows = stream_files(
            self.spark, self.location, storage_schema, "parquet", max_files_per_batch
        )
        return rows.selectExpr(*METRIC_COLUMNS)

    def append(self, rows: DataFrame, once: str | None = None) -> None:
        """Append `rows`, matching columns by name. `once` is an optional idempotency token."""
        self.publish(self.stage(rows, once))

    def stage(
        self,
        rows: DataFrame,
        once: str | None = None,
        order: Sequence[str] = APPEND_SORT_COLUMNS,
    ) -> str:
        """Write `rows` to a staging directory hidden from readers and return its path."""
        require_schema(rows, self.schema)
        sorted_rows = rows.selectExpr(*METRIC_COLUMNS).sortWithinPartitions(
            "date", *order
        )
        return stage_files(sorted_rows, self.location, ["date"], once)

    def publish(self, staged: str, validated: bool = False) -> None:
        """Idempotently move staged files into the table. `validated` skips date validation."""
        partitions = Folder(self.spark, staged).partitions()
        if partitions and not validated and self._has_right_dates():
            rows = read_files(self.spark, staged, self.schema).filter(
                "time IS NOT NULL"
            )
            if not rows.filter("date IS DISTINCT FROM to_date(time)").isEmpty():
                self.files().folder().create(_STRAY_DATES)
        publish_files(self.spark, staged, self.location)
        if partitions and self.name is not None:
            date_literals = (
                f"'{day}'" if day else "NULL" for day in map(partition_date, partitions)
            )
            partition_specs = " ".join(
                f"PARTITION (date = {day})" for day in date_literals
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )

    def _as_stored(self) -> DataFrame:
        return self.spark.read.parquet(self.files().schema_source()).drop(
            REJECTION_COLUMN
        )

    def _start_if_empty(self) -> bool:
        folder = self.files().folder()
        folder.create()
        entries = folder.children()
        if is_empty := all(entry.startswith(("_", ".")) for entry in entries):
            folder.create(_DATES_CHECKED)
        return is_empty

    def _has_right_dates(self) -> bool:
        folder = self.files().folder()
        return folder.exists(_DATES_CHECKED) and not folder.exists(_STRAY_DATES)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
