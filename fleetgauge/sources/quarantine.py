"""Quarantine table for rejected records, with enough context to trace the sender and replay."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fleetgauge.schema import INT, LONG, STRING, TIMESTAMP, struct_schema
from fleetgauge.sources.dated_files import DatePartitionedFiles

REJECTS_SCHEMA = struct_schema(
    reject_reason=STRING,
    feed=STRING,
    document_id=LONG,
    position=INT,
    collector_id=LONG,
    arrived_at=TIMESTAMP,
    instance=STRING,
    table_name=STRING,
    service_name=STRING,
    name=STRING,
    metric_type=STRING,
    content=STRING,
    arrival_date=DateType(),
)

# Accepted and rejected rows come from a single write, so all their files have this column. It holds
# a `REJECTS_SCHEMA` struct in the quarantine table and is null in a metrics table.
REJECTION_COLUMN = "rejection"


def rejection_struct(**columns: str) -> Column:
    """Build a `REJECTS_SCHEMA` struct from SQL expressions. Omitted fields are null."""
    field_exprs = columns | {"arrival_date": columns["arrived_at"]}
    values_sql = ", ".join(
        field_exprs.get(name, "NULL") for name in REJECTS_SCHEMA.fieldNames()
    )
    return F.expr(f"cast(struct({values_sql}) AS {REJECTS_SCHEMA.simpleString()})")


@dataclass(frozen=True)
class Quarantine:
    """A table of `REJECTS_SCHEMA` records, shared by the scrape and OTLP feeds.

    `document_id` is the scrape or request ID, `position` is the line or datapoint number (null if
    the entire document was rejected) and `content` is the rejected text.
    """

    spark: SparkSession
    location: str

    def files(self) -> DatePartitionedFiles:
        """Return the underlying files, which store `REJECTION_COLUMN` by arrival `date` partition."""
        storage_schema = struct_schema(
            **{REJECTION_COLUMN: REJECTS_SCHEMA}, date=DateType()
        )
        return DatePartitionedFiles(self.spark, self.location, storage_schema)

    def read(self) -> DataFrame:
        """Read all rejected records that have not since been successfully replayed."""
        rejects = self.files().read().select(f"{REJECTION_COLUMN}.*", "date")
        return rejects.withColumn("arrival_date", F.col("date")).drop("date")
