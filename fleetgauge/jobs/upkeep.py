"""Metrics table maintenance jobs: validation, clustering, compaction, retention and backfill."""

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.feeds import deduplicate_records
from fleetgauge.operators.screening import prefilter_by_keys
from fleetgauge.operators.validation import validate_metrics
from fleetgauge.schema import METRIC_COLUMNS, require_schema
from fleetgauge.session import ROWS_PER_TASK, materialize, small_tasks
from fleetgauge.sources.folders import append_files
from fleetgauge.sources.metrics_table import MetricsTable
from fleetgauge.sources.versioned_table import VersionedTable

# Each file is sorted by a single task, so a larger file would spill to disk.
ROWS_PER_FILE = ROWS_PER_TASK

# name and record_id are only tiebreakers, for when the whole fleet is scraped at one timestamp.
_CLUSTER_ORDER = ("time", "service_name", "name", "record_id")


def validate_and_load(
    metrics: DataFrame, table: MetricsTable, rejects_location: str
) -> None:
    """Append valid rows to `table`; write full rejected rows and reasons to `rejects_location`."""
    require_schema(metrics, table.schema)
    valid_df, rejected_df = validate_metrics(metrics)
    table.append(valid_df)
    append_files(rejected_df, rejects_location)


def cluster_metrics(
    metrics: DataFrame, target: MetricsTable, ranges: int | None = None
) -> None:
    """Write the rows to `target` clustered by time and service, to enable file skipping.

    `ranges` is the number of equal-sized range partitions. The default is high enough for each
    partition to sort in memory, and keeps file sizes stable as the table grows.
    """
    parallelism = metrics.sparkSession.sparkContext.defaultParallelism
    partitioned_df = _repartition_by_cluster_range(
        metrics, ranges or max(math.ceil(metrics.count() / ROWS_PER_TASK), parallelism)
    )
    target.publish(target.stage(partitioned_df, order=_CLUSTER_ORDER))


def compact_metrics(
    table: MetricsTable, first: date, last: date, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the date partitions from `first` to `last`, clustering by time and service.

    Concurrent appends are safe. Partitions with no appends since their last compaction are skipped.
    """
    commit = prepare_compaction(table, first, last, rows_per_file)
    commit()


def prepare_compaction(
    table: MetricsTable, first: date, last: date, rows_per_file: int = ROWS_PER_FILE
) -> Callable[[], None]:
    """Stage the output of `compact_metrics` and return a callback that commits it atomically."""
    snapshot = table.files().snapshot(
        lambda day: day is not None and first <= day <= last
    )
    to_compact = snapshot.dates_with_appends()
    if not to_compact.files:
        return lambda: None
    df = to_compact.read()
    partitioned_df = _repartition_by_cluster_range(
        df, math.ceil(max(df.count(), 1) / rows_per_file)
    )
    return to_compact.prepare_replacement(
        partitioned_df.sortWithinPartitions("date", *_CLUSTER_ORDER)
    )


def expire_metrics(table: MetricsTable, archive: MetricsTable, cutoff: date) -> None:
    """Move rows whose `date` and `time` are both before `cutoff` to `archive`.

    If one column is null, the other is used; if both are null, the row is kept. Rows are removed
    from `table` in one atomic commit that also records their staging location, so a rerun
    completes an interrupted move.
    """
    for staged in table.files().handovers():
        archive.publish(staged)
    is_expired = (F.greatest("date", F.to_date("time")) < cutoff).eqNullSafe(True)
    to_rewrite = (
        table.files()
        .snapshot(lambda day: day is None or day < cutoff)
        .dates_with(is_expired)
    )
    if not to_rewrite.files:
        return
    df = to_rewrite.read()
    staged = archive.stage(df.filter(is_expired))
    commit = to_rewrite.prepare_replacement(df.filter(~is_expired), handover=staged)
    commit()
    archive.publish(staged)


def merge_late_feed(
    table: MetricsTable, feed: DataFrame, unmatched_table: VersionedTable
) -> DataFrame:
    """Append the records in `feed` whose ID is not in `table`, and return the inserted rows.

    The merge is insert-only and idempotent: new records are identified against the table itself,
    so a rerun after a failure inserts only the remainder. Rows with a null ID cannot be matched
    and overwrite the contents of `unmatched_table`.
    """
    require_schema(feed, table.schema)
    # Prefilter to the feed's IDs to avoid shuffling the whole table in the join.
    existing_ids_df = prefilter_by_keys(
        table.read().select("record_id"), ["record_id"], feed
    ).distinct()
    # Materialize first, because the append modifies the table these rows are derived from.
    with small_tasks(feed.sparkSession):
        new_records_df = materialize(
            deduplicate_records(feed).join(existing_ids_df, "record_id", "anti")
        )
    table.append(new_records_df)
    unmatched_table.replace(feed.filter("record_id IS NULL"))
    return new_records_df


def column_profile(metrics: DataFrame) -> DataFrame:
    """Return the total and non-null row counts for each metrics column, in schema order."""
    count_exprs = ", ".join(f"count_if({name} IS NOT NULL)" for name in METRIC_COLUMNS)
    counts_df = metrics.selectExpr(
        "count(*) AS row_count", f"array({count_exprs}) AS filled"
    )
    return counts_df.selectExpr(
        "row_count", "posexplode(filled) AS (index, filled_rows)"
    ).select(
        F.expr("index + 1 AS position"),
        F.get(F.lit(list(METRIC_COLUMNS)), "index").alias("column_name"),
        "row_count",
        "filled_rows",
    )


def _repartition_by_cluster_range(metrics: DataFrame, ranges: int) -> DataFrame:
    # Rows from the same resource are nearly identical, so presorting improves shuffle compression.
    hashed_df = metrics.withColumn(
        "_sender", F.xxhash64(F.col("resource.attributes").cast("string"))
    )
    sorted_df = hashed_df.sortWithinPartitions("_sender", "name", "time").drop(
        "_sender"
    )
    # Salt with the source partition ID so that identical rows can be split across files.
    salted_df = sorted_df.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(
        ranges, "date", *_CLUSTER_ORDER, "_origin"
    ).drop("_origin")
