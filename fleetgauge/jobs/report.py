"""The fleet report: nine standard queries, evaluated as of one timestamp and published together."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.analytics import arrivals, faults, memory, power, thermal, utilization
from fleetgauge.functions.clock import HOUR, to_utc
from fleetgauge.jobs.concurrency import run_concurrently
from fleetgauge.operators.selection import filter_recent
from fleetgauge.operators.series import select_gauges
from fleetgauge.schema import require_metrics_schema
from fleetgauge.session import materialize
from fleetgauge.sources.versioned_table import VersionedTable

FLEET_QUERIES = {
    "ingest_rate": arrivals.ingest_rate,
    "utilization_percentiles": utilization.utilization_percentiles,
    "hottest_gpus": thermal.hottest_gpus,
    "xid_errors": faults.xid_errors,
    "power_draw": power.power_draw,
    "memory_pressure": memory.memory_pressure,
    "underutilized_gpus": utilization.underutilized_gpus,
    "thermal_throttling": thermal.thermal_throttling,
    "recent_samples": arrivals.recent_samples,
}

# These queries read at most the last hour of `_SHARED_GAUGES`, so they share one scan.
_SHARED_SCAN_QUERIES = (
    "utilization_percentiles",
    "hottest_gpus",
    "memory_pressure",
    "underutilized_gpus",
    "thermal_throttling",
)
_SHARED_GAUGES = ("util_pct", "temp_c", "sm_clock_mhz", "used_mib", "free_mib")


def publish_fleet_report(
    metrics: DataFrame, report_dir: str, now: datetime | None = None
) -> DataFrame:
    """Publish each fleet query's result under its name in `report_dir`, replacing the previous one.

    All queries share `now` and the file listing of `metrics`, so they see a consistent snapshot.
    Returns one row per query with the row count of its published result.
    """
    require_metrics_schema(metrics)
    spark, now = metrics.sparkSession, to_utc(now)

    def publish(name: str, df: DataFrame) -> None:
        get_report_table(spark, report_dir, name).replace(FLEET_QUERIES[name](df, now))

    def publish_shared_scan_queries() -> None:
        last_hour_df = select_gauges(filter_recent(metrics, HOUR, now), *_SHARED_GAUGES)
        gauge = F.struct("gauge.value", "gauge.attributes").alias("gauge")
        shared_df = materialize(
            last_hour_df.select("record_id", "time", "date", "name", gauge)
        )
        run_concurrently(
            spark, [partial(publish, name, shared_df) for name in _SHARED_SCAN_QUERIES]
        )

    standalone_jobs = [
        partial(publish, name, metrics)
        for name in FLEET_QUERIES
        if name not in _SHARED_SCAN_QUERIES
    ]
    run_concurrently(spark, [publish_shared_scan_queries, *standalone_jobs])

    row_counts = [
        get_report_table(spark, report_dir, name)
        .read()
        .agg(
            F.lit(query_no).alias("query_no"),
            F.lit(name).alias("query_name"),
            F.lit(now).alias("as_of"),
            F.count("*").alias("row_count"),
        )
        for query_no, name in enumerate(FLEET_QUERIES)
    ]
    return reduce(DataFrame.union, row_counts)


def get_report_table(spark: SparkSession, report_dir: str, name: str) -> VersionedTable:
    """Return the table that holds the latest result of the fleet query `name`."""
    return VersionedTable(spark, f"{report_dir}/{name}")
