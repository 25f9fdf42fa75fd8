"""Per-GPU views: pivoted gauges, health scorecard, NVLink throughput and placement history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.memory import memory_usage_ratio
from fleetgauge.analytics.thermal import is_throttled
from fleetgauge.functions.clock import HOUR, MINUTE, seconds_between, time_bucket_start
from fleetgauge.functions.payloads import number_field, point_value
from fleetgauge.operators.measures import aggregate_measures, max_measure
from fleetgauge.operators.percentiles import exact_percentiles
from fleetgauge.operators.selection import (
    filter_by_service,
    filter_recent,
    drop_null_times,
)
from fleetgauge.operators.sequences import consecutive_intervals, aggregate_runs
from fleetgauge.operators.series import (
    aggregate_by_labels,
    gpu_readings,
    pivot_metrics,
    select_gauges,
    aggregate_by_time_bucket,
    with_labels,
)
from fleetgauge.vocabulary import (
    FLEET_SERVICE,
    GAUGES,
    IDLE_THRESHOLD_PCT,
    MEMORY_PRESSURE_RATIO,
)


def pivot_gpu_minutes(metrics: DataFrame, service: str = FLEET_SERVICE) -> DataFrame:
    """Pivot to one row per GPU and minute, with a column for each gauge's maximum finite value."""
    gauge_rows = select_gauges(filter_by_service(metrics, service), *GAUGES)
    return aggregate_by_time_bucket(
        gauge_rows, ["gpu_uuid"], pivot_metrics(*GAUGES)
    ).filter("gpu_uuid IS NOT NULL")


def gpu_scorecard(
    metrics: DataFrame, now: datetime | None = None, lookback: timedelta = HOUR
) -> DataFrame:
    """Return one health summary row per GPU, with its most severe condition as `status`."""
    recent_metrics = filter_recent(metrics, lookback, now)
    gauges = ["util_pct", "temp_c", "sm_clock_mhz", "used_mib", "free_mib", "xid"]
    latest_value_exprs = [
        F.expr(f"max_by({gauge}, time) FILTER (WHERE {gauge} IS NOT NULL) AS {gauge}")
        for gauge in ("temp_c", "used_mib", "free_mib")
    ]
    gpu_stats = exact_percentiles(
        gpu_readings(recent_metrics, *gauges).withColumnRenamed("util_pct", "value"),
        ["gpu_uuid"],
        {"util_p95": 0.95},
        *latest_value_exprs,
        F.max("xid").alias("max_xid"),
        F.count_if(is_throttled()).alias("throttled_scrapes"),
    )
    status = F.expr(f"""
        CASE
            WHEN max_xid > 0 THEN 'faulted'
            WHEN throttled_scrapes > 0 THEN 'throttled'
            WHEN util_p95 < {IDLE_THRESHOLD_PCT} THEN 'idle'
            WHEN memory_share > {MEMORY_PRESSURE_RATIO} THEN 'memory_pressure'
            ELSE 'ok'
        END AS status
    """)
    return gpu_stats.withColumn("memory_share", memory_usage_ratio()).select(
        "gpu_uuid",
        "util_p95",
        "temp_c",
        "max_xid",
        "memory_share",
        "throttled_scrapes",
        status,
    )


def nvlink_throughput(metrics: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Compute NVLink throughput per GPU and hour from a counter reported as a gauge or a sum.

    A decrease is treated as a counter reset to zero. Intervals longer than `max_gap` are excluded
    from both traffic and duration.
    """
    points = drop_null_times(select_gauges(metrics, "nvlink_mb")).select(
        "time",
        point_value().alias("value"),
        number_field("attributes").alias("attributes"),
    )
    samples = with_labels(
        points.filter("value IS NOT NULL"), ["gpu_uuid"], "attributes"
    )
    valid_samples = samples.filter("gpu_uuid IS NOT NULL")
    readings = aggregate_measures(
        valid_samples, ["gpu_uuid", "time"], {"mb": max_measure("value")}
    )
    intervals = consecutive_intervals(
        readings, ["gpu_uuid"], ["mb"], max_gap
    ).withColumns(
        {
            "traffic": F.expr("if(mb < previous.mb, mb, mb - previous.mb)"),
            "length": seconds_between("previous.time", "time"),
        }
    )
    return intervals.groupBy(
        "gpu_uuid", time_bucket_start("time", HOUR).alias("hour")
    ).agg(
        F.expr("sum(traffic) AS megabytes"),
        F.expr("sum(length) AS seconds"),
        F.expr("sum(traffic) / sum(length) AS mb_per_second"),
        F.expr("max(traffic / length) AS peak_mb_per_second"),
        F.expr("count_if(mb < previous.mb) AS resets"),
    )


def gpu_placement_history(metrics: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of GPU placement from labels. Current rows have null `valid_to`."""
    placement_cols = ["host", "gpu_idx", "cloud", "region"]
    observations = aggregate_by_labels(
        drop_null_times(metrics), ["gpu_uuid", *placement_cols], ["time"], {}
    )
    placements = aggregate_measures(
        observations.filter("gpu_uuid IS NOT NULL"),
        ["gpu_uuid", "time"],
        {"place": max_measure(F.struct(*placement_cols))},
    )
    return aggregate_runs(placements, ["gpu_uuid"], ["place"]).selectExpr(
        "gpu_uuid",
        "start_time AS valid_from",
        "next_start AS valid_to",
        "end_time AS last_seen",
        "place.*",
    )
