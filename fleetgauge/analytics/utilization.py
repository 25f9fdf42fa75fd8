"""Fleet utilization statistics and detection of underutilized GPUs and idle hosts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import HOUR, MINUTE, to_micros, time_bucket_start
from fleetgauge.functions.payloads import is_finite
from fleetgauge.operators.measures import (
    Measures,
    aggregate_measures,
    max_measure,
    min_measure,
    merge_aggregates,
    row_count,
    total,
)
from fleetgauge.operators.percentiles import exact_percentiles
from fleetgauge.operators.selection import filter_recent, drop_null_times
from fleetgauge.operators.series import (
    GAUGE_VALUE,
    aggregate_by_labels,
    gauge_samples,
    gauge_value,
    select_gauges,
)
from fleetgauge.vocabulary import IDLE_THRESHOLD_PCT

REGION_KEYS = ("cloud", "region")
GPU_LOCATION_KEYS = ("cloud", "region", "host", "gpu_uuid")
UTIL_PERCENTILES = {"util_p50_pct": 0.5, "util_p95_pct": 0.95, "util_p99_pct": 0.99}


def utilization_percentiles(
    metrics: DataFrame, now: datetime | None = None, lookback: timedelta = HOUR
) -> DataFrame:
    """Compute the exact median, p95 and p99 of all utilization samples per cloud and region."""
    rows = select_gauges(filter_recent(metrics, lookback, now), "util_pct")
    value_counts = aggregate_measures(
        gauge_samples(rows, REGION_KEYS), [*REGION_KEYS, "value"], {"n": row_count()}
    )
    sample_count = F.sum("n").alias("samples")
    return exact_percentiles(
        value_counts, REGION_KEYS, UTIL_PERCENTILES, sample_count, weight="n"
    ).orderBy(*REGION_KEYS)


def underutilized_gpus(
    metrics: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = HOUR,
    threshold: float = IDLE_THRESHOLD_PCT,
) -> DataFrame:
    """Find GPUs whose p95 utilization is below `threshold`, lowest average utilization first.

    A GPU can qualify with a single sample.
    """
    rows = select_gauges(filter_recent(metrics, lookback, now), "util_pct")
    level_stats = aggregate_by_labels(
        with_utilization_level(rows, threshold),
        GPU_LOCATION_KEYS,
        ["level"],
        level_aggregates(),
    )
    return filter_p95_below_threshold(
        level_stats, GPU_LOCATION_KEYS, threshold
    ).orderBy("util_avg")


def with_utilization_level(
    metrics: DataFrame, threshold: float, value_expr: str = GAUGE_VALUE
) -> DataFrame:
    """Add a `level` column holding the row's utilization capped at `threshold`.

    A percentile below the threshold depends only on the count and minimum of the higher samples.
    A busy GPU can therefore be aggregated to one row before the shuffle with no loss of accuracy.
    """
    util = gauge_value("util_pct", value_expr)
    return metrics.withColumn(
        "level", F.when(util >= threshold, threshold).otherwise(util)
    )


def level_aggregates(value_expr: str = GAUGE_VALUE) -> Measures:
    """Return the per-level aggregates required by `filter_p95_below_threshold`."""
    util = gauge_value("util_pct", value_expr)
    return {"value": min_measure(util), "level_sum": total(util), "rows": row_count()}


def filter_p95_below_threshold(
    level_stats: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return groups whose p95 is below `threshold`, given `level_aggregates` per group and level."""
    return exact_percentiles(
        level_stats,
        keys,
        {"util_p95": 0.95},
        F.expr(
            "sum(level_sum) / sum(rows) FILTER (WHERE value IS NOT NULL) AS util_avg"
        ),
        F.sum("rows").alias("samples"),
        weight="rows",
    ).filter(F.col("util_p95") < threshold)


def idle_hosts(
    metrics: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = HOUR,
    threshold: float = IDLE_THRESHOLD_PCT,
) -> DataFrame:
    """Find hosts whose GPUs were all underutilized, with the watts that releasing them would save.

    A GPU that reported power but no utilization is not known to be idle, so its host is excluded.
    Rows without a finite value are ignored entirely and do not add to the host's GPU count.
    """
    host_keys = (*REGION_KEYS, "host")
    gpu_keys = (*host_keys, "gpu_idx", "gpu_uuid")
    finite_rows = filter_recent(metrics, lookback, now).filter(is_finite(GAUGE_VALUE))
    rows = select_gauges(finite_rows, "util_pct", "power_w")
    power = gauge_value("power_w")
    measures = {
        **level_aggregates(),
        "power_sum": total(power),
        "power_rows": total(F.when(power.isNotNull(), 1)),
    }
    level_stats = aggregate_by_labels(
        with_utilization_level(rows, threshold), gpu_keys, ["level"], measures
    )
    gpu_stats = exact_percentiles(
        level_stats.filter("host IS NOT NULL"),
        gpu_keys,
        {"util_p95": 0.95},
        F.expr("sum(power_sum) / sum(power_rows) AS watts"),
        weight="rows",
    )
    host_stats = gpu_stats.groupBy(*host_keys).agg(
        F.count("*").alias("gpus"),
        F.max("util_p95").alias("max_util_p95"),
        F.sum("watts").alias("watts"),
        F.count_if(F.col("util_p95") < threshold).alias("idle_gpus"),
    )
    return host_stats.filter("idle_gpus = gpus").drop("idle_gpus")


def fleet_utilization_rollup(metrics: DataFrame) -> DataFrame:
    """Utilization of the whole fleet and of every cloud, region and host.

    `level` tells a subtotal from the group of rows that lack a label.
    """
    rows = select_gauges(metrics, "util_pct")
    samples = gauge_samples(rows, GPU_LOCATION_KEYS).filter("value IS NOT NULL")
    value_counts = aggregate_measures(
        samples, [*GPU_LOCATION_KEYS, "value"], {"n": row_count()}
    )
    rollup_expr = """stack(4,
        'fleet', NULL, NULL, NULL,
        'cloud', cloud, NULL, NULL,
        'region', cloud, region, NULL,
        'host', cloud, region, host
    ) AS (level, cloud, region, host)"""
    # Ensure the fleet-level row exists even when there are no samples.
    placeholder_row = metrics.sparkSession.sql("SELECT 'fleet' AS level, 0L AS n")
    return exact_percentiles(
        value_counts.selectExpr(rollup_expr, "gpu_uuid", "value", "n").unionByName(
            placeholder_row, True
        ),
        ["level", *REGION_KEYS, "host"],
        {"util_p95": 0.95},
        F.sum("n").alias("samples"),
        F.count_distinct("gpu_uuid").alias("gpus"),
        F.expr("sum(value * n) / sum(n) AS util_avg"),
        weight="n",
    ).select("level", *REGION_KEYS, "host", "samples", "gpus", "util_avg", "util_p95")


def resample_utilization(
    metrics: DataFrame, step: timedelta = MINUTE, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Resample each GPU's utilization to a `step` grid, forward-filling for up to `max_age`."""
    rows = drop_null_times(select_gauges(metrics, "util_pct")).filter(
        gauge_value("util_pct").isNotNull()
    )
    measures = {
        "reading": max_measure(
            F.struct("time", gauge_value("util_pct").alias("util_pct"))
        )
    }
    aligned = rows.withColumn("grid_time", _ceil_to_step("time", step))
    latest_per_step = aggregate_by_labels(
        aligned, ["gpu_uuid"], ["grid_time"], measures
    )
    latest_per_step = latest_per_step.filter("gpu_uuid IS NOT NULL")
    # Explode each reading to the few grid times it can fill, then keep the latest per grid time.
    grid_times = F.sequence("grid_time", F.col("grid_time") + max_age, F.lit(step))
    candidates = latest_per_step.withColumn("grid_time", F.explode(grid_times))
    candidates = candidates.filter(
        F.col("grid_time") <= F.col("reading.time") + max_age
    )
    return merge_aggregates(candidates, ["gpu_uuid", "grid_time"], measures).selectExpr(
        "gpu_uuid", "grid_time", "reading.util_pct", "reading.time AS reading_time"
    )


def _ceil_to_step(time_col: str, step: timedelta) -> Column:
    return time_bucket_start(
        f"timestamp_micros(unix_micros({time_col}) + {to_micros(step) - 1})", step
    )
