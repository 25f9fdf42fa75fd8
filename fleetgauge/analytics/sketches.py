"""Approximate aggregations using mergeable sketches, with bounded memory per group."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.utilization import REGION_KEYS, UTIL_PERCENTILES
from fleetgauge.functions.attributes import get_attribute, canonical_json
from fleetgauge.functions.clock import HOUR, time_bucket_start
from fleetgauge.functions.payloads import point_attributes
from fleetgauge.operators.selection import filter_recent, drop_null_times
from fleetgauge.operators.series import gauge_samples, select_gauges
from fleetgauge.schema import has_variant_attributes
from fleetgauge.session import materialize, small_tasks
from fleetgauge.vocabulary import LABELS

# Sketch size parameters and their error bounds.
_PERCENTILE_ACCURACY = 1000  # rank error of at most 0.1%
_KLL_SIZE = 1024  # rank error of about 0.3% at 99% confidence
_HLL_BITS = 14  # standard error of 0.8%


def approx_utilization_percentiles(
    metrics: DataFrame, now: datetime | None = None, lookback: timedelta = HOUR
) -> DataFrame:
    """Approximate `utilization_percentiles` in one pass, with bounded memory for any input."""
    samples = gauge_samples(
        select_gauges(filter_recent(metrics, lookback, now), "util_pct"), REGION_KEYS
    )
    estimates = F.percentile_approx(
        "value", list(UTIL_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return samples.groupBy(*REGION_KEYS).agg(
        *(estimates[index].alias(name) for index, name in enumerate(UTIL_PERCENTILES)),
        F.count("*").alias("samples"),
    )


def hourly_temperature_summaries(metrics: DataFrame) -> DataFrame:
    """Compute the sample count, maximum temperature and a KLL sketch per GPU model and hour."""
    samples = gauge_samples(
        drop_null_times(select_gauges(metrics, "temp_c")), ["model_name"]
    )
    group_keys = [
        F.col("model_name").alias("model"),
        time_bucket_start("time", HOUR).alias("hour"),
    ]
    return (
        samples.filter("value IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("samples"),
            F.max("value").alias("max_temp_c"),
            F.kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch"),
        )
    )


def daily_temperature(hourly_summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries into the daily median, p95 and maximum temperature per GPU model."""
    daily_summaries = hourly_summaries.groupBy(
        "model", F.to_date("hour").alias("date")
    ).agg(
        F.count_distinct("hour").alias("hours"),
        F.sum("samples").alias("samples"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    return daily_summaries.select(
        "*",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("temp_p50_c"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("temp_p95_c"),
    ).drop("sketch")


def approx_active_series(metrics: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and GPUs per service and hour.

    Attribute parsing dominates the cost, so it runs once per label set instead of once per row.
    """
    label_sets = _aggregate_label_sets(drop_null_times(metrics)).withColumns(
        {
            "sender": canonical_json("sender"),
            "labels": canonical_json("labels"),
            "gpu_uuid": F.when(
                F.col("is_gauge"), get_attribute("labels", LABELS["gpu_uuid"])
            ),
        }
    )
    sketch_inputs = {
        "series": F.xxhash64(
            F.isnull("metric.name"), "metric.name", "sender", "labels"
        ),
        # The HLL sketch ignores empty strings, so prefix each UUID with a character.
        "gpus": F.concat(F.lit("="), "gpu_uuid"),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(name, _HLL_BITS)).alias(name)
        for name in sketch_inputs
    ]
    series = label_sets.selectExpr("*", "posexplode(metrics) AS (index, metric)")
    by_service_hour = series.withColumns(sketch_inputs).groupBy("service_name", "hour")
    row_count = F.expr("sum(if(index = 0, row_count, 0)) AS row_count")
    with small_tasks(metrics.sparkSession):
        return materialize(by_service_hour.agg(row_count, *estimates))


def approx_heavy_hitter_hosts(metrics: DataFrame, share: float = 0.01) -> DataFrame:
    """Find host names that account for more than `share` of the rows with a non-null host.

    Uses a frequent-items sketch. The count error is at most a tenth of `share`, so hosts just
    below the threshold may also be returned.
    """
    cutoff = 0.8 * share
    num_candidates = math.ceil(1 / cutoff)
    max_items_tracked = math.ceil(40 / share)
    hosts = gauge_samples(metrics, ["host"]).filter("host IS NOT NULL")
    sketch = hosts.agg(
        F.expr(
            f"approx_top_k(host, {num_candidates}, {max_items_tracked}) AS frequent"
        ),
        F.count("*").alias("total_rows"),
    )
    top_hosts = sketch.selectExpr(
        "inline(frequent) AS (host, estimated_rows)", "total_rows"
    )
    return top_hosts.filter(F.col("estimated_rows") >= cutoff * F.col("total_rows"))


def _aggregate_label_sets(metrics: DataFrame) -> DataFrame:
    """Collect the `metrics` and `row_count` for each service, hour and unparsed attribute set.

    Rows are aggregated only within their input partition, so group size does not grow with the
    table. VARIANT attributes need no parsing, so those rows are not aggregated.
    """
    group_keys = {
        "service_name": F.col("service_name"),
        "hour": time_bucket_start("time", HOUR),
        "is_gauge": F.isnotnull("gauge"),
        "sender": F.col("resource.attributes"),
        "labels": point_attributes(),
    }
    rows = metrics.withColumns(group_keys).select(
        *group_keys, F.struct("name").alias("metric")
    )
    if has_variant_attributes(metrics):
        return rows.selectExpr(
            *group_keys, "array(metric) AS metrics", "1L AS row_count"
        )
    # Use the hash as the first grouping key to make sort comparisons cheap.
    prefix_keys = {"_hash": F.xxhash64(*group_keys), "_origin": F.spark_partition_id()}
    grouped = rows.withColumns(prefix_keys).groupBy(*prefix_keys, *group_keys)
    return grouped.agg(
        F.collect_set("metric").alias("metrics"), F.count("*").alias("row_count")
    )
