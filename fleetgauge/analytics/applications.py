"""Queries over application counters, histograms and exemplars sent alongside the GPU gauges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.attributes import attributes_digest
from fleetgauge.functions.clock import HOUR, time_bucket_start
from fleetgauge.functions.payloads import (
    all_exemplars,
    is_histogram_consistent,
    is_finite,
    payload_kind,
)
from fleetgauge.operators.measures import aggregate_measures, max_measure
from fleetgauge.operators.ranking import top_per_group
from fleetgauge.operators.selection import drop_null_times
from fleetgauge.operators.sequences import with_previous

METRIC_KEYS = ("service_name", "name")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def counter_increase(metrics: DataFrame) -> DataFrame:
    """Compute the hourly increase of each monotonic counter (delta or cumulative) per service.

    A cumulative series is treated as reset when its value decreases or its start time changes.
    The full value after the reset then counts as the increase.
    """
    counters = drop_null_times(metrics).filter(
        is_finite("sum.value") & F.col("sum.is_monotonic")
    )
    samples = _with_series_id(counters, "sum").selectExpr(
        *METRIC_KEYS,
        "is_delta",
        "series_id",
        "time",
        "sum.value",
        "start_time_unix_nano AS start",
    )
    series_keys = [*METRIC_KEYS, "is_delta", "series_id"]
    points = aggregate_measures(
        samples,
        [*series_keys, "time"],
        {"point": max_measure(F.struct("value", "start"))},
    )
    lagged = with_previous(
        points.select(*series_keys, "time", "point.*"), series_keys, ["value", "start"]
    )
    is_reset = "NOT is_delta AND (value < previous.value OR start != previous.start)"
    increase = (
        f"if(is_delta OR ({is_reset}), value, coalesce(value - previous.value, 0))"
    )
    return lagged.groupBy(
        *METRIC_KEYS, time_bucket_start("time", HOUR).alias("hour")
    ).agg(
        F.expr(f"sum({increase}) AS increase"),
        F.expr("count(*) AS points"),
        F.expr(f"count_if({is_reset}) AS resets"),
    )


def histogram_quantiles(
    metrics: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles per service, metric and bucket layout, across all hosts and timestamps.

    Only histograms with identical bounds can be merged, so each layout is reported separately.
    Each quantile is linearly interpolated within its bucket.
    """
    valid_histograms = metrics.filter(
        (payload_kind() == "histogram")
        & is_histogram_consistent()
        & (F.size("histogram.explicit_bounds") > 0)
    )
    points = _deduplicate_additive_points(
        valid_histograms, "histogram", ["count", "bucket_counts", "explicit_bounds"]
    )
    layout_keys = [*METRIC_KEYS, "explicit_bounds"]
    buckets = (
        points.select(
            *layout_keys, F.posexplode("bucket_counts").alias("position", "n")
        )
        .groupBy(*layout_keys, "position")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "observations": F.sum("n").over(Window.partitionBy(*layout_keys)),
                "reached": F.sum("n").over(
                    Window.partitionBy(*layout_keys).orderBy("position")
                ),
            }
        )
    )
    estimates = buckets.groupBy(*layout_keys, "observations").agg(
        *(
            _estimate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )
    layout_no = F.row_number().over(
        Window.partitionBy(*METRIC_KEYS).orderBy("explicit_bounds")
    )
    return estimates.select(
        *METRIC_KEYS, layout_no.alias("layout_no"), "observations", *quantiles
    )


def merge_exp_histograms(metrics: DataFrame) -> DataFrame:
    """Merge exponential histograms per service and metric, downscaling to the coarsest scale.

    Reducing the scale by one merges adjacent buckets, which right-shifts their index by one bit.
    """
    kind = "exponential_histogram"
    valid_histograms = metrics.filter(
        (payload_kind() == kind) & F.col(f"{kind}.scale").isNotNull()
    )
    fields = ["count", "scale", "zero_count", "positive_bucket", "negative_bucket"]
    bucket_ranges = _deduplicate_additive_points(
        valid_histograms, kind, fields
    ).selectExpr(
        *METRIC_KEYS,
        "scale AS own_scale",
        """stack(3,
            'positive', positive_bucket.offset, positive_bucket.bucket_counts,
            'negative', negative_bucket.offset, negative_bucket.bucket_counts,
            'zero', 0, array(zero_count)
        ) AS (side, offset, counts)""",
    )
    buckets = (
        bucket_ranges.selectExpr("*", "posexplode(counts) AS (position, n)")
        .groupBy(
            *METRIC_KEYS,
            "own_scale",
            "side",
            F.expr("coalesce(offset, 0L) + position AS index"),
        )
        .agg(F.sum("n").alias("n"))
        .withColumn("scale", F.min("own_scale").over(Window.partitionBy(*METRIC_KEYS)))
    )
    bucket_index = F.expr(
        "int(shiftright(index, least(own_scale - scale, 63))) AS bucket_index"
    )
    merged = buckets.groupBy(*METRIC_KEYS, "side", bucket_index, "scale").agg(
        F.sum("n").alias("bucket_count")
    )
    return merged.filter("bucket_count > 0")


def top_exemplars(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` traces by exemplar value for each service and metric."""
    exemplars = metrics.select(*METRIC_KEYS, F.inline(all_exemplars()))
    valid_exemplars = exemplars.filter((F.col("trace_id") != "") & is_finite("value"))
    measures = {"largest": max_measure(F.struct("value", "time_unix_nano", "span_id"))}
    traces = aggregate_measures(
        valid_exemplars, [*METRIC_KEYS, "trace_id"], measures
    ).select(*METRIC_KEYS, "trace_id", "largest.*")
    return top_per_group(
        traces, METRIC_KEYS, [F.desc("value"), F.asc("trace_id")], k
    ).select(*METRIC_KEYS, "position", "trace_id", "span_id", "value", "time_unix_nano")


def _with_series_id(metrics: DataFrame, kind: str) -> DataFrame:
    """Add `is_delta` and an attribute-based `series_id`, dropping points of unknown temporality."""
    temporality = F.col(f"{kind}.aggregation_temporality")
    return metrics.filter(temporality.isin("DELTA", "CUMULATIVE")).withColumns(
        {
            "is_delta": temporality == "DELTA",
            "series_id": attributes_digest("resource.attributes", f"{kind}.attributes"),
        }
    )


def _deduplicate_additive_points(
    metrics: DataFrame, kind: str, fields: Sequence[str]
) -> DataFrame:
    """Keep each delta point once and the latest per cumulative period, to avoid double counting."""
    period = F.expr("if(is_delta, unix_micros(time), start_time_unix_nano) AS period")
    measures = {
        "point": max_measure(F.struct("time", *(f"{kind}.{field}" for field in fields)))
    }
    points = aggregate_measures(
        _with_series_id(metrics, kind),
        [*METRIC_KEYS, "series_id", "is_delta", period],
        measures,
    )
    return points.select(*METRIC_KEYS, "point.*")


def _estimate_quantile(quantile: float) -> Column:
    """Build an aggregate expression that linearly interpolates a quantile from bucket counts.

    The first bucket starts at min(0, its upper bound). A quantile in the unbounded last bucket
    evaluates to that bucket's lower bound.
    """
    rank = f"({quantile!r}D * observations)"
    lower = "coalesce(get(explicit_bounds, position - 1), least(0, explicit_bounds[0]))"
    upper = f"coalesce(get(explicit_bounds, position), {lower})"
    estimate = f"{lower} + ({upper} - {lower}) * try_divide({rank} - (reached - n), n)"
    return F.expr(
        f"min_by({estimate}, position) FILTER (WHERE observations > 0 AND reached >= {rank})"
    )
