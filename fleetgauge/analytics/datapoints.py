"""Flattened views of the nested payloads, for tools that only support scalar columns.

Each function takes metrics rows and the datapoint key columns, which it includes in its output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.attributes import attribute_map
from fleetgauge.functions.payloads import (
    all_exemplars,
    is_histogram_consistent,
    finite_or_null,
    is_finite,
    number_field,
    point_attributes,
)


def extract_point_metadata(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the resource, scope and metric fields of each datapoint, excluding its value."""
    return points.select(
        *keys,
        "service_name",
        F.expr("resource.dropped_attributes_count AS resource_dropped"),
        "resource_schema_url",
        F.expr("instrumentation_scope.name AS scope_name"),
        F.expr("instrumentation_scope.version AS scope_version"),
        "metric_schema_url",
        "name",
        "description",
        "unit",
        "metric_type",
        "start_time_unix_nano",
        "time_unix_nano",
        F.size(attribute_map(point_attributes())).alias("attribute_count"),
    )


def extract_number_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten gauge and sum datapoints. `value_state` gives the reason for a null value."""
    value = number_field("value")
    value_state = (
        F.when(value.isNull(), "absent")
        .when(F.isnan(value), "nan")
        .when(is_finite(value), "finite")
        .otherwise("infinite")
    )
    return points.filter("metric_type IN ('gauge', 'sum')").select(
        *keys,
        "name",
        "metric_type",
        value_state.alias("value_state"),
        finite_or_null(value).alias("value"),
        number_field("flags").alias("flags"),
        F.expr("sum.aggregation_temporality AS temporality"),
        "sum.is_monotonic",
        F.size(number_field("exemplars")).alias("exemplar_count"),
    )


def explode_histogram_buckets(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode consistent histograms into one row per bucket. Unbounded edges are null."""
    histograms = points.filter(
        F.expr("histogram IS NOT NULL") & is_histogram_consistent()
    ).select(
        *keys,
        "name",
        "histogram.bucket_counts",
        "histogram.explicit_bounds",
        *(
            finite_or_null(f"histogram.{field}").alias(f"point_{field}")
            for field in ("sum", "min", "max")
        ),
        F.expr("histogram.aggregation_temporality AS temporality"),
    )
    return histograms.selectExpr(
        "*", "posexplode(bucket_counts) AS (i, bucket_count)"
    ).selectExpr(
        *keys,
        "i + 1 AS bucket_no",
        "name",
        "get(explicit_bounds, i - 1) AS lower_bound",
        "get(explicit_bounds, i) AS upper_bound",
        "bucket_count",
        "aggregate(slice(bucket_counts, 1, i + 1), 0L, (total, n) -> total + n) AS running_count",
        "point_sum",
        "point_min",
        "point_max",
        "temporality",
    )


def explode_exp_histogram_buckets(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode exponential histograms into one row per zero, positive and negative bucket.

    Bucket i spans base^i to base^(i + 1), where base = 2^(2^-scale).
    """
    histograms = points.filter("exponential_histogram IS NOT NULL")
    bucket_ranges = histograms.select(
        *keys, "name", "exponential_histogram.*"
    ).selectExpr(
        *keys,
        "name",
        "scale",
        "count AS point_count",
        "zero_threshold",
        """stack(3,
            'zero', 0, array(zero_count),
            'positive', positive_bucket.offset, positive_bucket.bucket_counts,
            'negative', negative_bucket.offset, negative_bucket.bucket_counts
        ) AS (side, offset, counts)""",
    )
    abs_lower, abs_upper = (
        f"pow(2, (offset + i + {edge}D) * pow(2, -scale))" for edge in (0, 1)
    )
    return bucket_ranges.selectExpr(
        "*", "posexplode(counts) AS (i, bucket_count)"
    ).selectExpr(
        *keys,
        "side",
        "try_add(offset, i) AS bucket_index",
        "name",
        "scale",
        "point_count",
        f"""CASE side WHEN 'positive' THEN {abs_lower} WHEN 'negative' THEN -{abs_upper}
            ELSE 0 - zero_threshold END AS lower_bound""",
        f"""CASE side WHEN 'positive' THEN {abs_upper} WHEN 'negative' THEN -{abs_lower}
            ELSE zero_threshold END AS upper_bound""",
        "bucket_count",
    )


def explode_summary_quantiles(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode summaries into one row per precomputed quantile.

    A summary with no quantiles produces a single row with `entry_no` 0.
    """
    entries = points.filter("summary IS NOT NULL").select(
        *keys,
        "name",
        F.expr("summary.count AS point_count"),
        finite_or_null("summary.sum").alias("point_sum"),
        F.posexplode_outer("summary.quantile_values").alias("i", "entry"),
    )
    return entries.select(
        *keys,
        F.expr("coalesce(i + 1, 0) AS entry_no"),
        "name",
        "point_count",
        "point_sum",
        finite_or_null("entry.quantile").alias("quantile"),
        finite_or_null("entry.value").alias("value"),
    )


def explode_exemplars(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per exemplar (a single measurement that links a datapoint to a trace)."""
    entries = points.select(
        *keys,
        "name",
        "metric_type",
        F.posexplode(all_exemplars()).alias("i", "exemplar"),
    )
    return entries.select(
        *keys,
        F.expr("i + 1 AS exemplar_no"),
        "name",
        "metric_type",
        "exemplar.time_unix_nano",
        finite_or_null("exemplar.value").alias("value"),
        "exemplar.trace_id",
        "exemplar.span_id",
        F.size(attribute_map("exemplar.filtered_attributes")).alias("attribute_count"),
    )
