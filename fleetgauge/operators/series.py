"""Transform metrics rows into labelled samples, per-label aggregates and pivoted readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetgauge.functions.attributes import (
    STRICT_JSON_OPTIONS,
    get_attribute,
    null_if_trailing_content,
)
from fleetgauge.functions.clock import MINUTE, time_bucket_start
from fleetgauge.functions.columns import as_column
from fleetgauge.functions.payloads import finite_or_null, is_finite
from fleetgauge.operators.measures import (
    Measures,
    aggregate_measures,
    max_measure,
    merge_aggregates,
)
from fleetgauge.operators.selection import select_metrics, drop_null_times
from fleetgauge.vocabulary import GAUGES, LABELS

GAUGE_ATTRIBUTES = "gauge.attributes"
GAUGE_VALUE = "gauge.value"

_UNPARSED_COLUMN = "_unparsed"


def with_labels(
    df: DataFrame, labels: Sequence[str], attributes_col: str = GAUGE_ATTRIBUTES
) -> DataFrame:
    """Add a string column for each of `labels`, which are keys of `vocabulary.LABELS`."""
    if not _is_string_column(df, attributes_col):
        return df.withColumns(
            {name: get_attribute(attributes_col, LABELS[name]) for name in labels}
        )
    schema_ddl = ", ".join(
        f"`{key}` string" for key in [*map(LABELS.get, labels), _UNPARSED_COLUMN]
    )
    options = {
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _UNPARSED_COLUMN,
    }
    parsed = F.from_json(
        null_if_trailing_content(attributes_col),
        schema_ddl,
        STRICT_JSON_OPTIONS | options,
    )
    # A generator parses the JSON once; with a projection, every label filter would parse it again.
    parsed_df = df.select(
        "*", F.inline(F.array(parsed)).alias(*labels, _UNPARSED_COLUMN)
    )
    valid_labels = {
        name: F.when(F.isnull(_UNPARSED_COLUMN), F.col(name)) for name in labels
    }
    return parsed_df.withColumns(valid_labels).drop(_UNPARSED_COLUMN)


def gauge_samples(
    metrics: DataFrame, labels: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select each datapoint's record_id, time, name, finite value, `extra_columns` and `labels`."""
    value = finite_or_null(GAUGE_VALUE).alias("value")
    projected_df = metrics.select(
        "record_id", "time", "name", value, *extra_columns, GAUGE_ATTRIBUTES
    )
    return with_labels(projected_df, labels, "attributes").drop("attributes")


def aggregate_by_labels(
    metrics: DataFrame,
    labels: Sequence[str],
    keys: Sequence[str],
    measures: Measures,
    *,
    labels_repeat: bool = True,
) -> DataFrame:
    """Group by gauge `labels` and `keys` and compute one column per measure.

    Parsing JSON strings costs far more than grouping by them, so rows with JSON attributes are
    pre-aggregated by the raw string, which is then parsed once per group. Pass
    `labels_repeat=False` to avoid that extra shuffle when few rows share both attributes and keys.
    """
    measure_inputs = [
        as_column(measure.source).alias(name) for name, measure in measures.items()
    ]
    partials_df = metrics.select(GAUGE_ATTRIBUTES, *keys, *measure_inputs)
    if labels_repeat and _is_string_column(partials_df, "attributes"):
        partials_df = merge_aggregates(partials_df, ["attributes", *keys], measures)
    return merge_aggregates(
        with_labels(partials_df, labels, "attributes"), [*labels, *keys], measures
    )


def aggregate_by_time_bucket(
    metrics: DataFrame,
    labels: Sequence[str],
    measures: Measures,
    bucket_size: timedelta = MINUTE,
    bucket_col: str = "minute",
) -> DataFrame:
    """Aggregate `measures` by `labels` and time bucket start (`bucket_col`); omit empty buckets."""
    bucketed_df = drop_null_times(metrics).withColumn(
        bucket_col, time_bucket_start("time", bucket_size)
    )
    return aggregate_by_labels(bucketed_df, labels, [bucket_col], measures)


def gauge_value(gauge: str, value: str = GAUGE_VALUE) -> Column:
    """Return the row's value if it is finite and its metric is `GAUGES[gauge]`, otherwise null."""
    return F.expr(
        f"if(name = '{GAUGES[gauge]}' AND abs({value}) < double('inf'), {value}, NULL)"
    )


def select_gauges(metrics: DataFrame, *gauges: str) -> DataFrame:
    """Keep rows for the given `gauges`, which are keys of `vocabulary.GAUGES`."""
    return select_metrics(metrics, *(GAUGES[gauge] for gauge in gauges))


def pivot_metrics(*gauges: str, value: str = GAUGE_VALUE) -> Measures:
    """Return measures that pivot `gauges` into columns, taking each one's maximum finite value."""
    return {gauge: max_measure(gauge_value(gauge, value)) for gauge in gauges}


def gpu_readings(metrics: DataFrame, *gauges: str) -> DataFrame:
    """Return one row per non-null `gpu_uuid` and time at which any of `gauges` has a finite value.

    Duplicate and conflicting rows resolve to their maximum value, so (gpu_uuid, time) is a unique
    key, as the operators in `sequences` require.
    """
    valid_df = drop_null_times(select_gauges(metrics, *gauges)).filter(
        is_finite(GAUGE_VALUE)
    )
    readings_df = aggregate_by_labels(
        valid_df,
        ["gpu_uuid"],
        ["time"],
        pivot_metrics(*gauges),
        labels_repeat=len(gauges) > 2,
    )
    return readings_df.filter("gpu_uuid IS NOT NULL")


def labelled_readings(
    metrics: DataFrame, gauge: str, labels: Sequence[str]
) -> DataFrame:
    """Return `gpu_readings` for one gauge, with the `labels` of each value's source row."""
    valid_df = drop_null_times(select_gauges(metrics, gauge)).filter(
        is_finite(GAUGE_VALUE)
    )
    samples_df = gauge_samples(valid_df, ["gpu_uuid", *labels]).filter(
        "gpu_uuid IS NOT NULL"
    )
    max_sample = max_measure(F.struct(F.col("value").alias(gauge), *labels))
    return aggregate_measures(
        samples_df, ["gpu_uuid", "time"], {"best": max_sample}
    ).select("gpu_uuid", "time", "best.*")


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(column).schema[0].dataType, StringType)
