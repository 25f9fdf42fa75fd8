"""Data profiling for the metrics table: metrics, series, labels and attributes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.attributes import (
    as_variant,
    get_attribute,
    attribute_map,
    attributes_digest,
)
from fleetgauge.functions.clock import DAY, to_utc
from fleetgauge.functions.columns import map_from_dict
from fleetgauge.functions.payloads import point_attributes
from fleetgauge.operators.measures import (
    Measures,
    aggregate_measures,
    max_measure,
    min_measure,
    merge_aggregates,
    row_count,
    total,
)
from fleetgauge.operators.selection import select_gpu_metrics, filter_by_date_range
from fleetgauge.operators.series import with_labels
from fleetgauge.vocabulary import INSTANCE_KEY


def aggregate_by_series(
    metrics: DataFrame, keys: list[Column | str], measures: Measures
) -> DataFrame:
    """Aggregate by `keys` and the resource and point attributes, adding a `series_id` digest.

    Grouping uses the serialized attributes so that they are parsed once per group, not per row.
    A series that is serialized in different ways therefore produces multiple rows.
    """
    serialized_attributes = [
        F.col("resource.attributes").cast("string").alias("resource_text"),
        point_attributes().cast("string").alias("point_text"),
    ]
    aggregated = aggregate_measures(metrics, [*keys, *serialized_attributes], measures)
    series = aggregated.withColumn(
        "series_id", attributes_digest("resource_text", "point_text")
    )
    return series.drop("resource_text")


def service_metric_catalog(
    metrics: DataFrame, now: datetime | None = None
) -> DataFrame:
    """List the metrics each service has sent since yesterday, with type, unit and series count."""
    metric_keys = ["service_name", "name", "metric_type"]
    measures = {
        "rows": row_count(),
        "first": min_measure("time"),
        "last": max_measure("time"),
    }
    recent_metrics = filter_by_date_range(metrics, (to_utc(now) - DAY).date())
    return (
        aggregate_by_series(recent_metrics, [*metric_keys, "unit"], measures)
        .groupBy(*metric_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("series_id").alias("series"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
            F.max("unit").alias("unit"),
        )
    )


def label_cardinality(metrics: DataFrame) -> DataFrame:
    """Compute the cardinality, most frequent value and maximum value length per metric and label.

    Labels are point attributes with a string, integer or boolean value.
    """
    label_sets = _with_row_count(
        metrics.select("name", point_attributes().alias("labels"))
    )
    entries = label_sets.select("name", "count", F.explode(attribute_map("labels")))
    string_value = F.col("value").cast("string")
    # Integers that overflow 64 bits are stored as decimals.
    is_large_integer = string_value.rlike(r"^-?\d{19,}$")
    is_label = (
        F.schema_of_variant("value").isin("STRING", "BIGINT", "BOOLEAN")
        | is_large_integer
    )
    value_counts = (
        entries.filter(is_label)
        .groupBy("name", F.col("key").alias("label_key"), string_value.alias("text"))
        .agg(F.sum("count").alias("rows"))
    )
    return value_counts.groupBy("name", "label_key").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("count(*) AS distinct_values"),
        F.expr("min(struct(-rows, text)).text AS top_value"),
        F.expr("max(rows) AS top_rows"),
        F.expr("max(length(text)) AS max_length"),
    )


def resource_attribute_profile(metrics: DataFrame, *keys: str) -> DataFrame:
    """Count rows and distinct string values per `keys`, resource attribute and JSON type."""
    resources = _with_row_count(metrics.select(*keys, "resource.attributes"))
    entries = resources.select(*keys, "count", F.explode(attribute_map("attributes")))
    json_types = {
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "VOID": "null",
    }
    typed_entries = entries.withColumn(
        "value_type", _type_name(F.schema_of_variant("value"), json_types)
    )
    string_value = F.expr("if(value_type = 'string', cast(value AS string), NULL)")
    return typed_entries.groupBy(
        *keys, F.col("key").alias("attribute_key"), "value_type"
    ).agg(
        F.sum("count").alias("row_count"),
        F.nullif(F.count_distinct(string_value), F.lit(0)).alias("distinct_values"),
        F.min(string_value).alias("least_value"),
    )


def location_profile(
    enriched_metrics: DataFrame, original_labels_col: str
) -> DataFrame:
    """Count rows, GPUs and filled-in location labels per cloud and region.

    A label counts as filled if it is set after enrichment but missing from `original_labels_col`.
    """
    gauges = enriched_metrics.filter("gauge IS NOT NULL")
    label_pairs = gauges.select(original_labels_col, "gauge.attributes").toDF(
        "before", "after"
    )
    label_sets = _with_row_count(label_pairs)
    missing_flags = with_labels(label_sets, ["cloud", "region"], "before").selectExpr(
        "count",
        "after",
        "cloud IS NULL AS lacked_cloud",
        "region IS NULL AS lacked_region",
    )
    locations = with_labels(missing_flags, ["cloud", "region", "gpu_uuid"], "after")
    return locations.groupBy("cloud", "region").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(lacked_cloud AND cloud IS NOT NULL, count, 0)) AS cloud_filled"),
        F.expr(
            "sum(if(lacked_region AND region IS NOT NULL, count, 0)) AS region_filled"
        ),
        F.expr("count(DISTINCT gpu_uuid) AS gpus"),
    )


def unlabelled_senders(metrics: DataFrame) -> DataFrame:
    """Find senders whose GPU gauges are missing a grouping label, with affected row counts.

    These are the exporters and targets to fix when a query returns a null GPU, host or region.
    """
    labels = ["gpu_uuid", "host", "cloud", "region"]
    gauges = select_gpu_metrics(metrics).filter("gauge IS NOT NULL")
    label_sets = _with_row_count(
        gauges.selectExpr("gauge.attributes", "resource.attributes AS sender")
    )
    missing_counts = {
        f"without_{name}": total(F.expr(f"if({name} IS NULL, count, 0)"))
        for name in labels
    }
    senders = aggregate_measures(
        with_labels(label_sets, labels, "attributes"),
        [get_attribute("sender", INSTANCE_KEY).alias("instance")],
        {"row_count": total("count"), **missing_counts},
    )
    return senders.filter(F.greatest(*missing_counts) > 0)


def attribute_inventory(metrics: DataFrame) -> DataFrame:
    """List every leaf path in the four attribute sets, with its type and frequency.

    Path segments are separated by '/', and '[]' denotes any array element.
    """
    level_columns = {
        "resource": F.col("resource.attributes"),
        "scope": F.col("instrumentation_scope.attributes"),
        "metadata": F.col("metadata"),
        "point": point_attributes(),
    }
    attributes_by_level = map_from_dict(
        {level: as_variant(column) for level, column in level_columns.items()}
    )
    attribute_sets = metrics.select(
        F.explode(attributes_by_level).alias("level", "attributes")
    )
    entries = attribute_sets.select(
        "level", F.explode(attribute_map("attributes")).alias("key", "entry")
    )
    typed_entries = entries.withColumn("entry_type", F.schema_of_variant("entry"))
    otlp_types = {
        "BIGINT": "int",
        "DECIMAL": "double",
        "BOOLEAN": "bool",
        "VOID": "null",
    }
    measures = {
        "leaves": row_count(),
        "max_int": max_measure(
            F.expr("if(type = 'BIGINT', try_cast(value AS bigint), NULL)")
        ),
    }
    leaf_stats = aggregate_measures(
        typed_entries.select("level", F.inline(_flatten_variant())),
        ["level", "path", "type"],
        measures,
    )
    value_type = _type_name("type", otlp_types).alias("value_type")
    return merge_aggregates(leaf_stats, ["level", "path", value_type], measures)


def _with_row_count(df: DataFrame) -> DataFrame:
    """Group identical rows and add a `count`, so that each distinct row is parsed only once.

    VARIANT columns cannot be grouped, so if there are any, every row gets a count of 1.
    """
    if any(dtype == "variant" for _, dtype in df.dtypes):
        return df.withColumn("count", F.lit(1))
    return df.groupBy(df.columns).count()


def _flatten_variant() -> Column:
    """Flatten the VARIANT column `entry` into an array of (path, value, type) leaves.

    Each iteration expands objects and arrays by one level. Every nesting level adds an opening
    bracket to the JSON text, so the bracket count is an upper bound on the iterations needed.
    """
    object_entries = "map_entries(try_cast(node.value AS map<string,variant>))"
    array_elements = "try_cast(node.value AS array<variant>)"
    expanded_node = f"""coalesce(
        transform({object_entries}, m -> struct(node.path || '/' || m.key AS path, m.value AS value)),
        transform({array_elements}, element -> struct(node.path || '/[]' AS path, element AS value)),
        array(node)
    )"""
    nested_leaves = f"""aggregate(
        array_repeat(0, regexp_count(to_json(entry), r'[{{\\[]')),
        array(struct(key AS path, entry AS value)),
        (nodes, pass) -> flatten(transform(nodes, node -> {expanded_node})),
        nodes -> transform(nodes, leaf -> struct(
            leaf.path AS path, leaf.value AS value, schema_of_variant(leaf.value) AS type
        ))
    )"""
    scalar_leaf = "array(struct(key AS path, entry AS value, entry_type AS type))"
    return F.expr(f"if(contains(entry_type, '<'), {nested_leaves}, {scalar_leaf})")


def _type_name(spark_type: Column | str, type_mapping: Mapping[str, str]) -> Column:
    """Map the top-level type from `schema_of_variant` via `type_mapping`, or else lowercase it."""
    base_type = F.regexp_extract(F.coalesce(spark_type, F.lit("VOID")), "^[A-Z]+", 0)
    return F.coalesce(map_from_dict(type_mapping)[base_type], F.lower(base_type))
