"""Row-level enrichment of metrics with resource tags, location labels and record keys.

Each transform preserves all rows, all other columns and the attribute encoding.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetgauge.functions.attributes import (
    as_variant,
    get_attribute,
    attributes_digest,
    serialize_edited_attributes,
    has_keys_fast_path,
    upsert_attributes,
)
from fleetgauge.functions.payloads import point_attributes
from fleetgauge.schema import VARIANT_METRICS_SCHEMA, has_variant_attributes
from fleetgauge.vocabulary import LABELS, LOCATION_KEYS, SERVICE_NAME_KEY


def upsert_resource(metrics: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Upsert `tags` into every row's resource attributes and refresh `service_name`."""
    original_attributes = F.col("resource.attributes")
    updated_attributes = _encode_attributes(
        metrics, upsert_attributes(original_attributes, tags), original_attributes
    )
    resource = F.struct(
        updated_attributes.alias("attributes"), "resource.dropped_attributes_count"
    )
    updated_df = metrics.withColumn("resource", resource)
    if SERVICE_NAME_KEY in tags:
        return updated_df.withColumn("service_name", F.lit(tags[SERVICE_NAME_KEY]))
    return promote_service_name(updated_df)


def promote_service_name(metrics: DataFrame) -> DataFrame:
    """Copy the resource's service name to the top-level `service_name` for cheap filtering."""
    return metrics.withColumn(
        "service_name", get_attribute("resource.attributes", SERVICE_NAME_KEY)
    )


def resolve_cloud_context(metrics: DataFrame) -> DataFrame:
    """Fill a gauge's missing cloud and region labels from its collector's resource tags.

    A location can be set per target or per collector, but fleet queries read only the labels.
    Existing labels take precedence.
    """
    labels = F.col("gauge.attributes")
    label_to_tag = {LABELS[name]: key for name, key in LOCATION_KEYS.items()}
    may_lack_labels = (
        F.lit(True)
        if has_variant_attributes(metrics)
        else ~has_keys_fast_path(labels, label_to_tag)
    )
    fill_values = {label: F.col("_fills")[label] for label in label_to_tag}
    has_fill = F.coalesce(*fill_values.values()).isNotNull()
    # Use a temporary column for each step to avoid parsing the same JSON twice.
    temp_columns = {
        "_in_doubt": F.isnotnull("gauge") & may_lack_labels,
        "_labels": F.when(F.col("_in_doubt"), as_variant(labels)),
        "_tags": F.when(F.col("_in_doubt"), as_variant("resource.attributes")),
        "_fills": F.struct(
            *(
                F.when(
                    get_attribute("_labels", label).isNull(),
                    get_attribute("_tags", key),
                ).alias(label)
                for label, key in label_to_tag.items()
            )
        ),
        "_filled": F.when(has_fill, upsert_attributes("_labels", fill_values)),
    }
    df = metrics
    for name, column in temp_columns.items():
        df = df.withColumn(name, column)
    resolved_labels = F.when(
        has_fill, _encode_attributes(metrics, F.col("_filled"), labels)
    ).otherwise(labels)
    # Rebuild the struct: with `withField`, a later null check on gauge would re-evaluate each step.
    fields = (
        (resolved_labels if name == "attributes" else F.col("gauge")[name]).alias(name)
        for name in metrics.schema["gauge"].dataType.fieldNames()
    )
    gauge = F.when(F.isnotnull("gauge"), F.struct(*fields))
    return df.withColumn("gauge", gauge).drop(*temp_columns)


def with_record_keys(metrics: DataFrame) -> DataFrame:
    """Derive `time`, `date` and `record_id` from each row's content, replacing existing values."""
    digest = attributes_digest("resource.attributes", point_attributes())
    hashed_df = metrics.withColumn("_digest", digest)
    key_columns = record_time_columns() | {"record_id": record_id("_digest")}
    return hashed_df.withColumns(key_columns).drop("_digest")


def record_time_columns() -> dict[str, Column]:
    """Return the `time` and `date` columns, which are null unless `time_unix_nano` is positive."""
    time = F.expr(
        "if(time_unix_nano > 0, timestamp_micros(time_unix_nano div 1000), NULL)"
    )
    return {"time": time, "date": F.to_date(time)}


def record_id(digest_col: str, nanos_sql: str = "time_unix_nano") -> Column:
    """Return a SHA-256 hash of a datapoint's series and time.

    The value is excluded, so a resent datapoint gets the same ID. `digest_col` names the column
    holding the `attributes_digest` of the resource and point attributes, and `nanos_sql` is a SQL
    expression for the time in Unix nanoseconds.
    """
    return F.expr(f"""sha2(to_json(array(
        name, metric_type, string({nanos_sql}), instrumentation_scope.name, {digest_col}
    )), 256)""")


def with_typed_attributes(metrics: DataFrame) -> DataFrame:
    """Convert attributes from JSON strings to VARIANT. Invalid JSON becomes null."""
    if has_variant_attributes(metrics):
        return metrics
    return metrics.withColumns(
        {
            field.name: _parse_variant_fields(F.col(field.name), field.dataType)
            for field in VARIANT_METRICS_SCHEMA
        }
    )


def _encode_attributes(metrics: DataFrame, edited: Column, original: Column) -> Column:
    return (
        edited
        if has_variant_attributes(metrics)
        else serialize_edited_attributes(edited, original)
    )


def _parse_variant_fields(source: Column, target_type: DataType) -> Column:
    """Recursively rebuild `source`, parsing JSON strings wherever `target_type` has a VARIANT."""
    if "variant" not in target_type.simpleString():
        return source
    if isinstance(target_type, ArrayType):
        return F.transform(
            source, lambda item: _parse_variant_fields(item, target_type.elementType)
        )
    if isinstance(target_type, StructType):
        fields = (
            _parse_variant_fields(source[field.name], field.dataType).alias(field.name)
            for field in target_type
        )
        return F.when(source.isNotNull(), F.struct(*fields))
    return as_variant(source)
