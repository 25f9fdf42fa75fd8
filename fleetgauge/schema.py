"""Schema definitions for the metrics table and the raw feeds.

The metrics table has one row per OTLP datapoint. Its two schemas differ only in how attributes
are stored: as VARIANT (`VARIANT_METRICS_SCHEMA`, written by ingestion) or as JSON strings
(`TEXT_METRICS_SCHEMA`, supplied by external systems). Operators and queries accept both.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()


class SchemaMismatch(ValueError):
    """Raised when a table or feed does not have the expected columns and types."""


def struct_schema(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with `fields` appended."""
    return StructType([*schema, *struct_schema(**fields)])


def _metrics_schema(attributes_type: DataType) -> StructType:
    exemplars = ArrayType(
        struct_schema(
            time_unix_nano=LONG,
            value=DOUBLE,
            span_id=STRING,
            trace_id=STRING,
            filtered_attributes=attributes_type,
        )
    )
    number_fields = {
        "value": DOUBLE,
        "exemplars": exemplars,
        "attributes": attributes_type,
        "flags": INT,
    }
    buckets = struct_schema(offset=INT, bucket_counts=ArrayType(LONG))
    return struct_schema(
        record_id=STRING,
        time=TIMESTAMP,
        date=DateType(),
        service_name=STRING,
        start_time_unix_nano=LONG,
        time_unix_nano=LONG,
        name=STRING,
        description=STRING,
        unit=STRING,
        metric_type=STRING,
        gauge=struct_schema(**number_fields),
        sum=struct_schema(
            **number_fields, aggregation_temporality=STRING, is_monotonic=BOOLEAN
        ),
        histogram=struct_schema(
            count=LONG,
            sum=DOUBLE,
            bucket_counts=ArrayType(LONG),
            explicit_bounds=ArrayType(DOUBLE),
            exemplars=exemplars,
            attributes=attributes_type,
            flags=INT,
            min=DOUBLE,
            max=DOUBLE,
            aggregation_temporality=STRING,
        ),
        exponential_histogram=struct_schema(
            attributes=attributes_type,
            count=LONG,
            sum=DOUBLE,
            scale=INT,
            zero_count=LONG,
            positive_bucket=buckets,
            negative_bucket=buckets,
            flags=INT,
            exemplars=exemplars,
            min=DOUBLE,
            max=DOUBLE,
            zero_threshold=DOUBLE,
            aggregation_temporality=STRING,
        ),
        summary=struct_schema(
            count=LONG,
            sum=DOUBLE,
            quantile_values=ArrayType(struct_schema(quantile=DOUBLE, value=DOUBLE)),
            attributes=attributes_type,
            flags=INT,
        ),
        metadata=attributes_type,
        resource=struct_schema(
            attributes=attributes_type, dropped_attributes_count=INT
        ),
        resource_schema_url=STRING,
        instrumentation_scope=struct_schema(
            name=STRING,
            version=STRING,
            attributes=attributes_type,
            dropped_attributes_count=INT,
        ),
        metric_schema_url=STRING,
    )


VARIANT_METRICS_SCHEMA = _metrics_schema(VariantType())
TEXT_METRICS_SCHEMA = _metrics_schema(STRING)
METRIC_COLUMNS = tuple(VARIANT_METRICS_SCHEMA.fieldNames())
PAYLOAD_KINDS = ("gauge", "sum", "histogram", "exponential_histogram", "summary")
EXEMPLAR_KINDS = ("gauge", "sum", "histogram", "exponential_histogram")

SCRAPES_SCHEMA = struct_schema(
    scrape_id=LONG,
    collector_id=LONG,
    job=STRING,
    instance=STRING,
    scrape_time=TIMESTAMP,
    body=STRING,
)
SCRAPE_TARGETS_SCHEMA = struct_schema(
    job=STRING, instance=STRING, labels=MapType(STRING, STRING)
)
OTLP_REQUESTS_SCHEMA = struct_schema(
    request_id=LONG,
    collector_id=LONG,
    received_at=TIMESTAMP,
    table_name=STRING,
    payload=STRING,
)
COLLECTORS_SCHEMA = struct_schema(
    collector_id=LONG, collector_name=STRING, cloud_provider=STRING, cloud_region=STRING
)
GPU_SNAPSHOTS_SCHEMA = struct_schema(
    snapshot_time=TIMESTAMP,
    hostname=STRING,
    cloud_provider=STRING,
    cloud_region=STRING,
    gpu_index=INT,
    gpu_uuid=STRING,
    device=STRING,
    pci_bus_id=STRING,
    model_name=STRING,
    util=DOUBLE,
    temp_c=DOUBLE,
    power_w=DOUBLE,
    fb_used=DOUBLE,
    fb_total=DOUBLE,
    sm_clock=DOUBLE,
    mem_clock=DOUBLE,
    xid_last=INT,
    nvlink_mb=DOUBLE,
)


def has_variant_attributes(metrics: DataFrame) -> bool:
    """Return whether attributes are stored as VARIANT rather than as JSON strings."""
    return "attributes:variant" in metrics.schema.simpleString()


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaMismatch` unless `df` has exactly the expected columns, in any order."""
    expected = {field.name: field.dataType.simpleString() for field in expected_schema}
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} should be {expected.get(name, 'absent')} but is {actual.get(name, 'absent')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def require_metrics_schema(metrics: DataFrame) -> StructType:
    """Validate that `metrics` matches one of the two metrics schemas and return that schema."""
    expected_schema = (
        VARIANT_METRICS_SCHEMA
        if has_variant_attributes(metrics)
        else TEXT_METRICS_SCHEMA
    )
    require_schema(metrics, expected_schema)
    return expected_schema
