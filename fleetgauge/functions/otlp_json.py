"""Schema of the OTLP/JSON export request, and SQL expressions to validate and flatten it.

Attribute lists remain JSON strings here; `otlp_attributes` converts them. Missing lists default to
empty and missing counts to zero, as the protocol specifies.
"""

from collections.abc import Callable

from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from fleetgauge.functions.otlp_attributes import WIRE_ATTRIBUTES, WIRE_INTEGER
from fleetgauge.schema import BOOLEAN, DOUBLE, INT, STRING, struct_schema

# OTLP field name of each payload kind. If a metric has several, the first listed takes precedence.
_WIRE_KINDS = {
    "gauge": "gauge",
    "sum": "sum",
    "histogram": "histogram",
    "exponential_histogram": "exponentialHistogram",
    "summary": "summary",
}

_BUCKETS_SCHEMA = struct_schema(offset=INT, bucketCounts=ArrayType(WIRE_INTEGER))
_EXEMPLAR_SCHEMA = struct_schema(
    timeUnixNano=WIRE_INTEGER,
    asDouble=DOUBLE,
    asInt=WIRE_INTEGER,
    spanId=STRING,
    traceId=STRING,
    filteredAttributes=STRING,
)
# Superset of the fields of all five kinds, so that their datapoints can share one array.
_POINT_SCHEMA = struct_schema(
    attributes=STRING,
    startTimeUnixNano=WIRE_INTEGER,
    timeUnixNano=WIRE_INTEGER,
    flags=INT,
    exemplars=ArrayType(_EXEMPLAR_SCHEMA),
    asDouble=DOUBLE,
    asInt=WIRE_INTEGER,
    count=WIRE_INTEGER,
    sum=DOUBLE,
    min=DOUBLE,
    max=DOUBLE,
    bucketCounts=ArrayType(WIRE_INTEGER),
    explicitBounds=ArrayType(DOUBLE),
    scale=INT,
    zeroCount=WIRE_INTEGER,
    zeroThreshold=DOUBLE,
    positive=_BUCKETS_SCHEMA,
    negative=_BUCKETS_SCHEMA,
    quantileValues=ArrayType(struct_schema(quantile=DOUBLE, value=DOUBLE)),
)
_KIND_SCHEMA = struct_schema(
    dataPoints=ArrayType(_POINT_SCHEMA),
    aggregationTemporality=STRING,
    isMonotonic=BOOLEAN,
)
_METRIC_SCHEMA = struct_schema(
    name=STRING,
    description=STRING,
    unit=STRING,
    metadata=STRING,
    **dict.fromkeys(_WIRE_KINDS.values(), _KIND_SCHEMA),
)
_SCOPE_ENTRY_SCHEMA = struct_schema(
    scope=struct_schema(
        name=STRING, version=STRING, attributes=STRING, droppedAttributesCount=INT
    ),
    schemaUrl=STRING,
    metrics=ArrayType(_METRIC_SCHEMA),
)
_RESOURCE_ENTRY_SCHEMA = struct_schema(
    resource=struct_schema(attributes=STRING, droppedAttributesCount=INT),
    schemaUrl=STRING,
    scopeMetrics=ArrayType(_SCOPE_ENTRY_SCHEMA),
)
REQUEST_SCHEMA = struct_schema(resourceMetrics=ArrayType(_RESOURCE_ENTRY_SCHEMA))

# Spark accepts any JSON value for a string field. These must be actual JSON strings or arrays.
_TEXT_FIELDS = (
    "name description unit version schemaUrl spanId traceId key stringValue bytesValue"
)
_LIST_FIELDS = "attributes filteredAttributes metadata"


def has_type_mismatch_sql(payload: str) -> str:
    """Check whether a `payload` field read as a string by `REQUEST_SCHEMA` has the wrong JSON type.

    A regex finds candidates. It may match inside an unknown field, so each candidate is parsed
    again with its types preserved, serialized without unknown fields, and matched once more.

    That regex tries every field name at every quote, so a cheaper prefilter runs first. It checks
    only colons, skips those of plain attributes immediately, and has no false negatives.
    """
    text_names, list_names = (
        names.replace(" ", "|") for names in (_TEXT_FIELDS, _LIST_FIELDS)
    )
    mismatch_regex = rf"""r'"(?:(?:{text_names})"\s*:\s*[^"n\s]|(?:{list_names}|_unparsed)"\s*:\s*[^\[n\s])'"""
    list_suffixes = "".join(name[-1] for name in [*_LIST_FIELDS.split(), "_unparsed"])
    colon_regex = f':(?!"(?<=[^{list_suffixes}]":"))(?<!"value":)'
    prefilter_regex = rf'{colon_regex}(?:(?<=\s:)|(?!")(?<="(?:{text_names})":)|(?!\[)(?<=[{list_suffixes}]":))'
    schema = (
        _type_preserving_schema(REQUEST_SCHEMA).add("_unparsed", STRING).simpleString()
    )
    known_fields = f"from_json({payload}, '{schema}', map('columnNameOfCorruptRecord', '_unparsed'))"
    is_candidate = (
        f"{payload} RLIKE r'{prefilter_regex}' AND {payload} RLIKE {mismatch_regex}"
    )
    return f"if({is_candidate}, to_json({known_fields}) RLIKE {mismatch_regex}, false)"


def flatten_datapoints_sql(request: str) -> str:
    """Return a parsed request's datapoints in order, with their resource, scope and metric fields."""
    kind_cases = " ".join(
        f"WHEN m.{wire_name} IS NOT NULL THEN '{kind}'"
        for kind, wire_name in _WIRE_KINDS.items()
    )
    metric_data = (
        f"coalesce({', '.join(f'm.{wire_name}' for wire_name in _WIRE_KINDS.values())})"
    )
    entries = f"""transform({metric_data}.dataPoints, p -> struct(
        r.resource AS resource,
        r.schemaUrl AS resource_schema_url,
        s.scope AS scope,
        s.schemaUrl AS metric_schema_url,
        m.name AS name,
        m.description AS description,
        m.unit AS unit,
        m.metadata AS metadata,
        CASE {kind_cases} END AS metric_type,
        {metric_data}.aggregationTemporality AS temporality,
        {metric_data}.isMonotonic AS monotonic,
        p AS point
    ))"""
    levels = {
        "m": "s.metrics",
        "s": "r.scopeMetrics",
        "r": f"{request}.resourceMetrics",
    }
    for alias, array_path in levels.items():
        entries = (
            f"flatten(transform({array_path}, {alias} -> coalesce({entries}, array())))"
        )
    return f"coalesce({entries}, array())"


def distinct_attribute_lists_sql(entries: str) -> str:
    """Return the sorted, distinct attribute lists at any level of `entries`, plus the empty list."""
    return f"""sort_array(array_distinct(array_compact(concat(
        array('[]'),
        {entries}.resource.attributes,
        {entries}.scope.attributes,
        {entries}.metadata,
        {entries}.point.attributes,
        flatten(array_compact({entries}.point.exemplars)).filteredAttributes
    ))))"""


def resolve_common_fields_sql(entry: str, to_variant: Callable[[str], str]) -> str:
    """Map an entry's attributes, and the fields shared by several kinds, to the table schema.

    `to_variant` returns the SQL that converts an attribute list to VARIANT.
    """
    point = f"{entry}.point"
    return f"""struct(
        struct(
            {to_variant(f"{entry}.resource.attributes")} AS attributes,
            coalesce({entry}.resource.droppedAttributesCount, 0) AS dropped_attributes_count
        ) AS resource,
        if({entry}.scope IS NULL, NULL, struct(
            {entry}.scope.name AS name,
            {entry}.scope.version AS version,
            {to_variant(f"{entry}.scope.attributes")} AS attributes,
            coalesce({entry}.scope.droppedAttributesCount, 0) AS dropped_attributes_count
        )) AS instrumentation_scope,
        {to_variant(f"{entry}.metadata")} AS metadata,
        {to_variant(f"{point}.attributes")} AS attributes,
        transform(coalesce({point}.exemplars, array()), e -> struct(
            try_cast(e.timeUnixNano AS bigint) AS time_unix_nano,
            {_number_value_sql("e")} AS value,
            e.spanId AS span_id,
            e.traceId AS trace_id,
            {to_variant("e.filteredAttributes")} AS filtered_attributes
        )) AS exemplars,
        coalesce({point}.flags, 0) AS flags,
        coalesce(try_cast({point}.count AS bigint), 0) AS count,
        CASE {entry}.temporality WHEN '1' THEN 'DELTA' WHEN '2' THEN 'CUMULATIVE' ELSE 'UNSPECIFIED'
        END AS aggregation_temporality,
        coalesce({entry}.monotonic, false) AS is_monotonic
    )"""


def payloads_sql() -> dict[str, str]:
    """Build each kind's payload struct from `point` and the `resolve_common_fields_sql` fields."""
    value = f"{_number_value_sql('point')} AS value"
    quantiles = """transform(
        coalesce(point.quantileValues, array()),
        q -> struct(coalesce(q.quantile, 0) AS quantile, coalesce(q.value, 0) AS value)
    )"""
    return {
        "gauge": f"struct({value}, exemplars, attributes, flags)",
        "sum": f"""struct(
            {value}, exemplars, attributes, flags, aggregation_temporality, is_monotonic
        )""",
        "histogram": f"""struct(
            count, point.sum AS sum,
            {_bucket_counts_sql("point")} AS bucket_counts,
            coalesce(point.explicitBounds, array()) AS explicit_bounds,
            exemplars, attributes, flags, point.min AS min, point.max AS max,
            aggregation_temporality
        )""",
        "exponential_histogram": f"""struct(
            attributes, count, point.sum AS sum,
            coalesce(point.scale, 0) AS scale,
            coalesce(try_cast(point.zeroCount AS bigint), 0) AS zero_count,
            {_exp_buckets_sql("point.positive")} AS positive_bucket,
            {_exp_buckets_sql("point.negative")} AS negative_bucket,
            flags, exemplars, point.min AS min, point.max AS max,
            coalesce(point.zeroThreshold, 0) AS zero_threshold,
            aggregation_temporality
        )""",
        "summary": f"""struct(
            count, point.sum AS sum, {quantiles} AS quantile_values, attributes, flags
        )""",
    }


def _type_preserving_schema(data_type: DataType, field_name: str = "") -> DataType:
    if field_name in _TEXT_FIELDS.split():
        return VariantType()
    if field_name in _LIST_FIELDS.split():
        return _type_preserving_schema(WIRE_ATTRIBUTES)
    if isinstance(data_type, ArrayType):
        return ArrayType(_type_preserving_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = {
            field.name: _type_preserving_schema(field.dataType, field.name)
            for field in data_type
        }
        variant_fields = {
            name: dtype
            for name, dtype in fields.items()
            if "variant" in dtype.simpleString()
        }
        return struct_schema(**variant_fields)
    return data_type


def _number_value_sql(parent: str) -> str:
    return f"coalesce({parent}.asDouble, double({parent}.asInt))"


def _bucket_counts_sql(parent: str) -> str:
    return f"coalesce(try_cast({parent}.bucketCounts AS array<bigint>), array())"


def _exp_buckets_sql(buckets: str) -> str:
    fields = f"coalesce({buckets}.offset, 0) AS offset, {_bucket_counts_sql(buckets)} AS bucket_counts"
    return f"if({buckets} IS NULL, NULL, struct({fields}))"
