"""Flatten OTLP/JSON export requests to one metrics row per datapoint.

Each payload is parsed once and exploded once, with no shuffle, in both batch and streaming.
Attribute lists make up most of a request and are highly repetitive, so they are first read as
strings. Each distinct list is then converted once per request and looked up by binary search.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetgauge.functions import otlp_json
from fleetgauge.functions.attributes import STRICT_JSON_OPTIONS
from fleetgauge.functions.otlp_attributes import (
    attributes_sql,
    parse_attribute_list_sql,
)
from fleetgauge.operators.tagging import (
    promote_service_name,
    record_id,
    record_time_columns,
)
from fleetgauge.schema import (
    LONG,
    OTLP_REQUESTS_SCHEMA,
    STRING,
    extend_schema,
    struct_schema,
)
from fleetgauge.sources.folders import read_files, ensure_parallelism, stream_files

_PASSTHROUGH_COLUMNS = (
    "name",
    "description",
    "unit",
    "metric_type",
    "resource_schema_url",
    "metric_schema_url",
)
# These lists are used for both attribute sets and the record ID, so their indexes are precomputed.
_IDENTITY_ATTRIBUTE_INDEXES = {
    "entry.resource.attributes": "resource_indexes",
    "entry.point.attributes": "point_indexes",
}


def read_requests(
    spark: SparkSession,
    location: str,
    *,
    streaming: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Read raw export requests, one per row, from Parquet or JSON Lines."""
    return (stream_files if streaming else read_files)(
        spark, location, OTLP_REQUESTS_SCHEMA, file_format
    )


def flatten_otlp(
    requests: DataFrame, *, attributes: bool = True, refusal: Column | None = None
) -> DataFrame:
    """Return one unvalidated row per datapoint and one row per malformed request.

    Datapoint rows contain the request columns except the payload, `point_no` (the 1-based position
    in the request) and the metrics table columns. Malformed requests have a null `point_no`,
    `reject_reason` set to 'malformed' and the raw payload in `malformed_payload`.

    `attributes=False` skips attribute conversion. All attribute sets are then null, as are the
    derived `service_name` and `record_id`. A request with a non-null `refusal` is rejected like a
    malformed one, with that value as its `reject_reason`.
    """
    request_columns = [column for column in requests.columns if column != "payload"]
    reject_reason = F.coalesce(F.lit(refusal), F.expr("if(sound, NULL, 'malformed')"))
    parsed = _parse_requests(ensure_parallelism(requests, request_columns)).withColumn(
        "reject_reason", reject_reason
    )
    if attributes:
        attribute_sets_sql = f"transform(lists, l -> {attributes_sql('l')}) AS sets"
        index_exprs = (
            f"transform(entries, entry -> {_attribute_index_sql(list_sql)}) AS {column}"
            for list_sql, column in _IDENTITY_ATTRIBUTE_INDEXES.items()
        )
        parsed = parsed.selectExpr(
            "*",
            attribute_sets_sql,
            "int(array_position(texts, '[]')) - 1 AS empty_index",
        )
        parsed = parsed.selectExpr(
            "*", "transform(sets, s -> to_json(s)) AS spellings", *index_exprs
        )

    def lookup_attributes_sql(
        list_sql: str, array_column: str = "sets", data_type: str = "variant"
    ) -> str:
        index_sql = (
            f"{_IDENTITY_ATTRIBUTE_INDEXES[list_sql]}[n]"
            if list_sql in _IDENTITY_ATTRIBUTE_INDEXES
            else _attribute_index_sql(list_sql)
        )
        return (
            f"get({array_column}, {index_sql})"
            if attributes
            else f"cast(NULL AS {data_type})"
        )

    # Equivalent to `attributes_digest`, but reuses the JSON serialized once per distinct list.
    digest_sql = f"sha2({' || '.join(lookup_attributes_sql(t, 'spellings', 'string') for t in _IDENTITY_ATTRIBUTE_INDEXES)}, 256)"
    entries_sql = f"""transform(entries, (entry, n) -> struct(
        entry AS sent, {otlp_json.resolve_common_fields_sql("entry", lookup_attributes_sql)} AS resolved, {digest_sql} AS digest
    ))"""
    classified_requests = parsed.selectExpr(
        *request_columns,
        "reject_reason",
        "if(reject_reason IS NULL, NULL, payload) AS malformed_payload",
        f"if(reject_reason IS NULL, {entries_sql}, NULL) AS entries",
    )
    return _explode_to_metrics(classified_requests)


def extract_datapoints(requests: DataFrame, *, attributes: bool = True) -> DataFrame:
    """Flatten requests with `flatten_otlp` and drop the rows for malformed requests."""
    return flatten_otlp(requests, attributes=attributes).filter("point_no IS NOT NULL")


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Add `entries`, their raw attribute `texts`, the parsed `lists` and the validity flag `sound`.

    The JSON parser stops after the first value. To detect trailing content, the payload is parsed
    as the middle element of a three-element array, between two sentinels that contain its hash.
    """
    schema = struct_schema(
        items=ArrayType(extend_schema(otlp_json.REQUEST_SCHEMA, _fence=LONG)),
        _unparsed=STRING,
    )
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_unparsed"}
    wrapped_payload_sql = """concat('{"items":[{"_fence":', fence, '},', payload, ',{"_fence":', fence, '}]}')"""
    is_valid_sql = f"""
        read._unparsed IS NULL AND size(read.items) = 3 AND get(read.items, 1) IS NOT NULL
        AND get(read.items, 0)._fence = fence AND get(read.items, 2)._fence = fence
        AND forall(lists, list -> list IS NOT NULL) AND NOT {otlp_json.has_type_mismatch_sql("payload")}
    """
    strides_sql = (
        "transform(sequence(int(log2(size(texts))), 0), power -> shiftleft(1, power))"
    )
    return (
        requests.withColumn("fence", F.xxhash64("payload"))
        .withColumn("read", F.from_json(F.expr(wrapped_payload_sql), schema, options))
        .selectExpr(
            "*", f"{otlp_json.flatten_datapoints_sql('get(read.items, 1)')} AS entries"
        )
        .selectExpr(
            "*", f"{otlp_json.distinct_attribute_lists_sql('entries')} AS texts"
        )
        .selectExpr(
            "*",
            f"transform(texts, text -> {parse_attribute_list_sql('text')}) AS lists",
        )
        .selectExpr("*", f"{is_valid_sql} AS sound", f"{strides_sql} AS strides")
    )


def _attribute_index_sql(list_sql: str) -> str:
    """Build SQL for an attribute list's index in the sorted `texts`, treating null as empty."""
    can_advance_sql = f"get(texts, found + stride) <= {list_sql}"
    binary_search_sql = f"aggregate(strides, 0, (found, stride) -> if({can_advance_sql}, found + stride, found))"
    return f"if({list_sql} IS NULL, empty_index, {binary_search_sql})"


def _explode_to_metrics(classified_requests: DataFrame) -> DataFrame:
    """Explode each request's `entries` into rows with the metrics table columns."""
    request_columns = [
        column for column in classified_requests.columns if column != "entries"
    ]
    points = (
        classified_requests.selectExpr(
            *request_columns, "posexplode_outer(entries) AS (index, entry)"
        )
        .filter("index IS NOT NULL OR reject_reason IS NOT NULL")
        .selectExpr("*", "entry.sent.point", "entry.resolved.*")
    )
    rows = points.selectExpr(
        *request_columns,
        "index + 1 AS point_no",
        "try_cast(point.startTimeUnixNano AS bigint) AS start_time_unix_nano",
        "try_cast(point.timeUnixNano AS bigint) AS time_unix_nano",
        *(f"entry.sent.{column}" for column in _PASSTHROUGH_COLUMNS),
        *(
            f"if(entry.sent.metric_type = '{metric_type}', {payload_sql}, NULL) AS {metric_type}"
            for metric_type, payload_sql in otlp_json.payloads_sql().items()
        ),
        "metadata",
        "resource",
        "instrumentation_scope",
        "entry.digest",
    )
    key_columns = record_time_columns() | {
        "record_id": F.when(F.isnotnull("digest"), record_id("digest"))
    }
    return promote_service_name(rows).withColumns(key_columns).drop("digest")
