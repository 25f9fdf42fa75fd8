"""Test flattening and routing of OTLP requests. The malformed payloads are synthetic."""

import json

from fleetgauge import MetricsTable
from fleetgauge.jobs import ingest
from fleetgauge.schema import OTLP_REQUESTS_SCHEMA
from fleetgauge.sources.otlp import flatten_otlp
from fleetgauge.sources.quarantine import Quarantine
from tests.builders import (
    at,
    to_attribute_list,
    make_df,
    to_unix_nanos,
    make_payload,
    make_request,
)
from tests.comparing import assert_rows_equal, collect_rows

TIMESTAMP_FIELDS = {"timeUnixNano": str(to_unix_nanos(0) + 123_456_789)}


def make_metric(metric_type: str, point: dict, name: str = "m", **fields) -> dict:
    return {
        "name": name,
        metric_type: {"dataPoints": [TIMESTAMP_FIELDS | point], **fields},
    }


def flatten_payloads(spark, *payloads: str | None):
    requests = [
        make_request(request_id, payload) for request_id, payload in enumerate(payloads)
    ]
    return flatten_otlp(make_df(spark, requests, OTLP_REQUESTS_SCHEMA))


def test_plan_looks_up_each_attribute_list_once(spark, capsys):
    flatten_payloads(spark, make_payload(make_metric("gauge", {}))).explain()
    attribute_levels = "resource", "scope", "metric", "point", "exemplar"
    assert capsys.readouterr().out.count("aggregate(strides") == len(attribute_levels)


def test_type_mismatches_are_detected_regardless_of_whitespace(spark):
    invalid = [
        {"unit": 1},
        {"unit": []},
        {"unit": {}},
        {"metadata": "[]"},
        {"metadata": True},
    ]
    invalid.append({"metadata": [{"key": "k", "value": {"stringValue": 1}}]})
    valid = [
        {"unit": 'a : "name":1'},
        {"unit": None},
        {"metadata": to_attribute_list({"k": "v"})},
    ]
    docs = [
        json.loads(make_payload(make_metric("gauge", {}) | fields))
        for fields in invalid + valid
    ]
    separators = ":", ": ", " :", "\n:\t"
    payloads = [
        json.dumps(doc, separators=(",", sep)) for sep in separators for doc in docs
    ]
    reasons = (["malformed"] * len(invalid) + [None] * len(valid)) * len(separators)
    result = flatten_payloads(spark, *payloads).select("request_id", "reject_reason")
    assert_rows_equal(result, list(enumerate(reasons)))


def test_all_metric_types_are_ingested_with_defaults(spark, tmp_path):
    exemplar = {
        "asInt": 4,
        "traceId": "t",
        "filteredAttributes": to_attribute_list({"try": 2}),
    }
    payload = make_payload(
        make_metric("gauge", {"asInt": "7", "exemplars": [exemplar]}),
        make_metric(
            "sum", {"asDouble": 12.5}, aggregationTemporality=2, isMonotonic=True
        ),
        make_metric(
            "histogram",
            {"count": "3", "explicitBounds": [10], "bucketCounts": ["1", 2]},
        ),
        make_metric(
            "histogram", {"count": "3", "explicitBounds": [10], "bucketCounts": ["3"]}
        ),
        make_metric(
            "exponentialHistogram", {"positive": {"offset": -1, "bucketCounts": ["1"]}}
        ),
        make_metric(
            "summary", {"count": 4, "sum": 16, "quantileValues": [{"value": 2.5}]}
        ),
        resource={"service.name": "shop"},
    )
    table = MetricsTable(spark, f"{tmp_path}/t")
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    ingest.ingest_otlp(
        make_df(spark, [make_request(1, payload)], OTLP_REQUESTS_SCHEMA),
        table,
        quarantine,
    )

    rows = [
        json.loads(row)
        for (row,) in collect_rows(table.read().selectExpr("to_json(struct(*))"))
    ]
    common_defaults = {"attributes": {}, "flags": 0}
    aggregation_defaults = common_defaults | {
        "exemplars": [],
        "aggregation_temporality": "UNSPECIFIED",
    }
    assert {row["metric_type"]: row[row["metric_type"]] for row in rows} == {
        "gauge": {
            **common_defaults,
            "value": 7,
            "exemplars": [
                {"value": 4, "trace_id": "t", "filtered_attributes": {"try": 2}}
            ],
        },
        "sum": {
            **aggregation_defaults,
            "value": 12.5,
            "aggregation_temporality": "CUMULATIVE",
            "is_monotonic": True,
        },
        "histogram": {
            **aggregation_defaults,
            "count": 3,
            "bucket_counts": [1, 2],
            "explicit_bounds": [10],
        },
        "exponential_histogram": {
            **aggregation_defaults,
            **dict.fromkeys(["count", "scale", "zero_count", "zero_threshold"], 0),
            "positive_bucket": {"offset": -1, "bucket_counts": [1]},
        },
        "summary": {
            **common_defaults,
            "count": 4,
            "sum": 16,
            "quantile_values": [{"quantile": 0, "value": 2.5}],
        },
    }
    keys = table.read().select("service_name", "time", "time_unix_nano").distinct()
    assert_rows_equal(keys, [("shop", at(0.123456), to_unix_nanos(0) + 123_456_789)])
    assert_rows_equal(
        quarantine.read().select("position", "reject_reason"), [(4, "bucket_mismatch")]
    )


def test_ingest_filters_metrics_and_overrides_tags(spark, tmp_path):
    metrics = make_metric("gauge", {}, "wanted"), make_metric("gauge", {}, "unwanted")
    requests = [
        make_request(1, make_payload(*metrics, resource={"service.name": name}))
        for name in "ab"
    ]
    table = MetricsTable(spark, f"{tmp_path}/t")
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    requests_df = make_df(
        spark, [*requests, make_request(2, None)], OTLP_REQUESTS_SCHEMA
    )
    ingest.ingest_otlp(
        requests_df, table, quarantine, keep="want.*", tags={"service.name": "new"}
    )
    assert_rows_equal(
        table.read().select("service_name", "name"), [("new", "wanted")] * 2
    )
    assert table.read().select("record_id").distinct().count() == 1
    assert_rows_equal(quarantine.read().select("reject_reason"), [("malformed",)])


def test_attribute_types_are_preserved_at_any_depth(spark):
    nested = 'the "end" [{\n'
    for level in range(40):
        nested = (
            [level, nested]
            if level % 2
            else {f"level {level}": nested, "none": None, "empty": []}
        )
    attributes = {
        "deep": nested,
        "big": 2**63 - 1,
        "digits": "12",
        "whole": 3.0,
        "flag": False,
    }
    payload = make_payload(
        make_metric("gauge", {"attributes": to_attribute_list(attributes)})
    )
    ((actual,),) = collect_rows(
        flatten_payloads(spark, payload).selectExpr("to_json(gauge.attributes)")
    )
    assert json.dumps(json.loads(actual), sort_keys=True) == json.dumps(
        attributes, sort_keys=True
    )


def test_attribute_list_edge_cases(spark):
    duplicates = (
        to_attribute_list({"k": 1})
        + [{"value": {"intValue": 3}}]
        + to_attribute_list({"k": 2.0})
    )
    values = [
        {"doubleValue": "NaN"},
        {"intValue": 5, "unknown": {"arrayValue": {}}},
        {"bytesValue": "AQI="},
        {"kvlistValue": {"values": duplicates}},
        {"arrayValue": {}},
    ]
    inner = [{"key": key, "value": value} for key, value in zip("abcde", values)]
    outer = [*duplicates, {"key": "inner", "value": {"kvlistValue": {"values": inner}}}]
    result = flatten_payloads(
        spark, make_payload(make_metric("gauge", {"attributes": outer}))
    )
    inner_type = (
        "OBJECT<a: DOUBLE, b: BIGINT, c: STRING, d: OBJECT<k: DOUBLE>, e: ARRAY<VOID>>"
    )
    assert_rows_equal(
        result.selectExpr("schema_of_variant(gauge.attributes)"),
        [(f"OBJECT<inner: {inner_type}, k: DOUBLE>",)],
    )


def test_invalid_json_or_schema_rejects_entire_request(spark):
    valid = make_metric("gauge", {})
    malformed = [
        None,
        "",
        "null",
        "[]",
        "7",
        "{'resourceMetrics':[]}",
        '{"resourceMetrics":{}}',
    ]
    malformed += [
        make_payload(valid)[:-1],
        make_payload(valid) + " trailing",
        f"[{make_payload(valid)}]",
    ]
    # These payloads are intentionally malformed.
    suffixes = [
        f"\n{make_payload(valid)}",
        f",{make_payload(valid)}",
        " garbage }",
        '],"items":[{},{}',
        "]}",
    ]
    malformed += [make_payload(valid) + suffix for suffix in suffixes]
    values = [
        {"intValue": "abc"},
        {"arrayValue": 5},
        {"stringValue": 5},
        {"boolValue": "yes"},
        5,
    ]
    values += [{"arrayValue": {"values": [value]}} for value in values]
    values += [{"kvlistValue": {"values": {}}}]
    points = [{"timeUnixNano": "soon"}, {"exemplars": "none"}]
    points += [
        {"attributes": invalid}
        for invalid in (5, "[]", {"key": "k"}, [5], [{"key": 5}])
    ]
    points += [{"attributes": [{"key": "k", "value": value}]} for value in values]
    malformed += [make_payload(valid, make_metric("gauge", point)) for point in points]
    malformed += [
        make_payload(valid | {"name": {"x": 1}}),
        make_payload(valid | {"unit": 1}),
    ]
    result = flatten_payloads(spark, *malformed, "{}", '{"resourceMetrics":[{}]}\n')
    assert_rows_equal(
        result.select("point_no", "reject_reason", "malformed_payload"),
        [(None, "malformed", payload) for payload in malformed],
    )


def test_unknown_fields_and_nulls_are_accepted(spark):
    unknown_fields = {"extra": {"name": 5, "attributes": {}}}
    attributes = [{"key": "k", "value": {"stringValue": '"name": 5'}} | unknown_fields]
    metric = (
        make_metric("gauge", {"attributes": attributes})
        | unknown_fields
        | {"unit": None, "metadata": None}
    )
    result = flatten_payloads(spark, f" {make_payload(metric)}\r\n")
    assert_rows_equal(result.selectExpr("gauge.attributes:k::string"), [('"name": 5',)])


def test_large_request_preserves_per_point_attributes(spark):
    points = [
        {"asInt": n, "attributes": to_attribute_list({"n": n})} for n in range(3000)
    ]
    result = flatten_payloads(
        spark, make_payload({"name": "m", "gauge": {"dataPoints": points}})
    )
    assert result.filter("gauge.attributes:n::int = gauge.value").count() == 3000


def test_requests_are_routed_by_exact_table_name(spark, tmp_path):
    tables = {
        name: MetricsTable(spark, f"{tmp_path}/tables/{name}")
        for name in ("prod", "stage")
    }
    quarantine = Quarantine(spark, f"{tmp_path}/q")
    names = ["prod", "stage", "Prod", None]
    requests = [
        make_request(
            1, make_payload(make_metric("gauge", {}, f"for {n}")), table_name=n
        )
        for n in names
    ]
    for _ in range(2):
        ingest.route_otlp(
            make_df(spark, requests, OTLP_REQUESTS_SCHEMA),
            tables,
            quarantine,
            once="delivery",
        )
    for name, table in tables.items():
        assert_rows_equal(table.read().select("name"), [(f"for {name}",)])
    assert sorted(path.name for path in (tmp_path / "tables").iterdir()) == [
        "prod",
        "stage",
    ]
    assert_rows_equal(
        quarantine.read().select("table_name", "reject_reason", "content"),
        [
            (row["table_name"], "table_not_found", row["payload"])
            for row in requests[2:]
        ],
    )
