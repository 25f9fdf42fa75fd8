"""Generate a small random dataset dense in ties, nulls, duplicates and boundary values.

Each field is sampled from a handful of values, so collisions that are rare in real data occur
often. All data, including the malformed text, is synthetic.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from fleetgauge.schema import METRIC_COLUMNS
from fleetgauge.vocabulary import GAUGES
from tests.builders import (
    at,
    to_attribute_list,
    to_unix_nanos,
    make_point,
    make_request,
    make_scrape,
    write_dataset,
)

# Timestamps cluster around lookback window boundaries, hour boundaries and midnight.
BURST_OFFSETS = [0, 0, -300, -630, -630, -900, -3600, -4230, -21600, -86400, -87030]
STEP_OFFSETS = [
    -120,
    -90,
    -61,
    -60,
    -30,
    -20,
    -10,
    -1e-6,
    0,
    1e-6,
    10,
    30,
    60,
    60.000001,
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
GAUGE_VALUES = {
    "util_pct": [0, 3.5, 9.99, 10, 55, 100],
    "temp_c": [40, 85, 85.5, 88, 91, 91],
    "sm_clock_mhz": [1410, 1410, 1500, 1979, 1980],
    "used_mib": [0, 80, 81, 900],
    "free_mib": [0, 7, 20],
    "xid": [0, 0, 13, 79, -1],
}
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[1]",
    '"text"',
    '{"uuid":"a", broken',
    "{'uuid':'a'}",
]
MALFORMED_LABEL_SETS = [
    '{a="1",a="2"}',
    "{a=1}",
    '{a="1"',
    "{,}",
    ' {a="1"}',
    '{a="1" b="2"}',
    '{a:b="1"}',
]
GPU_UUIDS = ["a", "a", "a", "b", "c", "idle", "", None]


def write_edge_case_dataset(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    primary_rows = random_metric_rows(rng, 6000)
    conflicting_rows = [
        row | {"gauge": _random_gpu_row(rng)["gauge"]}
        for row in rng.sample(primary_rows, 100)
    ]
    return write_dataset(
        folder,
        otel_metrics=primary_rows,
        replica_metrics=rng.sample(primary_rows, 200)
        + conflicting_rows
        + random_metric_rows(rng, 200),
        scrapes=[_random_scrape(rng, scrape_id) for scrape_id in range(60)],
        scrape_targets=_make_targets(),
        otlp_requests=[_random_request(rng, request_id) for request_id in range(60)],
        collectors=[
            {"collector_id": 1, "collector_name": "one", "cloud_provider": "sky"},
            {"collector_id": 2, "collector_name": "two", "cloud_region": "east"},
        ],
        gpu_snapshots=[_random_snapshot(rng) for _ in range(400)],
    )


def random_metric_rows(rng: random.Random, count: int) -> list[dict]:
    """Return shuffled GPU and application metric rows, including malformed rows and duplicates."""
    rows = []
    for _ in range(count):
        row = (
            _random_gpu_row(rng) if rng.random() < 0.8 else _random_application_row(rng)
        )
        row["record_id"] = rng.choice(["hot", *[f"r{rng.randrange(2 * count)}"] * 5])
        row["resource"] = {"attributes": _random_resource_json(rng)}
        row["metadata"] = rng.choice(['{"origin":"scrape"}', "not json", None])
        if rng.random() < 0.15:
            row[rng.choice(METRIC_COLUMNS)] = None
        if rng.random() < 0.05:
            row |= rng.choice(
                [
                    {"name": ""},
                    {"metric_type": "Gauge"},
                    {"date": at(0).date() - timedelta(days=rng.randrange(3))},
                    {"sum": row.get("gauge"), "gauge": None, "metric_type": "sum"},
                    {"sum": {"value": 1.0, "attributes": '{"uuid":"b"}'}},
                ]
            )
        rows += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def _random_seconds(rng: random.Random) -> float:
    return rng.choice(BURST_OFFSETS) + rng.choice(STEP_OFFSETS)


def _random_number(rng: random.Random, typical_values: list[float]) -> float | None:
    return (
        rng.choice(INVALID_NUMBERS)
        if rng.random() < 0.08
        else float(rng.choice(typical_values))
    )


def _random_json_text(rng: random.Random, attributes: dict) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(INVALID_JSON_OBJECTS)
    pairs = [
        pair for pair in attributes.items() if pair[1] is not None or rng.random() < 0.3
    ]
    rng.shuffle(pairs)
    separators = rng.choice([(",", ":"), (", ", " : ")])
    return json.dumps(
        dict(pairs), separators=separators, ensure_ascii=rng.random() < 0.5
    )


def _random_resource_json(rng: random.Random) -> str | None:
    service_attrs = {
        "service.name": "old",
        "pid": 7,
        "canary": True,
        "zones": ["x"],
        "cpu": {"max": 0.5},
    }
    cloud_attrs = {"cloud.provider": "sky", "cloud.region": rng.choice(["east", None])}
    return _random_json_text(
        rng, rng.choice([service_attrs, service_attrs, cloud_attrs])
    )


def _random_gpu_row(rng: random.Random) -> dict:
    column = rng.choice([*GAUGES, *GAUGE_VALUES, "temp_c", "sm_clock_mhz", "power_w"])
    gpu_uuid = rng.choice(GPU_UUIDS)
    labels = {"uuid": gpu_uuid, "Hostname": "shared", "gpu": 0, "cloud_provider": "sky"}
    typical_values = GAUGE_VALUES.get(column, [0, 120.5, 300, 650])
    if gpu_uuid == "idle":
        labels["Hostname"] = "quiet"
        typical_values = (
            [0, 1.5, 4, 9.99] * 8 + [10] if column == "util_pct" else typical_values
        )
    elif rng.random() < 0.3:
        labels |= rng.choice(
            [
                {"Hostname": rng.choice(["other", "Shared", "", None])},
                {"gpu": rng.choice(["0", 1, None])},
                {"cloud_provider": rng.choice(["sky ", None]), "cloud_region": "süd"},
                {"nested": {"uuid": "decoy"}, "modelName": 'M "9" \\ 😀', "ratio": 1.0},
            ]
        )
    payload = {
        "value": _random_number(rng, typical_values),
        "attributes": _random_json_text(rng, labels),
    }
    return make_point("gauge", GAUGES[column], _random_seconds(rng), payload)


def _random_application_row(rng: random.Random) -> dict:
    bounds = rng.choice([[], [-5.0, 10.0], [1.0, 2.0], [1.0, 2.0, 4.0], [1.0, None]])
    counts = [
        rng.choice([0, 0, 1, 5]) for _ in range(len(bounds) + rng.choice([1, 1, 1, 0]))
    ]

    def random_buckets() -> dict | None:
        bucket_counts = [rng.choice([0, 2, 3]) for _ in range(rng.randrange(4))]
        return rng.choice(
            [None, {"offset": rng.randrange(-5, 4), "bucket_counts": bucket_counts}]
        )

    metric_type, fields = rng.choice(
        [
            (
                "sum",
                {
                    "value": _random_number(rng, [0, 5, 9]),
                    "is_monotonic": rng.random() < 0.8,
                },
            ),
            (
                "histogram",
                {
                    "count": sum(counts),
                    "bucket_counts": counts,
                    "explicit_bounds": bounds,
                },
            ),
            ("summary", {"count": 1}),
            (
                "exponential_histogram",
                {
                    "count": rng.randrange(3),
                    "scale": rng.choice([-1, 0, 2, None]),
                    "zero_count": rng.choice([0, 1, None]),
                    "positive_bucket": random_buckets(),
                    "negative_bucket": random_buckets(),
                },
            ),
        ]
    )
    exemplar = {
        "trace_id": rng.choice(["", None, *"tuvwxyz"]),
        "span_id": rng.choice(["s", "t", None]),
        "value": _random_number(rng, [1, 2, 3]),
        "time_unix_nano": rng.choice([1, 2, None]),
    }
    common_fields = {
        "attributes": _random_json_text(
            rng, {"route": "/x", "code": rng.choice([200, "200"])}
        ),
        "aggregation_temporality": rng.choice(
            ["DELTA", "CUMULATIVE", "CUMULATIVE", "delta"]
        ),
        "exemplars": rng.choice([None, [], [], [exemplar]]),
    }
    return make_point(
        metric_type,
        f"app.{metric_type}",
        _random_seconds(rng),
        fields | common_fields,
        service_name=rng.choice(["shop", "shop", "Shop"]),
        start_time_unix_nano=rng.choice([1, 1, 1, 2, None]),
        unit=rng.choice(["ms", "µs", None]),
    )


def _random_scrape(rng: random.Random, scrape_id: int) -> dict:
    names = [
        GAUGES["util_pct"],
        "DCGM_total",
        "DCGM_lat",
        "DCGM_lat_sum",
        "dcgm_x",
        "x_DCGM_y",
    ]
    label_sets = [
        "",
        "{}",
        '{uuid="a",cloud_provider="own",exported_cloud_provider="older"}',
        '{ uuid="b" ,\tHostname="h, {1} \\"x\\" C:\\\\new\\n\\t", }',
        '{uuid="",cloud_region="süd"}',
    ]
    values = ["1", "-2.5e1", ".5", "+7.", "42", "NaN", "+Inf", "-Inf", "1e999"]

    def random_line() -> str:
        name = rng.choice(names)
        if rng.random() < 0.1:
            metric_type = rng.choice(
                ["gauge", "gauge", "counter", "untyped", "histogram", "odd"]
            )
            return rng.choice(
                [
                    f"# TYPE {name} {metric_type}",
                    f"# HELP {name} A {metric_type}",
                    "# note",
                    "",
                ]
            )
        labels = rng.choice(MALFORMED_LABEL_SETS if rng.random() < 0.08 else label_sets)
        value = rng.choice(
            ["", "N/A", "Inf", "1 2 3", "1\r"] if rng.random() < 0.08 else values
        )
        timestamp = rng.choice(["", "", f" {to_unix_nanos(-3600) // 10**6}", "\t5"])
        indent = rng.choice(["", "", " "])
        separator = rng.choice([" ", " \t"])
        return f"{indent}{name}{labels}{separator}{value}{timestamp}"

    body = "\n".join(random_line() for _ in range(rng.choice([3, 20, 20, 900])))
    return make_scrape(
        scrape_id,
        rng.choice([body] * 6 + [None, "", "<html>\n<body>502</body>"]),
        rng.choice([-3700, -301, -300, -0.5, 0, 0, 4.9]),
        collector_id=rng.choice([1, 1, 2, 3]),
        job=rng.choice(["gpus", "gpus", "spare"]),
        instance=f"h{rng.randrange(5)}",
    )


def _make_targets() -> list[dict]:
    labels_by_instance = {
        "h0": {"cloud_provider": "sky", "cloud_region": "east"},
        "h1": {"cloud_provider": None, "uuid": "forced"},
        "h2": {},
        "h3": None,
        "unused": {"hall": "3"},
    }
    targets = [
        {"job": "gpus", "instance": name, "labels": labels}
        for name, labels in labels_by_instance.items()
    ]
    return targets * 2


def _random_request(rng: random.Random, request_id: int) -> dict:
    def random_list(factory, max_size: int = 3) -> list:
        return [factory() for _ in range(rng.randint(0, max_size))]

    def sample_fields(fields: dict) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.88}

    def int_or_str(number: int) -> int | str:
        return rng.choice([number, str(number)])

    def random_double() -> float | str:
        return rng.choice([0.5, 3, -2.25, 40, 90.0, "NaN", "Infinity", "-Infinity"])

    def random_attributes() -> list[dict]:
        nested = {
            "a": [[{"b": [1.0, None, {"c": {"d": [2**63 - 1]}}]}], []],
            'q"': {},
            "e": "7",
        }
        attributes = {
            "service.name": rng.choice(["shop", 3]),
            "uuid": "a",
            "cloud_provider": rng.choice(["sky", "sea"]),
            "odd": rng.choice([nested, [], [True, "x"], None, 2.0, -(2**63)]),
        }
        return to_attribute_list(sample_fields(attributes)) + rng.choice(
            [[], to_attribute_list({"uuid": 5})]
        )

    def random_datapoint() -> dict:
        exemplar = {
            "asInt": int_or_str(4),
            "traceId": "t",
            "filteredAttributes": random_attributes(),
        }
        buckets = {
            "offset": rng.randint(-3, 3),
            "bucketCounts": random_list(lambda: int_or_str(1)),
        }
        return sample_fields(
            {
                "attributes": random_attributes(),
                "timeUnixNano": int_or_str(
                    rng.choice([0, *[to_unix_nanos(_random_seconds(rng)) + 999] * 9])
                ),
                "startTimeUnixNano": int_or_str(1),
                rng.choice(["asDouble", "unknown"]): random_double(),
                "asInt": int_or_str(7),
                "flags": 1,
                "exemplars": random_list(lambda: sample_fields(exemplar), 1),
                "count": int_or_str(3),
                "sum": random_double(),
                "min": random_double(),
                "bucketCounts": rng.choice(
                    [[int_or_str(1), int_or_str(2)]] * 3 + [[3], []]
                ),
                "explicitBounds": rng.choice([[2.5]] * 3 + [[]]),
                "scale": rng.randint(-2, 2),
                "zeroThreshold": 0.01,
                "positive": sample_fields(buckets),
                "negative": sample_fields(buckets),
                "quantileValues": random_list(
                    lambda: sample_fields({"quantile": 0.5, "value": random_double()})
                ),
            }
        )

    def random_metric() -> dict:
        metric_types = ["summary", "exponentialHistogram", "histogram", "sum", "gauge"]
        data_by_type = {
            metric_type: sample_fields(
                {
                    "dataPoints": random_list(random_datapoint),
                    "aggregationTemporality": rng.randrange(4),
                    "isMonotonic": True,
                }
            )
            for metric_type in rng.sample(metric_types, rng.choice([1, 1, 1, 2]))
        }
        name = rng.choice([GAUGES["util_pct"], "app.x", "app.x", ""])
        return sample_fields(
            {"name": name, "unit": "1", "metadata": random_attributes()} | data_by_type
        )

    def random_scope_metrics() -> dict:
        scope = sample_fields(
            {
                "name": rng.choice("mn"),
                "version": "1",
                "attributes": random_attributes(),
            }
        )
        return sample_fields(
            {"scope": scope, "schemaUrl": "s", "metrics": random_list(random_metric, 4)}
        )

    def random_resource_metrics() -> dict:
        resource = sample_fields(
            {"attributes": random_attributes(), "droppedAttributesCount": 2}
        )
        return sample_fields(
            {
                "resource": resource,
                "schemaUrl": "r",
                "scopeMetrics": random_list(random_scope_metrics),
            }
        )

    payload = json.dumps(
        {"resourceMetrics": random_list(random_resource_metrics)},
        indent=rng.choice([None, 1]),
    )
    bad_payloads = [
        None,
        "",
        "{}",
        "{}",
        "[]",
        "null",
        payload[:-9],
        payload + " x",
        '{"resourceMetrics": 5}',
    ]
    tables = ["ops.fleet.prod_otel_metrics", "ops.fleet.stage_otel_metrics"]
    return make_request(
        request_id,
        rng.choice(bad_payloads) if rng.random() < 0.25 else payload,
        collector_id=rng.randint(1, 4),
        table_name=rng.choice([*tables, *tables, tables[0].upper(), None]),
    )


def _random_snapshot(rng: random.Random) -> dict:
    gpu_uuid = rng.choice([*"abcdefgh", None])
    util = _random_number(rng, [0, 20, 50, 100])
    model = rng.choice(["big", "big", "flat", None])
    return {
        "snapshot_time": at(-630 - 3600 * rng.randint(1, 72) + rng.choice([0, 59])),
        "hostname": "shared",
        "cloud_provider": rng.choice(["sky", None]),
        "gpu_index": rng.choice([0, None]),
        "gpu_uuid": gpu_uuid,
        "model_name": model,
        "util": 30.0 if model == "flat" else util,
        "temp_c": _random_number(rng, [50 + {"a": 40, "b": 7}.get(gpu_uuid, 0)]),
        "power_w": _random_number(rng, [100, 250, 600]),
        "fb_used": _random_number(rng, [0, 40]),
        "fb_total": _random_number(rng, [0, 80, 80]),
        "xid_last": rng.choice([0, 79, None]),
    }
