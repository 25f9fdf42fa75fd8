"""Test the named queries on small inputs against hand-computed results.

Times are offsets in seconds from the reference time ("now"), which is 30 s into a minute
and 630 s after midnight.
"""

import math
from datetime import date

import pytest

from fleetgauge.operators import percentiles
from fleetgauge.operators.series import gauge_samples
from fleetgauge.operators.tagging import with_typed_attributes
from fleetgauge.plans.listing import named_queries
from fleetgauge.vocabulary import GAUGES
from tests.builders import (
    at,
    to_attribute_list,
    make_df,
    make_gauge,
    to_unix_nanos,
    make_payload,
    make_point,
    make_request,
    make_scrape,
    write_dataset,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

NAN, INF = math.nan, math.inf
MIDNIGHT = at(-630)
TODAY = date(2024, 1, 31)
YESTERDAY = date(2024, 1, 30)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, metrics=(), **tables):
        return named_queries()[name](
            spark, write_dataset(tmp_path, otel_metrics=metrics, **tables)
        )

    return run_query


def make_gauge_series(
    column: str, values_by_second: dict, gpu_uuid="a", **labels
) -> list[dict]:
    return [
        make_gauge(column, second, value, gpu_uuid, **labels)
        for second, value in values_by_second.items()
    ]


def make_otlp_requests_table(metric_type: str, *points: dict, **fields) -> dict:
    """Build an `otlp_requests` table with one truncated request and one valid request for metric `m`."""
    payload = make_payload({"name": "m", metric_type: {"dataPoints": points, **fields}})
    return {"otlp_requests": [make_request(0, payload[:-1]), make_request(1, payload)]}


def test_find_idle_hosts(run):
    rows = make_gauge_series("util_pct", {-3601: 99, -3600: 0, 0: 10}, host="idle")
    rows += make_gauge_series("power_w", {0: 60, 10: 80, 20: INF}, host="idle")
    rows += [make_gauge("util_pct", 0, NAN, "b", host="idle")]
    rows += [make_gauge("power_w", 0, None, "c", host="idle")]
    rows += [make_gauge("util_pct", 0, 10, host="busy"), make_gauge("util_pct", 0, 0)]
    rows += [
        make_gauge("util_pct", 0, 0, host="unsure"),
        make_gauge("power_w", 0, 50, "b", host="unsure"),
    ]
    assert_rows_equal(run("idle_hosts", rows), [(None, None, "idle", 1, 9.5, 70.0)])


def test_smoothed_temperature_matches_ewma_after_extreme_outliers(run):
    seconds = [*range(-4290, 0, 60), -629.5, 300, 9000, 30_000, 200_000, 200_001]
    rows, expected = [], []
    for outlier in (70.0, 3.4e38, 1e250, -1.7e308):
        ewma, prev_second = None, None
        for second in sorted([-4350, *seconds]):
            reading = outlier if second == -4290 else 50.0 + second % 7
            decay = 0 if ewma is None else math.exp((prev_second - second) / 60)
            ewma = decay * (ewma or 0) + (1 - decay) * reading
            prev_second = second
            rows.append(make_gauge("temp_c", second, reading, str(outlier)))
            expected.append((str(outlier), at(second), reading, ewma))
    assert_rows_equal(run("smoothed_temperature", rows), expected)


def test_host_energy(run):
    rows = make_gauge_series(
        "power_w", {-660: 100, -600: 200, -570: 400, -550: NAN, -509: 900}, host="h"
    )
    rows += make_gauge_series("util_pct", {-660: 9.9, -600: 10}) + [
        make_gauge("power_w", -660, 100)
    ]
    expected = [
        ("h", YESTERDAY, 1 / 60, 0.0025, 1 / 60, 0.0025),
        ("h", TODAY, 1 / 120, 0.0025, 0.0, 0.0),
    ]
    assert_rows_equal(run("host_energy", rows), expected)


def test_xid_event_context(run):
    rows = make_gauge_series(
        "xid", {-900: 13, -800: 13, 0: 79, 10: 0, 500: NAN, 1000: 79}
    )
    rows += make_gauge_series("temp_c", {-301: 99, -300: 90, -10: 70, -5: NAN, 0: 95})
    rows += make_gauge_series("power_w", {-300: 400}) + make_gauge_series(
        "util_pct", {-1: 50}, "b"
    )
    expected = [
        ("a", at(0), 79.0, 13.0, None, 70.0, 400.0, 90.0),
        ("a", at(1000), 79.0, 0.0, None, None, None, None),
    ]
    assert_rows_equal(run("xid_event_context", rows), expected)


def test_xid_host_incidents(run):
    rows = make_gauge_series("xid", {-99: 0, 0: 13, 120: 79}, "a", host="h")
    rows += make_gauge_series("xid", {-99: 0, 60: 13, 181: 31, 190: 48}, "b", host="h")
    rows += make_gauge_series("xid", {185: 13}, "c", host="h") + make_gauge_series(
        "xid", {-99: 0, 0: 13}, "d"
    )
    assert_rows_equal(
        run("xid_host_incidents", rows * 2), [("h", at(0), at(120), 3, 2, 2)]
    )


def test_find_throttle_episodes(run):
    rows = make_gauge_series(
        "temp_c", {-640: 86, -620: 20, -610: 90, -579: 88, -570: 85, -560: 99}
    )
    clock_speeds = {-640: 495, -620: NAN, -610: 1485, -579: 1782, -570: 9, -560: 1980}
    rows += make_gauge_series("sm_clock_mhz", clock_speeds)
    expected = [
        ("a", at(-640), at(-610), 2, 90.0, 495.0, 50.0),
        ("a", at(-579), at(-579), 1, 88.0, 1782.0, 10.0),
    ]
    assert_rows_equal(run("throttle_episodes", rows), expected)


def test_fleet_utilization_rollup(run):
    rows = make_gauge_series(
        "util_pct", {0: 0, 1: 20, 2: NAN}, cloud="c", region="r", host="h"
    )
    expected = [
        ("fleet", None, None, None, 3, 1, 40.0, 92.0),
        ("cloud", "c", None, None, 2, 1, 10.0, 19.0),
        ("region", "c", "r", None, 2, 1, 10.0, 19.0),
        ("host", "c", "r", "h", 2, 1, 10.0, 19.0),
        *(
            (level, None, None, None, 1, 0, 100.0, 100.0)
            for level in ("cloud", "region", "host")
        ),
    ]
    assert_rows_equal(
        run("fleet_utilization_rollup", [*rows, make_gauge("util_pct", 0, 100, None)]),
        expected,
    )


def test_resample_utilization(run):
    rows = make_gauge_series(
        "util_pct", {-630: 5, -31: 7, -30: NAN}
    ) + make_gauge_series("util_pct", {-630: 6})
    expected = [
        ("a", at(second), 6.0, at(-630))
        for second in (-630, -570, -510, -450, -390, -330)
    ]
    expected += [("a", at(second), 7.0, at(-31)) for second in (-30, 30, 90, 150, 210)]
    assert_rows_equal(run("resample_utilization", rows), expected)


def test_pivot_gpu_minutes(run):
    rows = make_gauge_series(
        "temp_c", {-30: 60, 29.999: 70, 30: INF}
    ) + make_gauge_series("util_pct", {0: 5})
    rows += [
        make_gauge("temp_c", 0, 99) | {"service_name": "other"},
        make_gauge("temp_c", 0, 99, None),
    ]
    expected = [
        ("a", at(-30), 5.0, None, 70.0, *[None] * 8),
        ("a", at(30), *[None] * 11),
    ]
    assert_rows_equal(run("pivot_gpu_minutes", rows), expected)


def test_gpu_scorecard(run):
    throttled_readings = [("temp_c", 0, 86), ("sm_clock_mhz", 0, 9)]
    throttled_rows = [
        make_gauge(*reading, gpu) for gpu in "ab" for reading in throttled_readings
    ]
    rows = (
        throttled_rows
        + make_gauge_series("xid", {-3600: 13, 0: 0})
        + make_gauge_series("temp_c", {10: 40, 20: NAN}, "b")
    )
    rows += make_gauge_series("util_pct", {0: 0, 10: 10}, "c") + make_gauge_series(
        "xid", {-3601: 13}, "c"
    )
    for gpu, used, free in [("d", 81, 19), ("e", 80, 20), ("f", 0, 0)]:
        rows += [
            make_gauge("used_mib", 0, used, gpu),
            make_gauge("free_mib", -10, free, gpu),
        ]
    expected = [
        ("a", None, 86.0, 13.0, None, 1, "faulted"),
        ("b", None, 40.0, None, None, 1, "throttled"),
        ("c", 9.5, None, None, None, 0, "idle"),
        ("d", None, None, None, 0.81, 0, "memory_pressure"),
        ("e", None, None, None, 0.8, 0, "ok"),
        ("f", None, None, None, None, 0, "ok"),
    ]
    assert_rows_equal(run("gpu_scorecard", rows), expected)


def test_nvlink_throughput(run):
    rows = make_gauge_series("nvlink_mb", {-640: 100, -630: 400, -570: 50, -509: 9000})
    rows += [
        make_point(
            "sum",
            GAUGES["nvlink_mb"],
            -499,
            {"value": 9050, "attributes": '{"uuid":"a"}'},
        )
    ]
    assert_rows_equal(
        run("nvlink_throughput", rows), [("a", MIDNIGHT, 400.0, 80.0, 5.0, 30.0, 1)]
    )


def test_gpu_placement_history(run):
    rows = make_gauge_series(
        "xid", {-9000: 0, -20: None, 0: 0}, host="h"
    ) + make_gauge_series("xid", {-20: 0, -10: 0})
    expected = [
        ("a", at(-9000), at(-10), at(-20), "h", None, None, None),
        ("a", at(-10), at(0), at(-10), None, None, None, None),
        ("a", at(0), None, at(0), "h", None, None, None),
    ]
    assert_rows_equal(run("gpu_placement_history", rows), expected)


def test_find_reporting_gaps(run):
    rows = make_gauge_series("xid", {-90.5: 0, -60: None, -30: 0}) + make_gauge_series(
        "other", {-31: 0}, "b"
    )
    expected = [("a", at(-90.5), at(-60), 30.5), ("b", at(-31), None, 31.0)]
    assert_rows_equal(run("reporting_gaps", rows * 2), expected)


def test_target_health(run):
    polls = [
        ("up", -300, "DCGM_X 1"),
        ("up", -300, None),
        ("stale", -301, "DCGM_X NaN"),
    ]
    polls += [("broken", -10, "DCGM_X 1"), ("broken", 0, "DCGM_X one\nother 1")]
    scrapes = [
        make_scrape(i, body, second, instance=name)
        for i, (name, second, body) in enumerate(polls)
    ]
    targets = [{"job": "gpus", "instance": name} for name in ("up", "up", "new")]
    expected = [
        ("gpus", "up", True, 1, 1, at(-300), "up"),
        ("gpus", "stale", False, 1, 1, at(-301), "down"),
        ("gpus", "broken", False, 2, 1, at(-10), "down"),
        ("gpus", "new", True, 0, 0, None, "never_polled"),
    ]
    assert_rows_equal(
        run("target_health", scrapes=scrapes, scrape_targets=targets), expected
    )


def test_delivery_lag_and_clock_skew(run):
    points = [
        {"timeUnixNano": time}
        for time in (to_unix_nanos(5), to_unix_nanos(-120), to_unix_nanos(-220), 0)
    ]
    payload = make_payload(
        {"gauge": {"dataPoints": points}}, resource={"service.instance.id": "i"}
    )
    requests = [make_request(2, payload), make_request(1, payload, collector_id=2)]
    requests += [
        make_request(request_id, None, collector_id=3) for request_id in (3, 4)
    ]
    tables = {
        "otlp_requests": requests,
        "collectors": [{"collector_id": 1, "collector_name": "c"}],
    }
    expected = [
        (1, "c", 1, 1, 3, 1, 120.0, 218.0, 220.0),
        (2, None, 1, 0, 3, 1, 120.0, 218.0, 220.0),
        (3, None, 2, 0, 0, 0, None, None, None),
    ]
    assert_rows_equal(run("delivery_lag", **tables), expected)
    assert_rows_equal(run("fast_clocks", **tables), [(None, "i", 6, 2, 5.0)])


def make_points_with_attributes(*json_strings: str | None, **columns) -> list[dict]:
    return [
        make_point("gauge", "m", i, {"attributes": attrs}, **columns)
        for i, attrs in enumerate(json_strings)
    ]


def test_service_metric_catalog(run):
    rows = make_points_with_attributes(
        '{"a":1,"b":2}', '{ "b":2, "a":1 }', '{"a":"1","b":2}', None, "[]", "{}"
    )
    rows += make_points_with_attributes(
        "{}", unit="s", date=YESTERDAY
    ) + make_points_with_attributes('{"c":3}', date=None)
    expected = [("gpu-fleet", "m", "gauge", 7, 3, at(0), at(5), "s")]
    assert_rows_equal(run("service_metric_catalog", rows), expected)


def test_label_cardinality(run):
    rows = make_points_with_attributes('{"k":3}', '{"k":"3","x":[1]}', '{"k":1.5}')
    rows += make_points_with_attributes('{"k":"😀😀"}', '{"k":"😀😀","K":true}')
    expected = [("m", "k", 4, 2, "3", 2, 2), ("m", "K", 1, 1, "true", 1, 4)]
    assert_rows_equal(run("label_cardinality", rows), expected)


def test_malformed_json_yields_no_labels_for_string_or_typed_attributes(spark):
    # These JSON strings are intentionally malformed.
    suffixes = [" x", "}", ' {"uuid":"b"}', ',{"uuid":"b"}', "]", ",1]"]
    malformed_json = ['{"uuid":"a"}' + suffix for suffix in suffixes]
    malformed_json += ['{"uuid":"a","z":NaN}', '{"uuid":"a","gpu":[}']
    valid_json = [' {"uuid":"a"}\n', '{"z":{"y":"}"},"uuid":"a"}']
    raw_df = make_df(spark, make_points_with_attributes(*malformed_json, *valid_json))
    for df in (raw_df, with_typed_attributes(raw_df)):
        actual = gauge_samples(df, ["gpu_uuid", "gpu_idx"]).orderBy("time").collect()
        assert [row.gpu_uuid for row in actual] == [None] * len(malformed_json) + [
            "a"
        ] * len(valid_json)


def test_find_senders_missing_labels(run):
    fully_labeled = make_gauge("xid", 0, 0, host="h", cloud="c", region="r")
    sender = {"resource": {"attributes": '{"service.instance.id":"i"}'}}
    rows = [
        fully_labeled,
        fully_labeled | sender,
        make_gauge("xid", 0, 0, host="h") | sender,
        make_gauge("other", 0, 0),
    ]
    assert_rows_equal(run("unlabelled_senders", rows), [("i", 2, 0, 0, 1, 1)])


def test_hourly_counter_increase(run):
    def make_counter(
        second, value, start_time=None, temporality="CUMULATIVE", monotonic=True
    ):
        fields = {
            "value": value,
            "aggregation_temporality": temporality,
            "is_monotonic": monotonic,
        }
        return make_point("sum", "m", second, fields, start_time_unix_nano=start_time)

    rows = [
        make_counter(-640, 100, 1),
        make_counter(0, 105),
        make_counter(0, 110),
        make_counter(1, 4, 1),
    ]
    rows += [
        make_counter(2, 7, 2),
        make_counter(3, NAN),
        make_counter(4, 99, monotonic=False),
    ]
    rows += [make_counter(0, 0.5, temporality="DELTA")] * 2
    expected = [
        ("gpu-fleet", "m", at(-4230), 0.0, 1, 0),
        ("gpu-fleet", "m", MIDNIGHT, 21.5, 4, 2),
    ]
    assert_rows_equal(run("counter_increase", rows), expected)


def test_histogram_quantiles(run):
    def make_histogram(second, counts, temporality, bounds=(10, 20)):
        fields = {
            "count": sum(counts),
            "bucket_counts": counts,
            "explicit_bounds": bounds,
        }
        return make_point(
            "histogram", "m", second, fields | {"aggregation_temporality": temporality}
        )

    rows = [
        make_histogram(0, [9, 9, 9], "CUMULATIVE"),
        make_histogram(1, [40, 8, 2], "CUMULATIVE"),
    ]
    rows += [make_histogram(2, [40, 8, 2], "DELTA")] * 2
    rows += [
        make_histogram(3, [0, 0], "DELTA", [5]),
        make_histogram(4, [1, 1], "DELTA"),
    ]
    expected = [
        ("gpu-fleet", "m", 1, 0, None, None, None),
        ("gpu-fleet", "m", 2, 100, 6.25, 19.375, 20.0),
    ]
    assert_rows_equal(run("histogram_quantiles", rows), expected)


def test_merge_exp_histograms(run):
    positive = {"offset": -1, "bucket_counts": [1, 2, 4]}
    fine = {"scale": 1, "zero_count": 7, "positive_bucket": positive}
    coarse = {"scale": 0, "negative_bucket": {"bucket_counts": [0, 5]}}
    rows = [
        make_point(
            "exponential_histogram",
            "m",
            second,
            fields | {"aggregation_temporality": "DELTA"},
        )
        for second, fields in [
            (0, fine),
            (0, fine),
            (1, coarse),
            (2, fine | {"scale": None}),
        ]
    ]
    buckets = [
        ("zero", 0, 7),
        ("positive", -1, 1),
        ("positive", 0, 6),
        ("negative", 1, 5),
    ]
    expected = [
        ("gpu-fleet", "m", side, index, 0, count) for side, index, count in buckets
    ]
    assert_rows_equal(run("merge_exp_histograms", rows), expected)


def test_top_exemplars(run):
    samples = [(trace_id, 1, 1) for trace_id in "fedcba"]
    samples += [("f", 2, 5), ("f", 2, 6), ("", 9, 1), ("g", INF, 1)]
    exemplars = [
        dict(zip(("trace_id", "value", "time_unix_nano"), sample)) for sample in samples
    ]
    top = [("f", 2.0, 6), ("a", 1.0, 1), ("b", 1.0, 1), ("c", 1.0, 1), ("d", 1.0, 1)]
    expected = [
        ("gpu-fleet", "m", rank, trace_id, None, *rest)
        for rank, (trace_id, *rest) in enumerate(top, 1)
    ]
    row = make_point("histogram", "m", 0, {"exemplars": exemplars})
    assert_rows_equal(run("top_exemplars", [row]), expected)


def test_reconcile_feeds(run):
    main = make_gauge_series("m", {0: 1, 1: NAN, 2: 5, 3: 5, 4: 1}) + make_gauge_series(
        "m", {0: 2}
    )
    replica = make_gauge_series("m", {0: 2, 1: None, 2: 8, 3: None, 5: 1})
    replica += [make_gauge("m", 6, 1) | {"record_id": None}]
    expected = [
        ("m", "same", 2, None),
        ("m", "differs", 2, 3.0),
        ("m", "main_only", 1, None),
        ("m", "replica_only", 1, None),
    ]
    assert_rows_equal(run("reconcile_feeds", main, replica_metrics=replica), expected)


def test_debug_sample(run):
    rows = [make_gauge("m", 0.5, value) for value in [*range(205, 1, -1), NAN]] + [
        make_gauge("m", 1, 7)
    ]
    sampled_rows = [(1, None), (2, 2.0), (3, 3.0), (4, 4.0), (5, 5.0), (205, 205.0)]
    actual_df = run("debug_sample", rows).select("second_start", "position", "value")
    assert_rows_equal(
        actual_df, [*((at(0), *row) for row in sampled_rows), (at(1), 1, 7.0)]
    )


def test_unpivot_and_ingest_snapshots(run):
    row = {
        "snapshot_time": at(0),
        "gpu_index": 3,
        "gpu_uuid": "a",
        "util": 50.0,
        "temp_c": NAN,
    }
    tables = {"gpu_snapshots": [row | {"fb_used": 30.0, "fb_total": 80.0}] * 2}
    values = dict(
        util_pct=50, mem_util_pct=35, engine_active=0.5, used_mib=30, free_mib=50
    )
    metric_values = [(GAUGES[column], float(value)) for column, value in values.items()]
    samples = [
        (at(0), name, value, "3", "a", *[None] * 6) for name, value in metric_values
    ]
    assert_rows_equal(run("unpivot_snapshots", **tables), samples * 2)
    assert_rows_equal(
        run("ingest_snapshots", **tables),
        [(TODAY, name, 2, 1, x) for name, x in metric_values],
    )


def test_otlp_number_points(run):
    points = (
        {"asInt": "7", "flags": 1},
        {"asDouble": "NaN", "asInt": 1},
        {"exemplars": [{}, {}]},
    )
    expected = [
        (1, 1, "m", "sum", "finite", 7.0, 1, "UNSPECIFIED", False, 0),
        (1, 2, "m", "sum", "nan", None, 0, "UNSPECIFIED", False, 0),
        (1, 3, "m", "sum", "absent", None, 0, "UNSPECIFIED", False, 2),
    ]
    tables = make_otlp_requests_table("sum", *points, aggregationTemporality=3)
    assert_rows_equal(run("otlp_number_points", **tables), expected)


def test_otlp_histogram_buckets(run):
    valid_point = {
        "count": 3,
        "bucketCounts": ["3", 0],
        "explicitBounds": [5],
        "sum": 4,
        "max": "NaN",
    }
    tables = make_otlp_requests_table(
        "histogram", valid_point | {"count": 4}, valid_point, aggregationTemporality=1
    )
    expected = [
        (1, 2, 1, "m", None, 5.0, 3, 3, 4.0, None, None, "DELTA"),
        (1, 2, 2, "m", 5.0, None, 0, 3, 4.0, None, None, "DELTA"),
    ]
    assert_rows_equal(run("otlp_histogram_buckets", **tables), expected)


def test_otlp_exp_histogram_buckets(run):
    buckets = {
        "positive": {"offset": -1, "bucketCounts": [2, 0]},
        "negative": {"bucketCounts": [1]},
    }
    tables = make_otlp_requests_table(
        "exponentialHistogram", {"scale": -1, "zeroThreshold": 0.1, **buckets}
    )
    expected = [
        (1, 1, "positive", -1, "m", -1, 0, 0.25, 1.0, 2),
        (1, 1, "positive", 0, "m", -1, 0, 1.0, 4.0, 0),
        (1, 1, "negative", 0, "m", -1, 0, -4.0, -1.0, 1),
        (1, 1, "zero", 0, "m", -1, 0, -0.1, 0.1, 0),
    ]
    assert_rows_equal(run("otlp_exp_histogram_buckets", **tables), expected)


def test_otlp_summary_quantiles(run):
    quantiles = [{"value": 3}, {"quantile": 0.5, "value": "NaN"}]
    tables = make_otlp_requests_table(
        "summary", {"count": "2", "sum": 9, "quantileValues": quantiles}, {}
    )
    expected = [
        (1, 1, 1, "m", 2, 9.0, 0.0, 3.0),
        (1, 1, 2, "m", 2, 9.0, 0.5, None),
        (1, 2, 0, "m", 0, None, None, None),
    ]
    assert_rows_equal(run("otlp_summary_quantiles", **tables), expected)


def test_otlp_exemplars(run):
    exemplar = {"timeUnixNano": str(2**62 + 1), "asInt": 4, "traceId": "t"}
    exemplar["filteredAttributes"] = to_attribute_list({"k": 1}) * 2
    expected = [
        (1, 1, 1, "m", "gauge", 2**62 + 1, 4.0, "t", None, 1),
        (1, 1, 2, "m", "gauge", None, None, None, None, 0),
    ]
    tables = make_otlp_requests_table(
        "gauge", {"exemplars": [exemplar, {"asDouble": "-Infinity"}]}, {}
    )
    assert_rows_equal(run("otlp_exemplars", **tables), expected)


def test_otlp_typed_attributes(run):
    attributes = to_attribute_list({"a.b": 1}) + to_attribute_list(
        {"a.b": "7", "none": None, "empty": []}
    )
    attributes += to_attribute_list({"deep": {"list": [2**62 + 1, 3, [True, 0.5]]}})
    expected = [
        ("point", "a.b", "string", 2, None),
        ("point", "none", "null", 2, None),
        ("point", "deep/list/[]", "int", 4, 2**62 + 1),
        ("point", "deep/list/[]/[]", "bool", 2, None),
        ("point", "deep/list/[]/[]", "double", 2, None),
    ]
    tables = make_otlp_requests_table(
        "gauge", {"attributes": attributes}, {"attributes": attributes}
    )
    assert_rows_equal(run("otlp_typed_attributes", **tables), expected)


def test_closed_minute_power_draw(run):
    def make_batch(batch_id, watts_by_second):
        points = [
            {"timeUnixNano": to_unix_nanos(second), "asDouble": value}
            for second, value in watts_by_second.items()
        ]
        metric = {"name": GAUGES["power_w"], "gauge": {"dataPoints": points}}
        return make_request(
            batch_id, make_payload(metric), received_at=at(600 * batch_id)
        )

    # The first batch advances the watermark to 30 s, exactly the end of a one-minute window.
    batches = [
        make_batch(0, {0: 500, 1: NAN, 150: 1}),
        make_batch(1, {29: 9, -99: 9, 30: None, 269.9: 1}),
    ]
    expected = [(None, at(-30), 0.5, 1), (None, at(30), None, 1)]
    assert_rows_equal(run("closed_minute_power_draw", otlp_requests=batches), expected)


@pytest.mark.parametrize(
    "name", ["utilization_percentiles", "gpu_scorecard", "live_underutilized"]
)
def test_distributed_percentile_ranking_matches_reference_sql(
    spark, awkward_fleet, monkeypatch, name
):
    monkeypatch.setattr(percentiles, "MAX_BUFFERED_VALUES", 4)
    assert_matches_sql(named_queries()[name](spark, awkward_fleet), name, awkward_fleet)
