"""Test the thresholds, ties and boundaries of the fleet queries with hand-computed cases."""

import math
from datetime import UTC, datetime

import pytest

from fleetgauge.analytics import arrivals, faults, memory, power, thermal, utilization
from fleetgauge.jobs.report import FLEET_QUERIES
from fleetgauge.operators.selection import filter_as_of
from fleetgauge.plans.instants import NOW
from fleetgauge.sources.dataset import Dataset
from tests.builders import at, make_df, make_gauge, make_point
from tests.comparing import assert_rows_equal, collect_rows


def test_ingest_rate_counts_rows_and_names_within_lookback(spark):
    rows = [
        make_gauge("x", -10, 1),
        make_gauge("x", -10, 1),
        make_gauge("y", -10, None),
        make_gauge("x", -901, 1),
    ]
    assert_rows_equal(
        arrivals.ingest_rate(make_df(spark, rows), NOW), [(at(-30), 3, 2)]
    )


def test_lookback_ends_at_current_time_by_default(spark):
    current_offset = (datetime.now(UTC) - NOW).total_seconds()
    rows = [
        make_gauge("temp_c", current_offset - 10, 50, "new"),
        make_gauge("temp_c", current_offset - 900, 90, "old"),
    ]
    assert [
        row.gpu_uuid for row in thermal.hottest_gpus(make_df(spark, rows)).collect()
    ] == ["new"]


def test_future_rows_are_included_without_as_of_filter(spark):
    metrics_df = make_df(
        spark, [make_gauge("temp_c", -10, 50), make_gauge("temp_c", 40, 90)]
    )
    assert thermal.hottest_gpus(metrics_df, NOW).first().temp_c == 90
    assert thermal.hottest_gpus(filter_as_of(metrics_df, NOW), NOW).first().temp_c == 50


def test_percentiles_interpolate_and_sample_count_includes_null_and_nan(spark):
    rows = [
        make_gauge("util_pct", -5, v, cloud="c", region="r")
        for v in (1, 2, 3, 10, None, math.nan)
    ]
    result_df = utilization.utilization_percentiles(make_df(spark, rows), NOW)
    assert_rows_equal(result_df, [("c", "r", 2.5, 8.95, 9.79, 6)])


def test_hottest_gpus_are_ranked_by_latest_reading(spark):
    readings = [
        ("a", -60, 95),
        ("a", -10, 60),
        ("b", -10, 70),
        ("c", -301, 99),
        ("d", -300, 80),
    ]
    metrics_df = make_df(
        spark, [make_gauge("temp_c", time, value, gpu) for gpu, time, value in readings]
    )
    result_df = thermal.hottest_gpus(metrics_df, NOW).select("gpu_uuid", "temp_c")
    assert collect_rows(result_df) == [("d", 80), ("b", 70), ("a", 60)]


def test_consecutive_identical_error_codes_count_as_one_event(spark):
    xid_rows = [
        make_gauge("xid", 10 * i - 100, code)
        for i, code in enumerate([0, 0, 79, 79, 13])
    ]
    metrics_df = make_df(spark, [*xid_rows, make_gauge("xid", -10, 0, "b")])
    assert_rows_equal(faults.xid_errors(metrics_df, NOW), [(None, None, 79.0, 1)])
    assert_rows_equal(
        faults.xid_event_rate(metrics_df, NOW), [(None, None, 2, 2 / 24, 2)]
    )


def test_summed_power_depends_on_scrape_rate_but_mean_power_does_not(spark):
    rows = [
        make_gauge("power_w", second, 500, gpu)
        for gpu in "ab"
        for second in range(-90, -30, 10)
    ]
    assert_rows_equal(
        power.power_draw(make_df(spark, rows), NOW), [(None, at(-90), 6.0)]
    )
    assert_rows_equal(
        power.mean_power_draw(make_df(spark, rows), NOW), [(None, at(-90), 1.0)]
    )


def test_memory_pressure_filters_on_unrounded_ratio(spark):
    memory_by_gpu = {"a": (73728, 8192), "b": (65540, 16380), "c": (65536, 16384)}
    memory_by_gpu |= {"d": (0, 0), "e": (7, None)}
    rows = [
        make_gauge(column, -10, value, gpu)
        for gpu, values in memory_by_gpu.items()
        for column, value in zip(memory.MEMORY_GAUGES, values)
    ]
    result_df = memory.memory_pressure(make_df(spark, rows), NOW).select(
        "gpu_uuid", "pct_used"
    )
    assert collect_rows(result_df) == [("a", 90.0), ("b", 80.0)]


def test_underutilized_p95_interpolates_towards_lowest_busy_sample(spark):
    util_by_gpu = {"steady": [10, 10, 10], "single": [0], "spiky": [1] * 38 + [50, 90]}
    rows = [
        make_gauge("util_pct", -10, value, gpu)
        for gpu, values in util_by_gpu.items()
        for value in values
    ]
    result_df = utilization.underutilized_gpus(make_df(spark, rows), NOW).drop(
        "cloud", "region", "host"
    )
    assert_rows_equal(
        result_df, [("single", 0.0, 0.0, 1), ("spiky", 1 + 0.05 * 49, 178 / 40, 40)]
    )


def test_full_speed_sample_masks_throttling_per_minute_but_not_per_scrape(spark):
    scrapes = [("a", -20, 86, 1410), ("a", -10, 87, 1410), ("b", -20, 86, 1410)]
    scrapes += [("b", -10, 80, 1980), ("c", -10, 85, 1410)]
    rows = [make_gauge("temp_c", time, temp, gpu) for gpu, time, temp, _ in scrapes]
    rows += [
        make_gauge("sm_clock_mhz", time, clock, gpu) for gpu, time, _, clock in scrapes
    ]
    throttled_minutes_df = thermal.thermal_throttling(make_df(spark, rows), NOW)
    assert_rows_equal(throttled_minutes_df, [(None, None, "a", at(-30), 87.0, 1410.0)])
    throttled_samples_df = thermal.find_throttled_samples(
        make_df(spark, rows), NOW
    ).select("gpu_uuid", "time")
    assert_rows_equal(
        throttled_samples_df, [("a", at(-20)), ("a", at(-10)), ("b", at(-20))]
    )


def test_recent_samples_returns_todays_latest_rows_of_any_metric_type(spark):
    rows = [make_gauge("x", -second, 1) for second in range(1, 21)]
    rows += [
        make_point("sum", "total", 0, {"value": 5.0}),
        make_gauge("x", 9, 1) | {"date": at(-900).date()},
    ]
    result = arrivals.recent_samples(make_df(spark, rows), NOW).collect()
    assert [(row.name, row.value) for row in result] == [("total", None)] + [
        ("x", 1.0)
    ] * 19


def test_recent_samples_includes_null_timestamps_last(spark):
    rows = [make_gauge("x", 0, 1) | {"time": None}, make_gauge("y", 0, 2)]
    result = arrivals.recent_samples(make_df(spark, rows), NOW).collect()
    assert [row.name for row in result] == ["y", "x"]


def test_smoothing_matches_ewma_recurrence_over_long_history(spark):
    times = [37.5 * step + 5000 * (step // 500) - 80000 for step in range(1500)]
    temps = [50 + (step * 37) % 41 for step in range(1500)]
    smoothed = [float(temps[0])]
    for prev_time, curr_time, value in zip(times, times[1:], temps[1:]):
        weight = math.exp((prev_time - curr_time) / 60)
        smoothed.append(weight * smoothed[-1] + (1 - weight) * value)
    metrics_df = make_df(
        spark, [make_gauge("temp_c", time, value) for time, value in zip(times, temps)]
    )
    result_df = thermal.smoothed_temperature(metrics_df).select("time", "smoothed_c")
    assert_rows_equal(result_df, zip(map(at, times), smoothed))


@pytest.mark.parametrize(
    "name, key",
    [
        ("ingest_rate", lambda row: -row.minute.timestamp()),
        ("utilization_percentiles", lambda row: (row.cloud or "", row.region or "")),
        ("xid_errors", lambda row: (-row.gpus_affected, -row.max_xid_seen)),
        ("power_draw", lambda row: (-row.minute.timestamp(), row.cloud or "")),
        ("memory_pressure", lambda row: -row.pct_used),
        ("underutilized_gpus", lambda row: row.util_avg),
        ("thermal_throttling", lambda row: (-row.minute.timestamp(), -row.temp_c)),
    ],
)
def test_results_are_sorted_in_dashboard_order(spark, fleet, name, key):
    sort_keys = list(
        map(key, FLEET_QUERIES[name](Dataset(spark, fleet).metrics(), NOW).collect())
    )
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
