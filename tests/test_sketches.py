"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import math

import pytest

from fleetgauge.plans.operations import queries as operations
from fleetgauge.plans.services import queries as services
from fleetgauge.plans.statements import duckdb_sql
from tests.builders import make_gauge, write_dataset
from tests.comparing import connect_duckdb, collect_rows


@pytest.fixture(scope="module")
def crowded_fleet(tmp_path_factory) -> str:
    """Write a dataset with more distinct hosts, GPUs and values than any sketch tracks exactly."""

    def get_hostname(index: int) -> str:
        return "hot" if index % 3 == 0 else "warm" if index % 60 == 1 else f"h{index}"

    rows = [
        make_gauge(
            column,
            -index / 20,
            (index * 7919 % 10007) / 100,
            f"g{index}",
            host=get_hostname(index),
        )
        for index in range(30_000)
        for column in ("util_pct", "temp_c")
    ]
    return write_dataset(tmp_path_factory.mktemp("crowded"), otel_metrics=rows)


@pytest.fixture(params=["fleet", "awkward_fleet", "crowded_fleet"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_aggregates(
    dataset_dir: str, group_keys: str, aggregates: str, predicate: str
) -> dict[tuple, tuple]:
    source_sql = duckdb_sql("series_rows")
    query = f"SELECT {group_keys}, {aggregates} FROM ({source_sql}) WHERE {predicate} GROUP BY ALL"
    result = connect_duckdb(dataset_dir).sql(query)
    return {row[:2]: row[2:] for row in result.fetchall()}


def assert_within_one_percent_of_rank(
    estimate: float, values: list, quantile: float
) -> None:
    values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.01) * n), 1)
    max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_utilization_percentiles(spark, folder):
    expected = compute_exact_aggregates(
        folder,
        "cloud, region",
        "count(*), list(value) FILTER (value IS NOT NULL)",
        "name = 'DCGM_FI_DEV_GPU_UTIL' AND time >= '2024-01-30 23:10:30'",
    )
    estimates = collect_rows(operations.approx_utilization_percentiles(spark, folder))
    for *key, p50, p95, p99, sample_count in estimates:
        expected_count, values = expected.pop(tuple(key))
        assert sample_count == expected_count and (p50 is None) == (not values)
        for estimate, quantile in zip(
            (p50, p95, p99), (0.5, 0.95, 0.99) if values else ()
        ):
            assert_within_one_percent_of_rank(estimate, values, quantile)
    assert not expected


def test_daily_temperature(spark, folder):
    expected = compute_exact_aggregates(
        folder,
        "labels ->> 'modelName', time::DATE",
        "count(DISTINCT hour(time)), list(value)",
        "name = 'DCGM_FI_DEV_GPU_TEMP' AND time IS NOT NULL AND value IS NOT NULL",
    )
    estimates = collect_rows(operations.approx_daily_temperature(spark, folder))
    for *key, hours, sample_count, max_temp, p50, p95 in estimates:
        expected_hours, values = expected.pop(tuple(key))
        assert (hours, sample_count, max_temp) == (
            expected_hours,
            len(values),
            max(values),
        )
        assert_within_one_percent_of_rank(p50, values, 0.5)
        assert_within_one_percent_of_rank(p95, values, 0.95)
    assert not expected


def test_active_series(spark, folder):
    expected = compute_exact_aggregates(
        folder,
        "service_name, date_trunc('hour', time)",
        "count(*), count(DISTINCT (name, resource_key, point_key)), count(DISTINCT gpu_uuid)",
        "time IS NOT NULL",
    )
    for *key, row_count, series_count, gpu_count in collect_rows(
        services.approx_active_series(spark, folder)
    ):
        expected_row_count, *expected_distinct_counts = expected.pop(tuple(key))
        assert row_count == expected_row_count
        assert [series_count, gpu_count] == pytest.approx(
            expected_distinct_counts, rel=0.05
        )
    assert not expected


def test_heavy_hitter_hosts(spark, folder):
    exact_counts = dict(
        iter(compute_exact_aggregates(folder, "host", "count(*)", "host IS NOT NULL"))
    )
    total = sum(exact_counts.values())
    heavy_hitters = collect_rows(services.approx_noisy_hosts(spark, folder))
    assert {host for host, n in exact_counts.items() if n > 0.01 * total} <= {
        row[0] for row in heavy_hitters
    }
    for host, estimate, total_rows in heavy_hitters:
        assert total_rows == total and exact_counts[host] >= 0.005 * total
        assert abs(estimate - exact_counts[host]) <= 0.001 * total
