"""Test each named query against its DuckDB SQL on normal, edge-case, typed and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetgauge import MetricsTable
from fleetgauge.operators.tagging import with_typed_attributes
from fleetgauge.plans.listing import named_queries
from fleetgauge.plans.statements import duckdb_sql, has_sql
from fleetgauge.sources.dataset import Dataset
from tests.comparing import assert_matches_sql

QUERIES = named_queries()

# Each case is (query name, dataset for the Spark query, dataset for the reference SQL).
CASES = [
    (name, dataset, dataset)
    for name in QUERIES
    for dataset in ("fleet", "awkward_fleet", "empty_fleet")
] + [
    (name, "typed_fleet", "awkward_fleet")
    for name in QUERIES
    if has_sql(name) and "FROM otel_metrics" in duckdb_sql(name)
]


@pytest.fixture(scope="module")
def typed_fleet(spark, awkward_fleet, tmp_path_factory) -> str:
    """Write the edge-case metrics as ingest would: VARIANT attributes, partitioned by date."""
    source = Dataset(spark, awkward_fleet)
    target = Dataset(spark, tmp_path_factory.mktemp("typed"))
    for table in ("otel_metrics", "replica_metrics"):
        MetricsTable(spark, target.path(table)).append(
            with_typed_attributes(source.metrics(table))
        )
    return target.folder


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since each uses only one core, and yield the futures."""

    def check_query(name: str, data_dir: str, reference_dir: str) -> None:
        result = QUERIES[name](spark, data_dir)
        if has_sql(name):
            assert_matches_sql(result, name, reference_dir)
        else:
            result.collect()

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(check_query, case[0], *map(request.getfixturevalue, case[1:]))
        for case in (item.callspec.params["case"] for item in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: f"{case[0]}-{case[1]}")
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
