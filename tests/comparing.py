"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from fleetgauge.plans.statements import duckdb_sql
from fleetgauge.sources.dataset import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def count_row_occurrences(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row, comparing nested fields too."""
    return Counter(
        row_json for (row_json,) in collect_rows(df.selectExpr("to_json(struct(*))"))
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[len(expected_rows):][:3]} {expected_rows[len(actual_rows):][:3]}"


def connect_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each table in the dataset."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS FROM read_parquet('{dataset_dir}/{table}.parquet')"
        )
    return connection


def assert_matches_sql(df: DataFrame, query_name: str, dataset_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the named DuckDB query."""
    expected = connect_duckdb(dataset_dir).sql(duckdb_sql(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types)), df.dtypes
    assert_rows_equal(df, expected.fetchall())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot reorder the rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
