"""Helpers for building column expressions."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def map_from_dict(entries: Mapping[str, Column | str]) -> Column:
    """Build a map column with literal keys and values that are columns or string literals."""
    return F.create_map(
        *(F.lit(key_or_value) for entry in entries.items() for key_or_value in entry)
    )


def is_in_numbers(column: str, numbers: Collection[int]) -> Column:
    """Check whether a column or SQL expression is in `numbers`. Scales to thousands of values."""
    in_list = ", ".join(map(str, sorted(numbers)))
    return F.expr(f"({column}) IN ({in_list})") if numbers else F.lit(False)
