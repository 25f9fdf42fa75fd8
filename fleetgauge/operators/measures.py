"""Mergeable aggregates that support partial aggregation.

Partial sums, minima and maxima can be merged with the function that produced them, so one
definition covers raw rows, partial batch results and the stored state of a live view.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """An aggregate function that can merge its own partial results, and its input column."""

    aggregate: Callable[[Column | str], Column]
    source: Column | str


Measures = Mapping[str, Measure]


def total(source: Column | str) -> Measure:
    """Return a measure for the sum of `source`."""
    return Measure(F.sum, source)


def max_measure(source: Column | str) -> Measure:
    """Return a measure for the maximum of `source`. Structs compare field by field, nulls first."""
    return Measure(F.max, source)


def min_measure(source: Column | str) -> Measure:
    """Return a measure for the minimum of `source`."""
    return Measure(F.min, source)


def row_count() -> Measure:
    """Return a measure that counts rows."""
    return total(F.lit(1))


def aggregate_measures(
    df: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Group by `keys` and compute one column per measure."""
    return _aggregate_or_distinct(
        df, keys, [m.aggregate(m.source).alias(name) for name, m in measures.items()]
    )


def merge_aggregates(
    partials_df: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Merge partial results from `aggregate_measures` into one row per distinct `keys`."""
    return _aggregate_or_distinct(
        partials_df,
        keys,
        [m.aggregate(name).alias(name) for name, m in measures.items()],
    )


def _aggregate_or_distinct(
    df: DataFrame, keys: Sequence[Column | str], aggregates: list[Column]
) -> DataFrame:
    return (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )
