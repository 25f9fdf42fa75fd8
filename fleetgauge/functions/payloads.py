"""Column expressions over the five payload structs of a metrics row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.attributes import get_attribute
from fleetgauge.functions.columns import as_column
from fleetgauge.schema import EXEMPLAR_KINDS, PAYLOAD_KINDS


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null. Spark treats NaN as greater than any threshold."""
    return F.when(is_finite(value), as_column(value))


def number_field(field: str) -> Column:
    """Return `field` from the `gauge` struct, or from `sum` if `gauge` is null."""
    return F.expr(f"if(gauge IS NOT NULL, gauge.{field}, sum.{field})")


def point_value() -> Column:
    """Return the value of a gauge or sum row if it is finite, otherwise null."""
    return finite_or_null(number_field("value"))


def payload_kind() -> Column:
    """Return the name of the first non-null payload struct, regardless of `metric_type`."""
    # A null check on a struct reads all its fields from Parquet unless one is also referenced.
    cases = " ".join(
        f"WHEN {kind}.flags = 0 OR {kind} IS NOT NULL THEN '{kind}'"
        for kind in PAYLOAD_KINDS
    )
    return F.expr(f"CASE {cases} END")


def point_attributes() -> Column:
    """Return the attributes of the first non-null payload struct."""
    cases = " ".join(
        f"WHEN {kind} IS NOT NULL THEN {kind}.attributes" for kind in PAYLOAD_KINDS
    )
    return F.expr(f"CASE {cases} END")


def point_attribute(key: str, kinds: Sequence[str] = PAYLOAD_KINDS) -> Column:
    """Return one of the `point_attributes` as a string. On a typed table, reads only that one."""
    result = F.lit(None)
    for kind in reversed(kinds):
        result = F.nvl2(kind, get_attribute(f"{kind}.attributes", key), result)
    return result


def all_exemplars() -> Column:
    """Concatenate the exemplars of all non-null payload structs into one array."""
    arrays = ", ".join(
        f"coalesce({kind}.exemplars, array())" for kind in EXEMPLAR_KINDS
    )
    return F.expr(f"concat({arrays})")


def is_histogram_consistent() -> Column:
    """Check whether the row's histogram is consistent. Never returns null.

    A consistent histogram has one more bucket than bounds and bucket counts that sum to its count,
    or has neither buckets nor bounds. Null arrays count as empty; a null element fails the check.
    """
    counts = "coalesce(histogram.bucket_counts, array())"
    bounds = "coalesce(histogram.explicit_bounds, array())"
    return F.expr(f"""
        (size({counts}) = 0 AND size({bounds}) = 0) OR (
            size({counts}) = size({bounds}) + 1
            AND NOT exists({bounds}, bound -> bound IS NULL)
            AND aggregate({counts}, 0L, (total, n) -> try_add(total, n)) = histogram.count
        ) IS TRUE
    """)
