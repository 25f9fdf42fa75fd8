"""Lookup joins that measure the lookup table's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 64
_NUM_SALTS = 32


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether the uncompressed size of `df` is small enough to broadcast."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must be unique on `keys`.

    If the lookup table is too large to broadcast, fall back to a salted sort-merge join, which
    spreads hot keys across tasks.
    """
    if fits_broadcast(lookup_df, max_bytes):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    salted_df = df.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), F.lit(_NUM_SALTS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )
