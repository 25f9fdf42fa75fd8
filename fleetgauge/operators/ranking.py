"""Top-k selection and row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.session import materialize


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`. Each task keeps only its local top `k`."""
    return df.orderBy(*order_by).limit(k)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows per group sorted by `order_by`, with a 1-based `position`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def latest_per(
    df: DataFrame, keys: Sequence[str], ties: Sequence[Column | str] = ("record_id",)
) -> DataFrame:
    """Return the latest row per group, breaking ties by `ties` in descending order, nulls last."""
    order_by = [F.desc(column) for column in ("time", *ties)]
    return top_per_group(df, keys, order_by, 1).drop("position")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group in ascending `order_by` order.

    A window function would sort each group in a single task. Instead, rows are range partitioned
    evenly regardless of skew, and each partition's row numbers are offset by the group's row count
    in earlier partitions.
    """
    tiebreaker = F.spark_partition_id().alias("_origin")
    sort_keys = [*keys, *order_by, "_origin"]
    partitioned_df = df.select("*", tiebreaker).repartitionByRange(*sort_keys)
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_keys).select(
            *df.columns,
            F.struct(*keys).alias("_group"),
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats_df = sorted_df.groupBy("_group", "_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - F.col("size")
    offsets_df = partition_stats_df.select(
        "_group", "_range", (rows_before - F.col("first") + 1).alias("_shift")
    )
    # Materialize the offsets so Spark knows their size and reshuffles the rows only if necessary.
    joined_df = sorted_df.join(materialize(offsets_df), ["_group", "_range"], "left")
    return joined_df.selectExpr(*df.columns, "_serial + _shift AS position")
