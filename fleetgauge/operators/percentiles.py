"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.session import materialize

# Spark's `percentile` keeps one counter per distinct value of a group; this many take about 10 MB.
MAX_BUFFERED_VALUES = 100_000


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    *aggregates: Column,
    weight: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated percentiles of `value`, plus other `aggregates`, per group.

    `rows` is materialized, so pre-aggregate it by value. Gauges are quantised, so even a very large
    group then has few enough rows for one task to merge its counters. Groups with more than
    `MAX_BUFFERED_VALUES` rows use distributed ranking instead, which gives the same result.

    Args:
        rows: The samples. `value` must be finite or null; nulls are ignored.
        keys: The grouping columns. Null keys form their own group.
        fractions: A mapping from output column name to percentile, from 0 to 1.
        aggregates: Additional aggregates over the same groups.
        weight: The column holding the number of samples that each row represents.
    """
    frequency = F.lit(1) if weight is None else F.col(weight)
    quantiles = list(fractions.values())
    group_key = F.struct(*keys).alias("_group")
    rows, num_rows = _stored(rows)
    large_groups_df = (
        rows.groupBy(group_key).count().filter(F.col("count") > MAX_BUFFERED_VALUES)
    )
    if (
        num_rows <= MAX_BUFFERED_VALUES
        or (large_groups_df := materialize(large_groups_df)).isEmpty()
    ):
        percentiles = F.percentile("value", quantiles, frequency).alias("_percentiles")
        result_df = rows.groupBy(*keys).agg(percentiles, *aggregates)
    else:
        flagged_df = rows.select("*", group_key).join(
            large_groups_df.toDF("_group", "_large"), "_group", "left"
        )
        by_value = flagged_df.filter(
            "_large IS NOT NULL AND value IS NOT NULL"
        ).groupBy("_group", "value")
        large_percentiles_df = _select_by_rank(
            by_value.agg(F.sum(frequency).alias("n")), quantiles
        )
        percentiles = F.percentile(
            F.when(F.isnull("_large"), F.col("value")), quantiles, frequency
        )
        aggregated_df = flagged_df.groupBy(*keys, "_group").agg(
            percentiles.alias("_merged"), *aggregates
        )
        joined_df = aggregated_df.join(large_percentiles_df, "_group", "left")
        combined_percentiles = F.coalesce("_percentiles", "_merged")
        result_df = joined_df.withColumn("_percentiles", combined_percentiles).drop(
            "_merged"
        )
    aggregate_columns = [
        name
        for name in result_df.columns
        if name not in (*keys, "_group", "_percentiles")
    ]
    percentile_columns = [
        F.col("_percentiles")[index].alias(name) for index, name in enumerate(fractions)
    ]
    return result_df.select(*keys, *percentile_columns, *aggregate_columns)


def _stored(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


def _select_by_rank(counts_df: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Compute percentiles from (_group, value) counts without shuffling a group to a single task.

    Range partitioning splits the values into ordered, evenly sized partitions (`band`), whatever
    their distribution. Per-partition counts locate the target ranks, and only the partitions that
    contain one are sorted.
    """
    partitioned_df = counts_df.repartitionByRange("_group", "value")
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    counts_df = materialize(partitioned_df.withColumn("band", F.spark_partition_id()))
    ranks = [f"({fraction!r}D * (total - 1))" for fraction in fractions]

    contains_rank = " OR ".join(
        f"(ceil({r}) >= below AND floor({r}) < below + size)" for r in ranks
    )
    target_partitions_df = (
        counts_df.groupBy("_group", "band")
        .agg(F.sum("n").alias("size"))
        .withColumn("total", F.sum("size").over(Window.partitionBy("_group")))
        .withColumn(
            "below", F.expr("sum(size) OVER (PARTITION BY _group ORDER BY band) - size")
        )
        .filter(contains_rank)
    )
    ranked_df = counts_df.join(target_partitions_df, ["_group", "band"]).withColumn(
        "reached",
        F.expr("below + sum(n) OVER (PARTITION BY _group, band ORDER BY value)"),
    )

    def interpolate(rank: str) -> Column:
        low = F.expr(f"min(value) FILTER (WHERE reached > floor({rank}))")
        high = F.expr(f"min(value) FILTER (WHERE reached > ceil({rank}))")
        high_weight = F.expr(f"max({rank} - floor({rank}))")
        return F.when(low == high, low).otherwise(
            (1 - high_weight) * low + high_weight * high
        )

    return ranked_df.groupBy("_group").agg(
        F.array(*map(interpolate, ranks)).alias("_percentiles")
    )
