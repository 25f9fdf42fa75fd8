"""Time-ordered operators that avoid sorting a key's entire history in one task.

Windows are partitioned by key and time slice. Slice boundaries are handled either by replicating
rows into the next slice (`assign_overlapping_slices`) or by a second pass over the first and last
row of each slice. Unless stated otherwise, the input has at most one row per key and `time`.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_index,
)
from fleetgauge.operators.measures import Measures, max_measure, min_measure

# Long enough that few rows are first or last in their slice, short enough to split a hot key.
SLICE_DURATION = 5 * MINUTE

SPAN_MEASURES = {"start_time": min_measure("time"), "end_time": max_measure("time")}


def assign_overlapping_slices(
    df: DataFrame, overlap: timedelta, slice_duration: timedelta
) -> DataFrame:
    """Assign each row a `slice`, and copy it (`is_copy`) into the next one if within `overlap`."""
    if overlap > slice_duration:
        raise ValueError("A row can only reach into the next slice.")
    first_slice = time_bucket_index("time", slice_duration)
    last_slice = time_bucket_index(
        f"timestamp_micros(unix_micros(time) + {to_micros(overlap)})", slice_duration
    )
    sliced_df = df.withColumn("slice", F.explode(F.sequence(first_slice, last_slice)))
    return sliced_df.withColumn("is_copy", F.col("slice") != first_slice)


def consecutive_intervals(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Keep rows within `max_gap` of the preceding row; add its time and `columns` as `previous`."""
    previous = F.lag(F.struct("time", *columns)).over(_slice_window(keys))
    within_gap = micros_between("previous.time", "time") <= to_micros(max_gap)
    sliced_df = assign_overlapping_slices(df, max_gap, max(SLICE_DURATION, 5 * max_gap))
    lagged_df = sliced_df.withColumn("previous", previous)
    return lagged_df.filter(within_gap & ~F.col("is_copy")).drop("slice", "is_copy")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add a `previous` struct with the `columns` of the key's preceding row, regardless of the gap.

    `keep` filters the result and may reference `previous`. Passing it here rather than filtering
    afterwards also reduces the size of the second shuffle.
    """
    current = F.struct(*columns)
    slice_window = _slice_window(keys)
    keep = F.lit(True) if keep is None else keep
    is_inner = (
        F.lag("time").over(slice_window).isNotNull()
        & F.lead("time").over(slice_window).isNotNull()
    )
    sliced_df = df.withColumn(
        "slice", time_bucket_index("time", SLICE_DURATION)
    ).withColumns(
        {
            "previous": F.lag(current).over(slice_window),
            "inner_slice": F.when(is_inner, F.col("slice")),
        }
    )
    # The first and last rows of a key's slices have a null `inner_slice`, so share a partition.
    boundary_window = Window.partitionBy(*keys, "inner_slice").orderBy("time")
    return (
        sliced_df.filter(F.col("inner_slice").isNull() | keep)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
        )
        .filter(keep)
        .drop("slice", "inner_slice")
    )


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_columns: Sequence[str],
    measures: Measures | None = None,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Aggregate each run of a key's consecutive rows with equal `state_columns` (gaps and islands).

    The comparison is null-safe, and a gap longer than `max_gap` also ends a run. Each output row
    has the run's `state_columns`, `measures`, `start_time`, `end_time` and `next_start`, which is
    null for the key's last run.
    """

    def run_number(
        window: WindowSpec, start_col: str, end_col: str, may_continue: Column
    ) -> Column:
        is_same_run = may_continue & (
            F.lag(F.struct(*state_columns)).over(window) == F.struct(*state_columns)
        )
        if max_gap is not None:
            is_same_run &= micros_between(
                F.lag(end_col).over(window), start_col
            ) <= to_micros(max_gap)
        return F.sum(F.when(is_same_run, 0).otherwise(1)).over(
            _cumulative_window(window)
        )

    measures = {**SPAN_MEASURES, **(measures or {})}
    slice_window = _slice_window(keys)
    numbered_df = df.withColumn(
        "slice", time_bucket_index("time", SLICE_DURATION)
    ).withColumns(
        {
            "piece": run_number(slice_window, "time", "time", F.lit(True)),
            "next_time": F.lead("time").over(slice_window),
        }
    )
    partial_runs_df = numbered_df.groupBy(*keys, "slice", "piece", *state_columns).agg(
        F.max_by("next_time", "time").alias("next_start"),
        *(m.aggregate(m.source).alias(name) for name, m in measures.items()),
    )

    # Only the first and last partial run in a slice can extend across a slice boundary.
    is_first_in_slice = F.col("piece") == 1
    inner_slice = F.when(
        ~is_first_in_slice & F.col("next_start").isNotNull(), F.col("slice")
    )
    boundary_window = Window.partitionBy(*keys, "inner_slice").orderBy("start_time")
    renumbered_df = partial_runs_df.withColumn("inner_slice", inner_slice).withColumns(
        {
            "run": run_number(
                boundary_window, "start_time", "end_time", is_first_in_slice
            ),
            "next_start": F.coalesce(
                "next_start", F.lead("start_time").over(boundary_window)
            ),
        }
    )
    runs_df = renumbered_df.groupBy(*keys, "inner_slice", "run", *state_columns).agg(
        F.max_by("next_start", "start_time").alias("next_start"),
        *(m.aggregate(name).alias(name) for name, m in measures.items()),
    )
    return runs_df.drop("inner_slice", "run")


def assign_session_ids(
    spans_df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Assign one `session` to spans (start_time, end_time) that overlap or are within `max_gap`.

    Pre-aggregate rows into one span per key and time bucket of length `max_gap`. Such a bucket
    cannot contain a session boundary, and this bounds a key's spans per day regardless of its row
    count.
    """
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    max_previous_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(
        micros_between(max_previous_end, "start_time") <= to_micros(max_gap), 0
    ).otherwise(1)
    return spans_df.withColumn("session", F.sum(new_session_flag).over(window))


def with_rolling_max(
    df: DataFrame,
    keys: Sequence[str],
    horizon: timedelta,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Add the maximum of each of `columns` over the key's rows from `time` to `time + horizon`.

    A negative `horizon` looks back. The range excludes `time` and includes `time + horizon`; rows
    may share a timestamp. A sliding window frame would be rescanned for every row. Splitting time
    into blocks of length `horizon` reduces it to two running maxima, one over the rest of the
    current block and one over the start of the next, so the cost is linear at any row density.
    """
    block_micros = abs(to_micros(horizon))
    signed_micros = F.unix_micros("time") * (1 if horizon > timedelta(0) else -1)
    offset = F.pmod(signed_micros, F.lit(block_micros))
    is_copy = F.col("is_copy")
    block_start = signed_micros - offset - F.when(is_copy, block_micros).otherwise(0)
    replicated_df = df.withColumn(
        "is_copy", F.explode(F.expr("array(false, true)"))
    ).withColumns({"offset": offset, "block": block_start})
    block_window = Window.partitionBy(*keys, "block")
    suffix_window = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    max_columns = {
        name: F.greatest(
            F.max(F.when(~is_copy, column)).over(suffix_window),
            F.max(F.when(is_copy, column)).over(prefix_window),
        )
        for name, column in columns.items()
    }
    return (
        replicated_df.withColumns(max_columns)
        .filter(~is_copy)
        .drop("is_copy", "offset", "block")
    )


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "slice").orderBy("time")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
