"""Distributed suffix array over multiple sequences, with repeat detection using LCP intervals.

The input has one row per sequence: a unique numeric id `sequence` and a non-empty array `symbols`.
A suffix is identified by (`sequence`, `offset`) and runs to the end of its sequence. It is
*earlier* than another suffix if that pair is smaller.

To handle skew, no step collects all suffixes that share a prefix. They are pre-aggregated before
each shuffle, range-partitioned for sorting, and joined to materialized tables so that Spark can
split the skewed join for a frequent prefix.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.batches import configure_workers
from fleetgauge.session import materialize

_SUFFIX_COLUMNS = ["sequence", "offset", "length", "rank"]
# Each pass takes about ten stages regardless of row count. A factor of 4 needs half as many passes
# as prefix doubling.
_PREFIX_GROWTH_FACTOR = 4


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return all suffixes with their `length` and a `slot` that increases in lexicographic order.

    Uses prefix quadrupling with discarding (Dementiev et al., 2008). Each pass sorts the suffixes
    that are still tied by their own rank and the ranks one, two and three times `prefix_len` ahead,
    which quadruples the sorted prefix length. `rank` is an array of the ranks assigned in each
    pass. Arrays compare lexicographically, so resolved suffixes need no new rank, and a sequence
    leaves the loop once all its suffixes are resolved.
    """
    symbols = sequences.select("*", F.size("symbols").alias("size")).select(
        "sequence", "size", F.posexplode("symbols").alias("offset", "symbol")
    )
    suffixes = symbols.selectExpr(
        "sequence",
        "offset",
        "size - offset AS length",
        "array(symbol) AS rank",
        "true AS tied",
    )
    sequence_window = Window.partitionBy("sequence")
    offset_window = sequence_window.orderBy("offset")
    finished, prefix_len = [], 1
    while True:
        is_unresolved = F.col("tied") & (F.col("length") > prefix_len)
        next_ranks = F.array(
            *(
                F.lead("rank", step * prefix_len).over(offset_window)
                for step in range(1, _PREFIX_GROWTH_FACTOR)
            )
        )
        paired = materialize(
            suffixes.select(
                *_SUFFIX_COLUMNS,
                F.when(is_unresolved, F.array_compact(next_ranks)).alias("ahead"),
                F.max(is_unresolved).over(sequence_window).alias("busy"),
            )
        )
        finished.append(paired.filter("NOT busy").select(*_SUFFIX_COLUMNS))
        unresolved = paired.filter("ahead IS NOT NULL")
        if unresolved.isEmpty():
            break
        rank_counts = (
            unresolved.groupBy("rank", "ahead").count().orderBy("rank", "ahead")
        )
        new_ranks = materialize(
            rank_counts.withColumn("number", F.monotonically_increasing_id())
        )
        refined = unresolved.join(new_ranks, ["rank", "ahead"]).withColumns(
            {
                "rank": F.array_append("rank", F.col("number")),
                "tied": F.col("count") > 1,
            }
        )
        resolved = paired.filter("busy AND ahead IS NULL").selectExpr(
            *_SUFFIX_COLUMNS, "false AS tied"
        )
        suffixes, prefix_len = (
            refined.select(*_SUFFIX_COLUMNS, "tied").unionByName(resolved),
            _PREFIX_GROWTH_FACTOR * prefix_len,
        )
    sorted_df = reduce(DataFrame.unionByName, finished).orderBy(
        "rank", "sequence", "offset"
    )
    return materialize(sorted_df.withColumn("slot", F.monotonically_increasing_id()))


def with_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add `lcp`: the longest common prefix length of each suffix and its predecessor in `block`.

    If both suffixes start one position after a pair that matched, the LCP is reducible: it is one
    less than that pair's. Only irreducible pairs are compared, up to the bound implied by their
    ranks, so the work is O(n log n) even for long repeats (Karkkainen, Manzini and Puglisi, 2009).
    """
    block_window = Window.partitionBy("block").orderBy("slot")
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    paired = suffixes.withColumns(
        {
            "other": F.coalesce(F.lag("sequence").over(block_window), "sequence"),
            "other_offset": F.lag("offset", 1, 0).over(block_window),
            "other_rank": F.lag("rank").over(block_window),
        }
    ).withColumn(
        "passes", F.coalesce(_common_prefix_length("rank", "other_rank"), F.lit(0))
    )
    alignment = F.struct(
        "other", (F.col("other_offset") - F.col("offset")).alias("shift")
    )
    is_reducible = (
        (F.lag("offset").over(offset_window) == F.col("offset") - 1)
        & (F.lag(alignment).over(offset_window) == alignment)
        & (F.lag("passes").over(offset_window) > 0)
    )
    compare_len = F.when(is_reducible, 0).otherwise(
        F.pow(F.lit(_PREFIX_GROWTH_FACTOR), "passes").cast("int")
    )
    bounded = paired.withColumn("reach", compare_len)

    def slice_symbols(offset_col: str) -> Column:
        return F.slice("symbols", F.col(offset_col) + 1, F.col("reach"))

    prev_sequences = sequences.select(F.col("sequence").alias("other"), "symbols")
    with_prev_symbols = bounded.join(prev_sequences, "other").select(
        *suffixes.columns, "reach", slice_symbols("other_offset").alias("theirs")
    )
    match_end = F.col("offset") + _common_prefix_length(
        slice_symbols("offset"), "theirs"
    )
    compared = with_prev_symbols.join(
        sequences.select("sequence", "symbols"), "sequence"
    ).select(
        *suffixes.columns, F.when(F.col("reach") > 0, match_end).alias("match_end")
    )
    lcp = F.last("match_end", ignorenulls=True).over(offset_window) - F.col("offset")
    return compared.select(*suffixes.columns, lcp.alias("lcp"))


def longest_previous_factors(
    sequences: DataFrame, block_size: int = 2**17
) -> DataFrame:
    """Return `repeat` per suffix: the length of its longest prefix shared with an earlier suffix.

    The first pass sweeps the suffix array in blocks of at most `block_size`. It resolves every
    suffix except the earliest of each LCP interval that touches a block boundary. Those few
    represent their intervals in a second pass, grouped by first symbol.
    """
    configure_workers(sequences.sparkSession)

    def sweep(suffixes: DataFrame, block: Column) -> DataFrame:
        blocks = with_lcp(
            suffixes.select(*_SUFFIX_COLUMNS, "slot", block.alias("block")), sequences
        )
        schema = blocks.selectExpr(
            "*", "0L AS repeat", "true AS settled"
        ).schema.toNullable()
        return blocks.groupBy("block").applyInArrow(_sweep_block, schema)

    first_pass = materialize(
        sweep(build_suffix_array(sequences), F.expr(f"slot div {block_size}"))
    )
    second_pass = sweep(first_pass.filter("NOT settled"), F.col("rank")[0])
    return (
        first_pass.filter("settled")
        .unionByName(second_pass)
        .select("sequence", "offset", "repeat")
    )


def _common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the common prefix length of two arrays, which must not contain nulls."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _sweep_block(block: pa.Table) -> pa.Table:
    """Add `repeat` and `settled` to a block by merging its LCP intervals bottom-up.

    When two intervals merge, the later of their first occurrences is recorded as a repeat.
    """
    block = block.sort_by("slot")
    positions = list(zip(block["sequence"].to_pylist(), block["offset"].to_pylist()))
    adjacent_lcps = block["lcp"].to_numpy()[1:]
    lengths = block["length"].to_numpy()
    repeat_lengths = np.zeros(len(block), np.int64)
    interval_stack: list[tuple[int, int]] = []
    for earliest, next_lcp in enumerate([*adjacent_lcps.tolist(), 0]):
        while interval_stack and interval_stack[-1][0] >= next_lcp:
            depth, later = interval_stack.pop()
            if positions[later] < positions[earliest]:
                earliest, later = later, earliest
            repeat_lengths[later] = depth
        interval_stack.append((next_lcp, earliest))
    lcp_with_first = np.minimum.accumulate(np.append(lengths[0], adjacent_lcps))
    lcp_with_last = np.minimum.accumulate(np.append(lengths[-1], adjacent_lcps[::-1]))[
        ::-1
    ]
    is_resolved = repeat_lengths >= np.maximum(lcp_with_first, lcp_with_last)
    return block.append_column("repeat", [repeat_lengths]).append_column(
        "settled", [is_resolved]
    )
