"""Prefilter rows before a shuffle using a Bloom filter stored as a DataFrame.

The filter has no false negatives but allows false positives, so an exact check must follow. Its
bit array is at most 32 MB regardless of the number of keys, which makes it safe to broadcast: more
keys only raise the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE_COLUMN = "_suspect"

# A key's hash selects one of 2**18 blocks, one word in that block, and three bits in that word.
_WORDS_PER_BLOCK = 16
_BLOCK_INDEX_SQL = "shiftrightunsigned(_hash, 46)"
_WORD_INDEX_SQL = f"int(pmod(shiftright(_hash, 18), {_WORDS_PER_BLOCK}))"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], *, repeated: bool = False
) -> DataFrame:
    """Build a Bloom filter of the `keys` in `df`, or of only the duplicated keys if `repeated`."""
    hashes_df = df.select(F.xxhash64(*keys).alias("_hash"))
    if repeated:
        hashes_df = hashes_df.groupBy("_hash").count().filter("count > 1")
    masks_df = hashes_df.selectExpr(
        f"{_BLOCK_INDEX_SQL} AS _block",
        f"{_WORD_INDEX_SQL} AS word",
        f"{_BIT_MASK_SQL} AS bits",
    )
    words_df = masks_df.groupBy("_block", "word").agg(F.bit_or("bits").alias("bits"))
    sparse_words = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "used"
    )
    dense_words_sql = ", ".join(
        f"coalesce(used[{word}], 0L)" for word in range(_WORDS_PER_BLOCK)
    )
    return (
        words_df.groupBy("_block")
        .agg(sparse_words)
        .selectExpr("_block", f"array({dense_words_sql}) AS _words")
    )


def with_bloom_match(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add `CANDIDATE_COLUMN`, false only if the row's `keys` are absent from `bloom_filter`."""
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys)).withColumn(
        "_block", F.expr(_BLOCK_INDEX_SQL)
    )
    might_contain = F.expr(
        f"coalesce((_words[{_WORD_INDEX_SQL}] & ({_BIT_MASK_SQL})) = ({_BIT_MASK_SQL}), false)"
    )
    joined_df = hashed_df.join(F.broadcast(bloom_filter), "_block", "left")
    return joined_df.select(*df.columns, might_contain.alias(CANDIDATE_COLUMN))


def prefilter_by_keys(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Keep rows whose `keys` occur in `keys_df`, plus false positives, without shuffling `df`."""
    return (
        with_bloom_match(df, keys, build_bloom_filter(keys_df, keys))
        .filter(CANDIDATE_COLUMN)
        .drop(CANDIDATE_COLUMN)
    )
