"""Text surprisal, in bits, under per-language character n-gram models of any size.

Models within the broadcast threshold are broadcast in full, which avoids a shuffle. For larger
models, only the costs of the most frequent n-grams are broadcast, and the remaining n-grams are
joined against the model table. The threshold affects only performance, never the result.
"""

from collections.abc import Callable
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import list_array, with_computed_columns
from fleetgauge.llm.characters import splitmix64
from fleetgauge.llm.documents import key_columns, unique_column_name, sanitize_text
from fleetgauge.llm.kneser_ney import NGRAM_ORDER, HashArray, ModelTable, extract_ngrams
from fleetgauge.session import materialize

MAX_BROADCAST_NGRAMS = 1_000_000

_SCORE_SCHEMA = "struct<bits: array<double>, characters: long, missing: array<long>>"
_STEPS_PER_BIT = 16
# Looking up distinct n-grams dominates the runtime, and larger slices mean fewer repeated lookups.
_SLICE_SIZE = 2**20


def with_surprisal(
    docs: DataFrame,
    models: ModelTable,
    output_col: str,
    max_broadcast: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Add the struct `output_col` with the text's `bits` and its number of scored `characters`.

    `bits` has one entry per language in `models.languages`. Null texts and texts without letters
    get zero bits and zero characters. All rows are preserved, including duplicates.
    """
    if models.size <= max_broadcast:
        scored = _with_ngram_costs(docs, models.load().costs, output_col)
        return scored.withColumn(output_col, F.col(output_col).dropFields("missing"))

    join_key = unique_column_name(docs.withColumn(output_col, F.lit(None)), "key")
    keyed = docs.withColumn(join_key, F.struct(*key_columns()))
    lookup_frequent = partial(
        _lookup_costs, _most_frequent_ngram_costs(models, max_broadcast)
    )
    scored = _with_ngram_costs(
        keyed.select(join_key, "text"), lookup_frequent, "own"
    ).select(join_key, "own.*")
    partial_scores = materialize(scored.dropDuplicates([join_key]))
    missing = partial_scores.select(join_key, F.explode("missing").alias("gram"))
    # Materialize both sides so Spark can split the skewed join for an n-gram that is rare in
    # training but frequent in the input.
    missing_costs = missing.join(materialize(models.costs(missing)), "gram")
    all_costs = partial_scores.drop("missing").unionByName(
        missing_costs.selectExpr(join_key, "bits", "0L AS characters")
    )
    bits = F.array(
        *(F.sum(F.col("bits")[lang_idx]) for lang_idx in range(len(models.languages)))
    )
    totals = F.struct(bits.alias("bits"), F.sum("characters").alias("characters"))
    return keyed.join(
        materialize(all_costs.groupBy(join_key).agg(totals.alias(output_col))), join_key
    ).drop(join_key)


def _with_ngram_costs(
    docs: DataFrame, costs_of: Callable, output_col: str
) -> DataFrame:
    compute = partial(_sum_ngram_costs, costs_of)
    return with_computed_columns(
        docs, sanitize_text(), compute, f"{output_col} {_SCORE_SCHEMA}", _SLICE_SIZE
    )


def _sum_ngram_costs(
    costs_of: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> list[pa.Array]:
    """Sum the n-gram costs of each text. N-grams with a NaN cost are returned in `missing`."""
    grams, offsets = extract_ngrams(texts)
    lengths = np.diff(offsets)
    encoded = pa.array(grams).dictionary_encode()
    gram_ids = encoded.indices.to_numpy().astype(np.intp)
    non_empty = lengths > 0
    costs = costs_of(encoded.dictionary.to_numpy())
    bits = np.zeros((len(texts), len(costs)))
    for lang_idx, known in enumerate(np.nan_to_num(costs)):
        bits[non_empty, lang_idx] = np.add.reduceat(
            known.take(gram_ids), offsets[:-1][non_empty]
        )
    missing = np.flatnonzero(np.isnan(costs).any(axis=0).take(gram_ids))
    fields = {
        "bits": list_array(np.arange(len(texts) + 1) * len(costs), bits.ravel()),
        "characters": pa.array(lengths),
        "missing": list_array(
            np.searchsorted(missing, offsets), grams[missing].view(np.int64)
        ),
    }
    return [pa.StructArray.from_arrays(list(fields.values()), list(fields))]


def _most_frequent_ngram_costs(models: ModelTable, max_costs: int) -> HashArray:
    """Collect per-language costs of the most frequent n-grams, selected with a count histogram."""
    top_order_entries = models.entries.filter(F.col("length") == NGRAM_ORDER)
    rarity = F.ceil(-_STEPS_PER_BIT * F.log2(F.sum("seen"))).alias("rarity")
    grams = top_order_entries.groupBy("gram").agg(rarity)
    histogram = sorted(grams.groupBy("rarity").count().collect())
    cum_sizes = accumulate(count * len(models.languages) for _, count in histogram)
    top_buckets = [
        bucket for (bucket, _), size in zip(histogram, cum_sizes) if size <= max_costs
    ]
    table = models.costs(grams.filter(F.col("rarity").isin(top_buckets))).toArrow()
    bits = (
        table["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(models.languages))
    )
    return HashArray.of(table["gram"].to_numpy().view(np.uint64), bits.T)


def _lookup_costs(known: HashArray, grams: np.ndarray) -> np.ndarray:
    return known.get(splitmix64(grams), np.nan)
