"""Detect benchmark contamination in training documents, including edited copies.

The corpus is scanned twice and never shuffled. The first pass counts the corpus frequency of each
benchmark n-gram. The second joins passages to benchmark items on rare n-grams and aligns them.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.alignment import ItemIndex, MatchRule, SeededAligner
from fleetgauge.llm.batches import map_batches, iter_slices
from fleetgauge.llm.characters import tokenize_words
from fleetgauge.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id_from_key,
    key_columns,
    sanitize_text,
    anti_join_findings,
)
from fleetgauge.session import materialize

# Bytes of benchmark text to index and broadcast at once. Larger benchmarks are searched in chunks.
MAX_INDEX_BYTES = 4 * 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the best match of each benchmark item (`item_id`, `text`) per matching document.

    Output columns are `doc_id`, `item_id`, the alignment `score`, `similarity` (score divided by
    the item's word count), and the match's `start` and exclusive `end` in code points. Case,
    punctuation and whitespace are ignored. Null and empty texts never match, duplicate rows in
    either input count once, and a null item_id is treated as a regular id.
    """
    return (
        _find_leaks_in_chunks(docs, benchmark, rule, max_index_bytes)
        .select(doc_id_from_key(), "*")
        .drop(*DOC_KEY_COLUMNS)
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the most similar leak for each row of `docs`.

    The leak columns are null for clean documents. Similarity ties are broken by lowest item_id.
    """
    leak = F.struct("item_id", "score", "similarity", "start", "end")
    best_leak = F.min(F.struct(-F.col("similarity"), leak.alias("leak")))["leak"]
    leaks = _find_leaks_in_chunks(docs, benchmark, rule, max_index_bytes)
    leaks_by_doc = leaks.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_items"), best_leak.alias("leak")
    )
    joined = docs.select("doc_id", *key_columns()).join(
        leaks_by_doc, list(DOC_KEY_COLUMNS), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "leak IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "leak.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that have no `find_leaks` match, unchanged."""
    return anti_join_findings(
        docs, _find_leaks_in_chunks(docs, benchmark, rule, max_index_bytes)
    )


def _find_leaks_in_chunks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, max_bytes: int
) -> DataFrame:
    texts = docs.select(*key_columns(), sanitize_text().alias("text"))
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_chunks = math.ceil(total_bytes / max_bytes)
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks))
    chunk_leaks = [
        _search_corpus(texts, items.filter(chunk_id == i), rule)
        for i in range(num_chunks)
    ]
    return reduce(DataFrame.unionByName, chunk_leaks)


def _search_corpus(texts: DataFrame, items: DataFrame, rule: MatchRule) -> DataFrame:
    item_table = items.toArrow()
    index = ItemIndex(tokenize_words(item_table["text"].combine_chunks()), rule)
    aligner = SeededAligner(index, _count_corpus_ngrams(texts, index))
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (aligner, item_table["item_id"].combine_chunks())
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_aligner, item_ids = broadcast_state.value
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                if matches := list(
                    local_aligner.matches(tokenize_words(batch["text"][row_slice]))
                ):
                    row_indices, item_indices, *match_columns = map(list, zip(*matches))
                    keys = [
                        batch[name][row_slice].take(row_indices)
                        for name in DOC_KEY_COLUMNS
                    ]
                    yield *keys, item_ids.take(item_indices), *match_columns

    schema = (
        f"doc_key long, text_hash long, item_id {dict(items.dtypes)['item_id']}, "
        "score long, similarity double, start long, end long"
    )
    leaks = materialize(map_batches(texts, align_partition, schema).distinct())
    broadcast_state.unpersist()
    return leaks


def _count_corpus_ngrams(texts: DataFrame, index: ItemIndex) -> np.ndarray:
    """Count the occurrences of each indexed n-gram across the corpus."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_counts = np.zeros(len(broadcast_index.value.grams), np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                np.add.at(
                    local_counts,
                    broadcast_index.value.look_up(
                        tokenize_words(batch["text"][row_slice])
                    )[0],
                    1,
                )
        yield np.flatnonzero(local_counts), local_counts[local_counts > 0]

    partial_counts = map_batches(
        texts.select("text"), count_partition, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    broadcast_index.unpersist()
    counts = np.zeros(len(index.grams), np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return counts
