"""Near-duplicate detection with SimHash (Charikar, 2002) and exact vantage-point tree search.

Fingerprints are deduplicated first, so exact copies add no search cost. For each 32-bit half, a
tree built on a sample partitions the distinct fingerprints into shards. Each fingerprint is indexed
in its home shard and sent as a probe to any later shard whose boundary is within range. Each shard
searches a local tree and emits enough edges to preserve connectivity rather than all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.batches import iter_equal_runs, map_batches, with_computed_columns
from fleetgauge.llm.components import DisjointSets, connected_components
from fleetgauge.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    key_values,
    unique_column_name,
    sanitize_text,
    anti_join_findings,
)
from fleetgauge.llm.vantage_tree import HALF_MASKS, VantageTree
from fleetgauge.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# The product of these caps the size of the sample used to choose shard boundaries. The sample
# affects only load balancing, never the result.
MAX_SHARDS = 2**13
SAMPLE_PER_SHARD = 64

_SEED = 42
_NUM_SALTS = 4096
_PROBE_BATCHES = 64


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit `fingerprint`: the bitwise strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are weighted by
    frequency. A text shorter than `shingle_words` is a single shingle, and null or blank text
    gives 0.
    """
    compute = partial(_compute_fingerprints, shingle_words)
    return with_computed_columns(docs, sanitize_text(), compute, "fingerprint long")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, shards: int | None = None
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints within `max_distance` bits.

    The edges give the same connected components as the full set of near pairs. More shards mean
    more probes, so the default shard count grows with the square root of the input size.
    """
    n_rows = fingerprints.count()
    shards = min(shards or math.ceil(math.sqrt(n_rows + 1) / 32), MAX_SHARDS)
    sample_size = shards * SAMPLE_PER_SHARD if shards > 1 else 0
    sample_df = fingerprints.select("fingerprint").sample(
        min(1.0, sample_size / (n_rows + 1)), seed=0
    )
    sample = np.unique(sample_df.limit(sample_size).toArrow()["fingerprint"].to_numpy())
    routers = [
        VantageTree(sample.view(np.uint64), mask, SAMPLE_PER_SHARD)
        for mask in HALF_MASKS
    ]
    routed = map_batches(
        fingerprints.select("fingerprint"),
        partial(_route_to_shards, routers, max_distance),
        "shard long, visiting boolean, fingerprint long",
    )
    # The search is expensive relative to its input size, so AQE must not coalesce the partitions.
    sorted_df = routed.repartition(2 * shards, "shard").sortWithinPartitions(
        "shard", "visiting"
    )
    return map_batches(
        sorted_df, partial(_search_shards, max_distance), "a long, b long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`. `component_id` is the minimum doc_id in the connected component, or null if all
    its ids are null. Texts without words are linked like any others.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum doc_id (nulls last) in each near-duplicate group, unchanged.

    Ties are broken by a hash of the text and then of the whole row. Identical rows are kept once.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    duplicates = grouped.filter(
        "doc_key != first.doc_key OR text_hash != first.text_hash"
    )
    row_num_col = unique_column_name(docs, "copy")
    window = Window.partitionBy(*key_values()).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    ranked = anti_join_findings(docs, duplicates).withColumn(
        row_num_col, F.row_number().over(window)
    )
    return ranked.filter(F.col(row_num_col) == 1).drop(row_num_col)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, key and fingerprint, with its group's representative as `first`."""
    keyed = docs.select("doc_id", *key_columns(), "text")
    salt = F.pmod(
        F.xxhash64(*DOC_KEY_COLUMNS, F.spark_partition_id()), F.lit(_NUM_SALTS)
    ).alias("salt")
    fingerprints = materialize(
        with_fingerprint(keyed, shingle_words).drop("text").select("*", salt)
    )
    first_doc = F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    salts = F.collect_set("salt").alias("salts")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(first_doc, salts))
    roots = connected_components(link_fingerprints(distinct, max_distance))
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    # Materialize both sides so Spark can split the skewed join for very large components.
    members = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = materialize(
        members.groupBy("root").agg(F.min("first").alias("first"))
    )
    assigned = members.drop("first").join(representatives, "root")
    # Replicate each fingerprint only for the salts its documents use, so most remain a single row.
    salted = assigned.select("fingerprint", F.explode("salts").alias("salt"), "first")
    return fingerprints.join(salted, ["fingerprint", "salt"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = votes > len(hashes) // 2
    return [np.packbits(majority_bits).view("<i8")]


def _route_to_shards(
    routers: list[VantageTree], reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Route each fingerprint to its home shard and, as a probe, to later shards within `reach`.

    The lowest bit of a shard id identifies the fingerprint half. Each pair only needs to be found
    once, so probes are sent in one direction.
    """
    for batch in batches:
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        for half, router in enumerate(routers):
            home_leaves = np.empty(len(points), np.int64)
            for leaf, member_idx in router.leaves_near(points, 0):
                home_leaves[member_idx] = leaf
            for leaf, nearby_idx in router.leaves_near(points, reach):
                routed_idx = nearby_idx[home_leaves[nearby_idx] <= leaf]
                shard_ids = np.full(len(routed_idx), 2 * leaf + half)
                yield shard_ids, home_leaves[routed_idx] < leaf, points[
                    routed_idx
                ].view(np.int64)


def _search_shards(reach: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Index each shard's own fingerprints in memory, then stream the probes that follow them."""

    def iter_chunks() -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for batch in batches:
            keys = 2 * batch["shard"].to_numpy() + batch["visiting"].to_numpy(
                zero_copy_only=False
            )
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for run in iter_equal_runs(keys):
                yield divmod(keys.item(run.start), 2), points[run]

    indexed_shard, index = None, None
    for (shard_id, is_probe), chunks in groupby(iter_chunks(), itemgetter(0)):
        arrays = map(itemgetter(1), chunks)
        if not is_probe:
            indexed_shard = shard_id
            index = _ShardIndex(
                np.concatenate(list(arrays)), HALF_MASKS[shard_id % 2], reach
            )
            yield index.inner_links()
        elif shard_id == indexed_shard:
            for probe_arrays in batched(arrays, _PROBE_BATCHES):
                yield from index.links_to(np.concatenate(probe_arrays))


class _ShardIndex:
    """Search index over a shard's fingerprints, each mapped to the root of its local component."""

    def __init__(self, points: np.ndarray, half_mask: np.uint64, reach: int) -> None:
        self._residents = points
        self._reach = reach
        self._tree = VantageTree(points, half_mask)
        union_find = DisjointSets(len(points))
        for pairs in self._tree.neighbours(points, reach):
            union_find.link(*pairs)
        self._leaders = union_find.roots(np.arange(len(points)))

    def inner_links(self) -> Iterable[np.ndarray]:
        non_roots = np.flatnonzero(self._leaders != np.arange(len(self._leaders)))
        return self._residents[np.stack([non_roots, self._leaders[non_roots]])].view(
            np.int64
        )

    def links_to(self, probes: np.ndarray) -> Iterator[Iterable[np.ndarray]]:
        for probe_idx, match_idx in self._tree.neighbours(probes, self._reach):
            edge_keys = np.unique(self._leaders[match_idx] * len(probes) + probe_idx)
            root_idx, probe_idx = np.divmod(edge_keys, len(probes))
            yield np.stack([probes[probe_idx], self._residents[root_idx]]).view(
                np.int64
            )
