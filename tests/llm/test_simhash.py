"""Test SimHash, vantage-point trees and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetgauge.llm import queries, simhash
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.vantage_tree import HALF_MASKS, VantageTree
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def find_pairs_within_hamming_distance(points, max_distance=3):
    return list(
        zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance))
    )


def reference_connected_components(nodes, edges):
    component_ids = dict(zip(nodes, nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def points():
    """Return chains of similar fingerprints and a dense cluster holding a third of the points."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(200):
        point = rng.getrandbits(64)
        for _ in range(6):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(point)
    fingerprints.update(rng.getrandbits(10) << 54 for _ in range(900))
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("reach", [0, 3, 4])
def test_trees_find_exact_neighbours_and_prune_most_leaves(points, reach):
    trees = [VantageTree(points, mask, leaf_size=8) for mask in HALF_MASKS]
    blocks = [block for tree in trees for block in tree.neighbours(points, reach)]
    assert sorted(
        {pair for block in blocks for pair in zip(*block)}
    ) == find_pairs_within_hamming_distance(points, reach)
    leaf_visits = [
        len(query_indices)
        for tree in trees
        for _, query_indices in tree.leaves_near(points, reach)
    ]
    assert np.mean(leaf_visits) < len(points) / 4


def test_sharding_preserves_components_with_far_fewer_edges_than_pairs(spark, points):
    fingerprints = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = simhash.link_fingerprints(fingerprints_df, shards=8)
    pairs = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_pairs_within_hamming_distance(points)
        if a < b
    ]
    expected = reference_connected_components(fingerprints, pairs)
    assert_rows_equal(
        connected_components(edges_df), [(a, b) for a, b in expected.items() if a != b]
    )
    assert edges_df.count() < len(pairs) / 5


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (500, 500)], "a long, b long"
    )
    assert_rows_equal(
        connected_components(edges_df), [(node, 0) for node in range(1, 100)]
    )


def test_corpus_components_match_reference(spark, corpus, texts):
    ids = list(texts)
    fingerprints = np.array(
        [reference_simhash(text) for text in texts.values()], np.uint64
    )
    component_ids = reference_connected_components(
        ids,
        [(ids[a], ids[b]) for a, b in find_pairs_within_hamming_distance(fingerprints)],
    )
    expected = [
        (i, f"{value:016x}", component_ids[i])
        for i, value in zip(ids, fingerprints.tolist())
    ]
    assert_rows_equal(queries.near_duplicate_components(spark, corpus), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (20, "ONE"),
        (21, "É b"),
        (None, random_text(6).upper()),
    ]
    docs_df = documents(spark, rows, clashing=True)
    for text, fingerprint in collect_rows(
        simhash.with_fingerprint(docs_df).select("text", "fingerprint")
    ):
        assert fingerprint % 2**64 == reference_simhash(text)
    components_df = simhash.near_duplicate_groups(docs_df).select(
        "doc_id", "component_id"
    )
    expected_ids = [1, 1, 1, 4, 5, 6, 6, 6, None, 1, 4, 21, 6]
    assert_rows_equal(
        components_df,
        [(row[0], component_id) for row, component_id in zip(rows, expected_ids)],
    )
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [*rows, EDGE_CASE_ROWS[-1]], clashing=True)
    )
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(1,), (4,), (5,), (6,), (6,), (None,), (21,), (-9,)],
    )
    assert_extra_columns_preserved(deduped_df)
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
