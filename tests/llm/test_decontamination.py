"""Test seeded alignment against brute-force all-pairs alignment. The edited passages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fleetgauge.llm import alignment, decontamination, queries
from fleetgauge.llm.characters import tokenize_words
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_score(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (1 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[j] - 1))
        best_score = max(best_score, *row)
    return best_score


def test_tokenization_ignores_case_and_punctuation():
    words = tokenize_words(pa.array(["Ça, va 2x!", "", "ça 日本"]))
    assert words.bounds.tolist() == [0, 3, 3, 6] and words.hashes[0] == words.hashes[3]
    assert list(zip(words.starts, words.ends)) == [
        (0, 2),
        (4, 6),
        (7, 9),
        (0, 2),
        (3, 4),
        (4, 5),
    ]


def test_smith_waterman_scores_and_spans_match_reference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item = rng.integers(3, size=12)
        passage = rng.integers(3, size=25)
        score, start, end = alignment.smith_waterman(item, passage)
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


def test_seeded_alignment_matches_brute_force():
    rng = random.Random(0)
    rule = alignment.MatchRule()
    vocabulary = random_text(0, 40).split()
    items = [rng.choices(vocabulary, k=rng.randint(3, 33)) for _ in range(25)]

    def apply_random_edit(word):
        random_word = rng.choice(vocabulary)
        return rng.choices(
            [[word], [], [random_word], [word, random_word]], [10, 1, 1, 2]
        )[0]

    passages = [
        [x for word in rng.choice(items) for x in apply_random_edit(word)]
        for _ in range(250)
    ]
    index = alignment.ItemIndex(tokenize_words(pa.array(map(" ".join, items))), rule)
    aligner = alignment.SeededAligner(index, np.arange(len(index.grams)))
    matches = aligner.matches(tokenize_words(pa.array(map(" ".join, passages))))
    expected = [
        (i, k, score)
        for i, passage in enumerate(passages)
        for k, item in enumerate(items)
        if (score := reference_score(item, passage)) >= rule.needed(len(item))
    ]
    assert (
        sorted(match[:3] for match in matches) == expected and 100 < len(expected) < 250
    )


def test_finds_edited_partial_and_frequent_leaks_regardless_of_index_sharding(spark):
    item = random_text(1, 30)
    long_item = random_text(2, 300)
    edited_item = " ".join(
        "other" if i % 4 == 2 else word for i, word in enumerate(item.split())
    )
    rows = [
        (1, f"😀 {item.upper().replace(' ', ', ')}."),
        (2, f"{random_text(3)} {edited_item} {random_text(4)}"),
        (3, " ".join(long_item.split()[100:113])),
        (4, " ".join(reversed(item.split()))),
        (5, " ".join(item.split()[:7])),
        *((i, item) for i in range(100, 400)),
    ]
    benchmark_df = make_benchmark(
        spark, [(1, item), (2, long_item), (3, random_text(5))]
    )
    expected = [
        (1, 1, 30),
        (2, 1, 16),
        (3, 2, 13),
        *((i, 1, 30) for i in range(100, 400)),
    ]
    for max_bytes in (10**6, 1000):
        leaks_df = decontamination.find_leaks(
            documents(spark, rows), benchmark_df, max_index_bytes=max_bytes
        )
        assert_rows_equal(leaks_df.select("doc_id", "item_id", "score"), expected)
        assert_rows_equal(
            leaks_df.filter("doc_id = 1").select("start", "end"),
            [(2, len(rows[0][1]) - 1)],
        )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus, texts):
    def normalize(text):
        return " ".join(
            "".join(x if x.isalnum() else " " for x in text.lower()).split()
        )

    items = map(
        normalize, pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    )
    prefixes = [" ".join(item.split()[:13]) for item in items]
    expected = [
        (i, any(map(normalize(text).__contains__, prefixes)))
        for i, text in texts.items()
    ]
    assert_rows_equal(
        queries.benchmark_leaks(spark, corpus).select("doc_id", "contaminated"),
        expected,
    )
    assert any(contaminated for _, contaminated in expected)


def test_handles_edge_case_rows(spark):
    benchmark_rows = [(None, random_text(6))] * 2 + [
        (1, None),
        (2, ""),
        (3, "One"),
        (4, LONG_TEXT[-200:]),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    benchmark_df = make_benchmark(spark, benchmark_rows)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    expected = [
        row for row in EDGE_CASE_ROWS if row[1] not in (random_text(6), LONG_TEXT)
    ]
    assert_rows_equal(clean_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(clean_df)
    flagged_df = decontamination.flag_contaminated(docs_df, benchmark_df).filter(
        "contaminated"
    )
    assert_rows_equal(
        flagged_df.select("doc_id", "n_items", "item_id"),
        [(6, 1, None)] * 2 + [(-9, 1, 4)],
    )
    assert (
        decontamination.find_leaks(docs_df, make_benchmark(spark, [])).collect() == []
    )
    assert (
        decontamination.find_leaks(documents(spark, []), benchmark_df).collect() == []
    )
