"""Test the suffix array and line deduplication against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
import regex

from fleetgauge.llm import line_dedup, queries, suffix_array
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)


def reference_boilerplate(texts, min_chars):
    lines = (line for text in texts.values() for line in text.split("\n"))
    line_counts = Counter(
        line for line in lines if line.strip(" \t\r\v\f") and len(line) < min_chars
    )
    words_by_line = {
        line: regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()) or [line]
        for line in line_counts
    }
    word_counts = Counter(word for words in words_by_line.values() for word in words)
    for line, words in words_by_line.items():
        same_length_count = sum(
            line_counts[x]
            for x in line_counts
            if x != line and len(words_by_line[x]) == len(words)
        )
        probability = math.prod(
            (word_counts[x] - words.count(x)) / max(word_counts.total(), 1000)
            for x in words
        )
        if line_counts[line] > 3 + 5 * same_length_count * probability:
            yield line


def reference_dedup(texts, min_chars=line_dedup.MIN_RUN_CHARS):
    seen = defaultdict(list)
    boilerplate = set(reference_boilerplate(texts, min_chars))
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        line_numbers = [
            number for number, line in enumerate(lines) if line.strip(" \t\r\v\f")
        ]
        for start in range(len(line_numbers)):
            suffix = [lines[number] for number in line_numbers[start:]]
            run = max(
                (commonprefix([suffix, other]) for other in seen[suffix[0]]),
                key=len,
                default=[],
            )
            if run and (
                len("".join(run)) >= min_chars or boilerplate.intersection(run)
            ):
                removed.update(
                    range(line_numbers[start], line_numbers[start + len(run) - 1] + 1)
                )
            seen[suffix[0]].append(suffix)
        yield doc_id, "\n".join(
            x for i, x in enumerate(lines) if i not in removed
        ), len(removed)


@pytest.fixture(scope="module")
def sequences(spark):
    rng = random.Random(0)
    symbol_lists = [rng.choices([1, 1, 2, 3], k=rng.randint(1, 14)) for _ in range(40)]
    symbol_lists += [[1] * 15, [1, 2] * 7, symbol_lists[0]]
    suffixes = {
        (i, k): symbols[k:]
        for i, symbols in enumerate(symbol_lists)
        for k in range(len(symbols))
    }
    return (
        spark.createDataFrame(
            enumerate(symbol_lists), "sequence long, symbols array<long>"
        ),
        suffixes,
    )


def test_suffixes_are_sorted(sequences):
    sequences_df, suffixes = sequences
    result_df = (
        suffix_array.build_suffix_array(sequences_df)
        .orderBy("slot")
        .select("sequence", "offset")
    )
    assert collect_rows(result_df) == sorted(suffixes, key=suffixes.get)


def test_longest_previous_factors_are_exact_across_block_boundaries(sequences):
    sequences_df, suffixes = sequences
    expected = [
        (
            *position,
            max(
                [
                    0,
                    *(
                        len(commonprefix([suffix, suffixes[x]]))
                        for x in suffixes
                        if x < position
                    ),
                ]
            ),
        )
        for position, suffix in suffixes.items()
    ]
    assert_rows_equal(
        suffix_array.longest_previous_factors(sequences_df, block_size=16), expected
    )


def test_long_repeat_is_found_exactly_with_few_materializations(spark, monkeypatch):
    calls, materialize = [], suffix_array.materialize
    monkeypatch.setattr(
        suffix_array, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    sequences_df = spark.createDataFrame(
        [(0, [7] * 60)], "sequence long, symbols array<long>"
    )
    expected = [(0, 0, 0), *((0, offset, 60 - offset) for offset in range(1, 60))]
    assert_rows_equal(suffix_array.longest_previous_factors(sequences_df), expected)
    assert len(calls) <= 9


def test_corpus_dedup_matches_reference(spark, corpus, texts):
    expected = list(reference_dedup(texts))
    assert_rows_equal(queries.texts_without_repeated_lines(spark, corpus), expected)
    assert 0 < sum(n_removed > 0 for _, _, n_removed in expected) < len(texts)


def test_short_line_is_removed_only_as_part_of_longer_run(spark):
    long_line = random_text(1, 10)
    docs_df = documents(
        spark, [(1, f"ok\n{long_line}\nbye"), (2, f"new\n{long_line}\n\nbye\nmore\nok")]
    )
    assert_rows_equal(
        line_dedup.find_repeated_runs(docs_df), [(2, 1, 3, 2, len(long_line) + 3)]
    )
    assert line_dedup.find_repeated_runs(docs_df, min_lines=3).isEmpty()


def test_short_boilerplate_between_unique_lines_keeps_only_first_occurrence(spark):
    # The header, licence line and footer are synthetic test data.
    format_page = "Home\n{}\nAll rights reserved.\n{}\n* * *".format
    bodies = [(random_text(i, 10), random_text(100 + i, 10)) for i in range(12)]
    docs_df = documents(
        spark, [(i, format_page(*body)) for i, body in enumerate(bodies)]
    )
    deduped_rows = [(i, "\n".join(body), 3) for i, body in enumerate(bodies) if i]
    result_df = line_dedup.dedupe_lines(docs_df).select(
        "doc_id", "text", "n_lines_removed"
    )
    assert_rows_equal(result_df, [(0, format_page(*bodies[0]), 0), *deduped_rows])


def test_frequent_short_line_is_kept_only_if_word_frequencies_explain_it(spark):
    # These replies and the footer are synthetic test data.
    endings = ["Subscribe"] * 8 + ["Yes."] * 8
    endings += [
        f"{prefix}{random_text(i, 1)}." for i in range(100) for prefix in ("", "Yes, ")
    ]
    docs_df = documents(
        spark,
        [(i, f"{random_text(i, 10)}\n{ending}") for i, ending in enumerate(endings)],
    )
    assert_rows_equal(
        line_dedup.find_repeated_runs(docs_df), [(i, 1, 1, 1, 9) for i in range(1, 8)]
    )


def test_handles_edge_case_rows(spark):
    line = random_text(99, 10)
    duplicate_rows = [
        (20, LONG_TEXT),
        (21, "\n".join([line] * 3)),
        (None, random_text(6)),
    ]
    result_df = line_dedup.dedupe_lines(
        documents(spark, EDGE_CASE_ROWS + duplicate_rows, clashing=True)
    )
    expected = [
        *((*row, 0) for row in EDGE_CASE_ROWS),
        (20, "", 8000),
        (21, line, 2),
        (None, "", 1),
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "n_lines_removed"), expected)
    assert_extra_columns_preserved(result_df)
    assert line_dedup.dedupe_lines(documents(spark, [])).collect() == []
