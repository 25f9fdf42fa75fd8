"""Test quality counts against a brute-force reference, and the cutoffs' statistical guarantee."""

import math
import re
from collections import Counter

import pytest

from fleetgauge.llm import quality, queries, risk_control
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_ROWS, documents, labels, random_text

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_corpus_counts_match_reference(spark, corpus, texts):
    result_df = queries.quality_verdicts(spark, corpus).select("doc_id", *BASE_COLUMNS)
    assert_rows_equal(
        result_df,
        [(doc_id, *reference_base_counts(text)) for doc_id, text in texts.items()],
    )


def test_edge_case_rows_are_counted_and_checked_against_base_rules(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(["a a a a", "a b\n\n\na b\na b\r\n<#>", "a b", "c a b c"], 20),
    ]
    docs_df = documents(spark, rows, clashing=True)
    labels_df = labels(spark, [(None, 1, 0), (6, None, None), (4, 0, 0), (4, 1, 0)])
    result_df = quality.evaluate_quality(docs_df, labels_df).select(
        "doc_id", *BASE_COLUMNS, "kept"
    )
    assert_rows_equal(
        result_df,
        [
            (i, *reference_base_counts(text), not reference_base_counts(text)[-1])
            for i, text in rows
        ],
    )
    measured_df = quality.measure_quality(docs_df)
    cutoffs = quality.calibrate_cutoffs(measured_df, labels_df)
    samples.assert_extra_columns_preserved(quality.apply_cutoffs(measured_df, cutoffs))
    assert (
        quality.evaluate_quality(documents(spark, []), labels(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 90), (3, 40), (30, 900), (899, 900)]
)
def test_binomial_bounds_are_exact(failures, trials):
    def cdf(p):
        counts = range(failures + 1)
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in counts
        )

    assert risk_control.binomial_cdf(failures, trials, 0.05) == pytest.approx(cdf(0.05))
    bound = risk_control.binomial_upper_bound(failures, trials, 0.01)
    assert cdf(bound) == pytest.approx(0.01, rel=1e-4)


def test_risk_budget_is_split_across_strata(spark):
    def get_slack_by_stratum(**strata):
        rows = [
            (name, excess) for name, excesses in strata.items() for excess in excesses
        ]
        holdout_df = spark.createDataFrame(rows, "stratum string, excess int")
        return dict(
            collect_rows(
                risk_control.calibrate_slack(holdout_df, 0.05, 0.05).select(
                    "stratum", "slack"
                )
            )
        )

    # Zero failures in n trials bounds the failure rate at 5% with significance level 0.95^n,
    # so a level of 0.05 needs 59 trials and a level of 0.025 needs 72.
    assert get_slack_by_stratum(a=[0] * 59) == {"a": 0}
    assert get_slack_by_stratum(a=[0] * 71, b=[0] * 72) == {"a": None, "b": 0}
    assert get_slack_by_stratum(a=[0] * 900 + [3] * 70 + [9] * 30) == {"a": 3}


def test_stratum_with_symbol_heavy_good_texts_gets_looser_cutoffs(spark):
    def make_text_with_symbols(seed, count):
        return random_text(seed).replace(" ", "# ", count)

    rows = [(i, make_text_with_symbols(i, 30 * (i % 2)), "prose") for i in range(3000)]
    rows += [(i, make_text_with_symbols(i, 40), None) for i in range(3000, 3200)]
    rows += [(i, make_text_with_symbols(i, 40), "rare") for i in range(3200, 3210)]
    labels_df = labels(
        spark, [(i, int(i >= 3000 or i % 2 == 0), 0) for i, _, _ in rows]
    )
    measured_df = quality.measure_quality(documents(spark, rows))
    cutoffs = quality.calibrate_cutoffs(measured_df, labels_df)
    result_df = quality.apply_cutoffs(measured_df, cutoffs).join(labels_df, "doc_id")
    assert result_df.filter("kept != (quality = 1)").isEmpty()
    report = {row.stratum: row for row in cutoffs.report().collect()}
    assert report["prose"].symbols < 30 / 80 < 40 / 80 <= report[None].symbols
    assert report["prose"].rate_bound < 0.05 and report["rare"].symbols is None


def test_cutoffs_generalize_to_held_out_labels(spark, large_corpus):
    docs_df = queries.read_table(spark, large_corpus, "documents")
    labels_df = queries.read_table(spark, large_corpus, "labels")
    evaluated_df = quality.evaluate_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    holdout_df = (
        evaluated_df.selectExpr("*", "int(kept) AS k")
        .join(labels_df, "doc_id")
        .filter("doc_id % 2 = 1")
    )
    keep_rates = dict(collect_rows(holdout_df.groupBy("quality").avg("k")))
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2
