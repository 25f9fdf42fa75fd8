"""Test Kneser-Ney models against a recursive reference implementation and check held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import kneser_ney, language, queries
from tests.comparing import collect_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    random_text,
)

TRAINING_TEXTS = ["the cat sat on the mat", "that hat is the best hat", "on and on"]


@pytest.fixture(scope="module")
def models(spark):
    rows = [("xx", 0, text) for text in TRAINING_TEXTS]
    counts = kneser_ney.count_ngrams(
        spark.createDataFrame(rows, ["lang", "fold", "text"])
    )
    return kneser_ney.estimate_models(counts)


def grams_of(text):
    return [f"   {text} "[i : i + 4] for i in range(len(text) + 1)]


def reference_probability(ngram):
    counts = Counter(gram for text in TRAINING_TEXTS for gram in grams_of(text))
    for _ in range(4 - len(ngram)):
        counts = Counter(gram[1:] for gram in counts)
    lower_order_prob = reference_probability(ngram[1:]) if len(ngram) > 1 else 2**-16
    successor_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_cross_entropy_matches_reference(spark, models, max_broadcast):
    raw_to_normalized = {
        "The CAT, 12 hats!": "the cat hats",
        "ü": "ü",
        "zebra on that": "zebra on that",
    }
    expected = [
        np.mean([-math.log2(reference_probability(ngram)) for ngram in grams_of(text)])
        for text in raw_to_normalized.values()
    ]
    docs_df = documents(spark, enumerate(raw_to_normalized))
    predictions_df = language.identify_language(
        docs_df, language.LanguageIdentifier(models), max_broadcast
    )
    assert [
        row.cross_entropy for row in sorted(predictions_df.collect())
    ] == pytest.approx(expected)


def test_models_too_large_to_broadcast_give_the_same_result(spark):
    examples = [
        (1, random_text(1, 300), "a"),
        (2, " ".join(TRAINING_TEXTS), "b"),
        (3, "日本語 naïve", "c"),
    ]
    training_df = documents(spark, examples).selectExpr("*", "0 AS fold")
    identifier = language.LanguageIdentifier(
        kneser_ney.estimate_models(kneser_ney.count_ngrams(training_df))
    )
    assert identifier.models.size > 1000

    def collect_predictions(max_broadcast):
        predictions_df = language.identify_language(
            edge_case_documents(spark), identifier, max_broadcast
        )
        sorted_df = predictions_df.orderBy("doc_id", "text").drop("text")
        return [sorted_df.columns, *map(list, sorted_df.collect())]

    assert collect_predictions(1000) == [
        pytest.approx(row, abs=1e-9) for row in collect_predictions(10**6)
    ]


def test_probabilities_sum_to_one(models):
    loaded_models = models.load()
    for ngram in kneser_ney.extract_ngrams(pa.array(["the hat zzz"]))[0]:
        all_continuations = (ngram >> 16 << 16) + np.arange(2**16, dtype=np.uint64)
        assert loaded_models.probabilities(all_continuations).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_identifies_language_of_held_out_documents(spark, corpus):
    ground_truth_df = queries.read_table(spark, corpus, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.language_predictions(spark, corpus)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    accuracy, rejection_rate, min_score, max_score = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))", "min(score)", "max(score)"
    ).first()
    assert (
        accuracy > 0.98 and rejection_rate < 0.02 and 0 <= min_score <= max_score <= 1
    )


def test_rejects_unknown_languages_with_bounded_false_rejection_rate(spark, corpus):
    docs_df = queries.read_table(spark, corpus, "documents")
    identifier = language.fit_identifier(
        docs_df.filter("doc_id % 5 > 0"), false_rejection=0.2
    )
    known_lang_df = language.identify_language(
        docs_df.filter("doc_id % 5 = 0"), identifier
    )
    assert 0 < known_lang_df.selectExpr("avg(int(rejected))").first()[0] < 0.35
    unknown_lang_df = documents(
        spark, enumerate([random_text(1), "это совсем другой язык"])
    )
    assert (
        language.identify_language(unknown_lang_df, identifier)
        .filter("rejected")
        .count()
        == 2
    )


def test_handles_edge_case_rows(spark):
    training_df = documents(
        spark, [(1, "same", "b"), (2, "same", "a"), (3, None, "c"), (4, "x", None)]
    )
    predictions_df = language.identify_language(
        edge_case_documents(spark), language.fit_identifier(training_df)
    )
    for text, lang_pred, score in collect_rows(
        predictions_df.select("text", "lang_pred", "score")
    ):
        assert (lang_pred, score) == (
            ("a", 0.5) if (text or "").strip() else ("und", 0)
        )
    assert_extra_columns_preserved(predictions_df)


def test_language_is_undetermined_without_training_data_or_letters(spark, models):
    empty_identifier = language.fit_identifier(documents(spark, []))
    predictions_df = language.identify_language(
        documents(spark, [(1, "words")]), empty_identifier
    )
    assert collect_rows(predictions_df.select("lang_pred", "rejected")) == [
        ("und", True)
    ]
    docs_df = documents(spark, enumerate(["12 \u0301 😀", "𐐀"]))
    predictions_df = language.identify_language(
        docs_df, language.LanguageIdentifier(models)
    )
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == ["und", "xx"]
