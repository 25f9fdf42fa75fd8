"""Test the convolutional classifier, its thresholds, and its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import queries, toxicity
from fleetgauge.llm.characters import tokenize_words
from fleetgauge.llm.convnet import ConvNet, ConvNetConfig
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    labels,
    random_text,
)

FAST_TRAINING_SETTINGS = toxicity.ToxicitySettings(net=ConvNetConfig(steps=100))


def hash_words(*batch):
    return tokenize_words(pa.array(batch))[:2]


def test_gradients_match_finite_differences():
    batch = hash_words(random_text(1, 9), random_text(2, 4), random_text(3, 1))
    targets = np.array([True, False, True])
    net = ConvNet(ConvNetConfig(buckets=4096, steps=0)).fit([batch[0]] * 3, targets)
    net.embeddings = np.random.default_rng(0).normal(size=net.embeddings.shape)
    net.filters = net.filters.astype(float)
    dense_grads, embedding_rows, sparse_grads = net.gradients(*batch, targets)

    def estimate_gradient(weights, index):
        losses = []
        for delta in (1e-6, -2e-6):
            weights[index] += delta
            losses.append(-np.log(np.abs(net.predict(*batch) - ~targets)).mean())
        return (losses[0] - losses[1]) / 2e-6

    assert dense_grads[0][20, 17] == pytest.approx(
        estimate_gradient(net.filters, (20, 17)), rel=1e-3
    )
    embedding_grad = sparse_grads[embedding_rows == embedding_rows[0], 1].sum()
    assert embedding_grad == pytest.approx(
        estimate_gradient(net.embeddings, (embedding_rows[0], 1)), rel=1e-3
    )


def test_wider_filters_learn_word_order():
    batch = [
        f"{random_text(i % 7, 3)} {['boil the', 'the boil'][i % 2]} pot"
        for i in range(140)
    ]
    hashes, offsets = hash_words(*batch)
    net = ConvNet().fit(np.split(hashes, offsets[1:-1]), np.arange(140) % 2 == 1)
    clean_score, toxic_score = net.predict(
        *hash_words("now boil the pot", "now the boil pot")
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_predicts_held_out_labels(spark, large_corpus):
    labels_df = queries.read_table(spark, large_corpus, "labels")
    holdout_df = (
        queries.toxicity_scores(spark, large_corpus)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    by_label = holdout_df.selectExpr(
        "toxic", "predicted", "int(rejected) AS rejected"
    ).groupBy("toxic")
    clean_rates, toxic_rates = collect_rows(
        by_label.avg("predicted", "rejected").orderBy("toxic").drop("toxic")
    )
    assert max(clean_rates) < 0.02 and min(toxic_rates) > 0.9


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "loud": (0.85, 0.95),
        "shy": (0.1, 0.4),
        None: (0.75, 0.9),
        "plain": (0.1, 0.9),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in [0, 1] * 100
    ]
    rows += [("rare", 0.3, 1), ("rare", 0.1, 0)] * 3
    scored_df = spark.createDataFrame(
        [(i, lang, score) for i, (lang, score, _) in enumerate(rows)],
        ["doc_id", "lang", "score"],
    )
    labels_df = labels(spark, [(i, 1, label) for i, (_, _, label) in enumerate(rows)])
    expected = [("loud", 0.86), ("shy", 0.4), (None, 0.76), ("plain", 0.7)]
    assert_rows_equal(toxicity.calibrate_thresholds(scored_df, labels_df), expected)


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    # "grobnik" is an insult made up for the test.
    training_rows = [
        (100 + i, random_text(i % 20) + " Grobnik!" * (i % 3 == 0)) for i in range(150)
    ]
    label_rows = [(i, 1, int("Grobnik" in text)) for i, text in training_rows]
    label_rows += [
        (None, 1, 1),
        (1, 1, 0),
        (2, 1, None),
        (6, 1, 0),
        (6, 1, 1),
        (999, 1, 1),
    ]
    rows = [*EDGE_CASE_ROWS, *training_rows, (50, EDGE_CASE_ROWS[-1][1] + " grobnik")]
    filtered_df = toxicity.drop_toxic(
        documents(spark, rows, clashing=True),
        labels(spark, label_rows),
        FAST_TRAINING_SETTINGS,
    )
    expected = [(i,) for i, text in rows if "grobnik" not in (text or "").lower()]
    assert_rows_equal(filtered_df.select("doc_id"), expected)
    assert_extra_columns_preserved(filtered_df)


def test_rejects_nothing_without_labels(spark):
    result_df = toxicity.detect_toxicity(
        documents(spark, [(1, "a"), (2, None)]), labels(spark, [])
    )
    assert all(0 < row.score < 0.7 and not row.rejected for row in result_df.collect())
    assert (
        toxicity.detect_toxicity(documents(spark, []), labels(spark, [])).collect()
        == []
    )
