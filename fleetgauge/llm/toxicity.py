"""Toxicity scoring with a convolutional classifier, and filtering with per-language thresholds.

A score depends only on the text. The amount of labelled data, and therefore the confidence of the
scores, varies by language, so each language is calibrated separately.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import map_batches, iter_slices, with_computed_columns
from fleetgauge.llm.characters import tokenize_words
from fleetgauge.llm.convnet import ConvNet, ConvNetConfig
from fleetgauge.llm.documents import (
    DOC_KEY_COLUMNS,
    assign_fold,
    key_columns,
    clean_labels,
    sanitize_text,
    anti_join_findings,
)
from fleetgauge.operators.joins import lookup_join
from fleetgauge.operators.ranking import top_k
from fleetgauge.session import materialize

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings for the classifier.

    The network is trained on at most `max_examples` documents and `max_example_bytes` of text per
    class. One in `calibration_folds` labelled documents is held out, and the entire holdout set is
    used to calibrate the thresholds. A language with fewer than `min_calibration` held-out
    documents in either class falls back to `default_threshold`.
    """

    max_examples: int = 4000
    max_example_bytes: int = 2**24
    calibration_folds: int = 5
    min_calibration: int = 5
    default_threshold: float = 0.7
    net: ConvNetConfig = ConvNetConfig()


def fit_classifier(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ConvNet:
    """Train on a bounded, deterministic sample of the documents that have a `toxic` label."""
    labels_by_key = _sample_training_examples(docs, labels, settings)
    # At most 2 * `max_examples` keys, so they are small enough to broadcast.
    sampled_keys = np.array(list(labels_by_key), np.int64).reshape(
        -1, len(DOC_KEY_COLUMNS)
    )
    keys_df = docs.sparkSession.createDataFrame(
        pa.table(dict(zip(DOC_KEY_COLUMNS, sampled_keys.T)))
    )
    texts = docs.select(*key_columns(), sanitize_text().alias("text"))
    train_df = texts.join(F.broadcast(keys_df), list(DOC_KEY_COLUMNS)).dropDuplicates(
        list(DOC_KEY_COLUMNS)
    )
    examples = sorted(
        map_batches(
            train_df, _hash_words, "doc_key long, text_hash long, words binary"
        ).collect()
    )
    return ConvNet(settings.net).fit(
        [np.frombuffer(row.words, np.uint64) for row in examples],
        np.array([labels_by_key[row.doc_key, row.text_hash] for row in examples], bool),
    )


def score_toxicity(docs: DataFrame, classifier: ConvNet) -> DataFrame:
    """Add a `score` column in [0, 1] without a shuffle. Texts with no words all score the same."""
    return with_computed_columns(
        docs, sanitize_text(), partial(_predict_scores, classifier), "score double"
    )


def calibrate_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return the `threshold` per `lang`, in steps of 0.01, that minimises calibration set errors.

    Ties go to the threshold closest to the default, and then to the higher one.
    """
    calibration_labels = clean_labels(labels, "toxic").filter(
        _is_calibration_fold(settings)
    )
    binned_scores = scored_df.select(
        "doc_id", "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    )
    counts = (
        binned_scores.join(calibration_labels, "doc_id")
        .groupBy("lang", "step", "label")
        .count()
    )
    candidates = counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )

    def count_docs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_toxic = F.col("label")
    threshold_stats = candidates.groupBy(
        "lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        count_docs_where((F.col("step") >= F.col("cut")) != is_toxic).alias("errors"),
        F.least(count_docs_where(is_toxic), count_docs_where(~is_toxic)).alias(
            "support"
        ),
    )
    threshold = F.col("threshold")
    sort_key = F.struct(
        "errors", F.abs(threshold - settings.default_threshold), -threshold
    )
    eligible_df = threshold_stats.filter(F.col("support") >= settings.min_calibration)
    return eligible_df.groupBy("lang").agg(
        F.min_by(threshold, sort_key).alias("threshold")
    )


def detect_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Fit, score and calibrate, returning doc_id, lang, score, threshold and rejected for each row.

    A null `lang` is treated as a separate language. Null or conflicting labels are ignored, and
    nothing is rejected unless both classes have labels. A null or empty text gets the same score
    as a text with no words.
    """
    return _classify_documents(docs, labels, settings).drop(*DOC_KEY_COLUMNS)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return the rows of `docs` that `detect_toxicity` does not reject, unchanged."""
    return anti_join_findings(
        docs, _classify_documents(docs, labels, settings).filter("rejected")
    )


def _classify_documents(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    keyed_df = docs.select("doc_id", "lang", "text", *key_columns())
    scored_df = materialize(
        score_toxicity(keyed_df, fit_classifier(docs, labels, settings)).drop("text")
    )
    # Wrap the join key in a struct to make the join null-safe.
    language_key = F.struct("lang").alias("language")
    thresholds = materialize(calibrate_thresholds(scored_df, labels, settings))
    joined_df = lookup_join(
        scored_df.select("*", language_key),
        thresholds.select(language_key, "threshold"),
        ["language"],
    )
    threshold = F.coalesce("threshold", F.lit(settings.default_threshold))
    result_columns = {"threshold": threshold, "rejected": F.col("score") >= threshold}
    return joined_df.drop("language").withColumns(result_columns)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> dict[tuple[int, int], bool]:
    """Map each sampled key to its label. Each class is downsampled first to avoid a full sort."""
    train_labels = clean_labels(labels, "toxic").filter(~_is_calibration_fold(settings))
    doc_sizes = docs.select(
        "doc_id", *key_columns(), F.octet_length(sanitize_text()).alias("size")
    )
    eligible_df = doc_sizes.filter(F.col("size") <= settings.max_example_bytes)
    sampling_key = (
        F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(2**53)) / 2**53
    ).alias("lot")
    candidates = materialize(
        eligible_df.join(train_labels, "doc_id").distinct().select("*", sampling_key)
    )
    labels_by_key = {}
    for label, class_size in candidates.groupBy("label").count().collect():
        class_df = candidates.filter(F.col("label") == label)
        downsampled_df = class_df.filter(
            F.col("lot") < 2 * settings.max_examples / class_size
        )
        rows = top_k(downsampled_df, [F.col("lot")], settings.max_examples).collect()
        for row, cumulative_bytes in zip(rows, accumulate(row.size for row in rows)):
            if cumulative_bytes <= settings.max_example_bytes:
                labels_by_key[row.doc_key, row.text_hash] = label
    return labels_by_key


def _is_calibration_fold(settings: ToxicitySettings) -> Column:
    return assign_fold("toxicity", settings.calibration_folds) == 0


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = tokenize_words(batch["text"][row_slice])
            packed_hashes = [
                doc_hashes.tobytes()
                for doc_hashes in np.split(words.hashes, words.bounds[1:-1])
            ]
            yield [*(batch[name][row_slice] for name in DOC_KEY_COLUMNS), packed_hashes]


def _predict_scores(classifier: ConvNet, texts: pa.Array) -> list[np.ndarray]:
    words = tokenize_words(texts)
    return [classifier.predict(words.hashes, words.bounds)]
