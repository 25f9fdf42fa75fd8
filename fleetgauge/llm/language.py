"""Identify a text's language by selecting the character model with the lowest cross-entropy."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.documents import unique_column_name, sanitize_text
from fleetgauge.llm.kneser_ney import ModelTable, count_ngrams, estimate_models
from fleetgauge.llm.surprisal import MAX_BROADCAST_NGRAMS, with_surprisal
from fleetgauge.session import materialize

UNDETERMINED = "und"

_NUM_FOLDS = 10
_STEPS_PER_BIT = 100


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language models and per-language cross-entropy thresholds above which a text is rejected."""

    models: ModelTable
    limits: dict[str, float] = field(default_factory=dict)


def fit_identifier(
    docs: DataFrame,
    false_rejection: float = 0.005,
    max_broadcast: int = MAX_BROADCAST_NGRAMS,
) -> LanguageIdentifier:
    """Train on the full text of every row with a non-null `lang`, without deduplicating rows.

    Rejection thresholds are calibrated on a 10% holdout scored by models trained on the other 90%,
    targeting a false rejection rate of about `false_rejection` per language. A language with too
    few calibration texts has no threshold. The models are not pruned, so they grow with the corpus.
    """
    # Split by text hash so that duplicates of a calibration text cannot leak into the training set.
    fold = (
        (F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)) > 0).cast("long").alias("fold")
    )
    labeled = docs.select("doc_id", "lang", fold, sanitize_text().alias("text")).dropna(
        subset="lang"
    )
    counts = materialize(count_ngrams(labeled))
    calibration_identifier = LanguageIdentifier(
        estimate_models(counts.filter("fold > 0"))
    )
    scored = identify_language(
        labeled.filter("fold = 0"), calibration_identifier, max_broadcast
    )
    return LanguageIdentifier(
        estimate_models(counts), _compute_rejection_thresholds(scored, false_rejection)
    )


def identify_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    max_broadcast: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` and `rejected` columns, based only on the text.

    `lang_pred` is the language with the lowest per-character cross-entropy, with ties broken
    alphabetically. `score` is a confidence from 0 to 1 that grows with the margin over the other
    languages. `rejected` is true if the cross-entropy exceeds that language's threshold. Null texts
    and texts without letters are labeled `und`, score 0 and are rejected, as are all texts if no
    language was trained. Models with more than `max_broadcast` n-grams give the same result but
    require shuffles.
    """
    languages = identifier.models.languages
    surprisal_col = unique_column_name(docs, "surprisal")
    bits = F.col(surprisal_col)["bits"]
    num_chars = F.col(surprisal_col)["characters"]
    min_bits = F.when(num_chars > 0, F.array_min(bits))
    best_index = F.array_position(bits, min_bits).cast("int")
    thresholds = [
        identifier.limits.get(language, float("inf")) for language in languages
    ]
    # Characters are highly correlated, so scale the log odds by 1 / sqrt(character count).
    odds = F.transform(
        bits,
        lambda lang_bits: F.pow(
            2, F.try_divide(min_bits - lang_bits, F.sqrt(num_chars))
        ),
    )
    confidence = F.try_divide(
        F.lit(1), F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    )
    prediction = F.try_element_at(F.lit(languages).cast("array<string>"), best_index)
    cross_entropy = F.try_divide(min_bits, num_chars)
    exceeds_threshold = cross_entropy > F.try_element_at(
        F.lit(thresholds).cast("array<double>"), best_index
    )
    output_columns = {
        "lang_pred": F.coalesce(prediction, F.lit(UNDETERMINED)),
        "score": F.coalesce(confidence, F.lit(0)),
        "cross_entropy": cross_entropy,
        "rejected": F.coalesce(exceeds_threshold, F.lit(True)),
    }
    scored = with_surprisal(docs, identifier.models, surprisal_col, max_broadcast)
    return scored.withColumns(output_columns).drop(surprisal_col)


def _compute_rejection_thresholds(
    scored: DataFrame, false_rejection: float
) -> dict[str, float]:
    """Compute the split-conformal quantile of each language's cross-entropy from a histogram."""
    entropy_bin = (
        F.ceil(F.col("cross_entropy") * _STEPS_PER_BIT) / _STEPS_PER_BIT
    ).alias("bits")
    histogram = scored.filter("lang_pred = lang").groupBy("lang", entropy_bin).count()
    lang_window = Window.partitionBy("lang")
    coverage = F.sum("count").over(lang_window.orderBy("bits")) / (
        F.sum("count").over(lang_window) + 1
    )
    eligible_bins = histogram.withColumn("covered", coverage).filter(
        F.col("covered") >= 1 - false_rejection
    )
    return dict(eligible_bins.groupBy("lang").agg(F.min("bits")).collect())
