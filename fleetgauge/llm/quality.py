"""Quality filters with cutoffs calibrated on labelled documents to bound false rejections."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import risk_control
from fleetgauge.llm.batches import with_computed_columns
from fleetgauge.llm.characters import (
    CAPITAL,
    LETTER,
    classify_code_points,
    to_code_points,
)
from fleetgauge.llm.documents import (
    assign_fold,
    clean_labels,
    unique_column_name,
    sanitize_text,
)
from fleetgauge.operators.joins import fits_broadcast
from fleetgauge.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITESPACE = " \t\n\v\f\r"
_SYMBOLS = [ord(symbol) for symbol in "#*$%&|<>"]
_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_letters long, n_capitals long"
)
# Each rule is a (numerator, denominator) pair of counts. Higher ratios indicate lower quality.
_RATIO_RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "n_letters"),
    "non_letters": ("word_chars - n_letters", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """Bound on the false rejection rate for good documents that pass the base rules.

    With probability `confidence`, the rate is at most `max_false_rejection` for all values of the
    `stratum` column simultaneously, provided the labelled documents are a random sample.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"


@dataclass(frozen=True)
class QualityCutoffs:
    """The proposed grid step for each active rule, and the per-stratum slack added to it."""

    stratum: str
    proposal: dict[str, int]
    strata: DataFrame

    def report(self) -> DataFrame:
        """Return the holdout statistics, false rejection bound and rule cutoffs per stratum."""
        slack = F.col("slack")
        steps = self.proposal.items()
        cutoffs = {
            rule: risk_control.step_to_cutoff(slack + step) for rule, step in steps
        }
        return self.strata.withColumns(cutoffs | {"stratum": F.col("stratum.value")})


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the text statistics used by the rules and a `base_failed` flag, without a shuffle.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by trigrams that occur more than once. A text fails
    the base rules if it has fewer than 50 words or over half its words are in repeated trigrams.
    Null and empty texts have zero counts and therefore fail.
    """
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_computed_columns(
        docs, sanitize_text(), _compute_text_stats, _COUNTS_SCHEMA
    ).withColumn("base_failed", failed)


def calibrate_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> QualityCutoffs:
    """Calibrate cutoffs on the documents that pass the base rules and have a `quality` label.

    One third is used to propose cutoffs and the rest is the holdout set. Null or conflicting labels
    are ignored, and documents are deduplicated.
    """
    ratios = [ratio.alias(rule) for rule, ratio in _rule_ratios().items()]
    stratum = _stratum_join_key(guarantee.stratum)
    passed = stats_df.filter("NOT base_failed").select("doc_id", stratum, *ratios)
    labelled = materialize(
        passed.join(clean_labels(labels, "quality"), "doc_id").distinct()
    )
    signals = {rule: F.col(rule) for rule in _RATIO_RULES}
    in_proposal_fold = assign_fold("quality", 3) == 0
    proposal = risk_control.propose_cutoffs(labelled.filter(in_proposal_fold), signals)
    holdout = labelled.filter(~in_proposal_fold & F.col("label"))
    strata = risk_control.calibrate_slack(
        holdout.select(
            "stratum", risk_control.max_excess_steps(signals, proposal).alias("excess")
        ),
        guarantee.max_false_rejection,
        1 - guarantee.confidence,
    )
    return QualityCutoffs(guarantee.stratum, proposal, materialize(strata))


def apply_cutoffs(stats_df: DataFrame, cutoffs: QualityCutoffs) -> DataFrame:
    """Add `failed_rules` (comma-separated rule names) and the `kept` flag.

    Strata with too few labels to certify any cutoff fall back to the base rules only.
    """
    temp_col = unique_column_name(stats_df, "cutoffs")
    strata = cutoffs.strata.select(F.struct("stratum", "slack").alias(temp_col))
    if fits_broadcast(strata):
        strata = F.broadcast(strata)
    joined = stats_df.join(
        strata, _stratum_join_key(cutoffs.stratum) == F.col(temp_col)["stratum"], "left"
    )
    ratios = _rule_ratios()
    failures = [
        F.when(
            risk_control.signal_to_step(ratios[rule]) > step + F.col(temp_col)["slack"],
            rule,
        )
        for rule, step in cutoffs.proposal.items()
    ]
    failed_rules = F.concat_ws(",", *failures)
    new_cols = {
        "failed_rules": failed_rules,
        "kept": ~F.col("base_failed") & (failed_rules == ""),
    }
    return joined.withColumns(new_cols).drop(temp_col)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Compute statistics, then calibrate and apply cutoffs, scanning the text only once.

    Returns one row per input row, without the text column. Null is treated as a separate stratum.
    Without labels, only the base rules apply.
    """
    stats_with_text = measure_quality(docs.select("doc_id", guarantee.stratum, "text"))
    stats_df = materialize(stats_with_text.drop("text"))
    return apply_cutoffs(stats_df, calibrate_cutoffs(stats_df, labels, guarantee))


def _stratum_join_key(column: str) -> Column:
    """Wrap the stratum column in a struct to make a null-safe join key."""
    return F.struct(F.col(column).alias("value")).alias("stratum")


def _rule_ratios() -> dict[str, Column]:
    return {
        rule: F.try_divide(*map(F.expr, operands))
        for rule, operands in _RATIO_RULES.items()
    }


def _compute_text_stats(texts: pa.Array) -> list:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    code_points, offsets = to_code_points(texts)
    char_classes = classify_code_points(code_points)
    raw_lines = (text.split("\n") for text in texts.to_pylist())
    lines_by_doc = [
        [line for line in lines if line.strip(_WHITESPACE)] for lines in raw_lines
    ]

    def sum_over_words(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, offsets[:-1], dtype=np.int64)

    return [
        sum_over_words(None),
        sum_over_words(pc.utf8_length(words).to_numpy()),
        count_chars(np.isin(code_points, _SYMBOLS, kind="sort")),
        [len(lines) - len(set(lines)) for lines in lines_by_doc],
        sum_over_words(_in_repeated_window(_dictionary_encode(words), doc_indices)),
        [len(lines) for lines in lines_by_doc],
        count_chars(char_classes >= LETTER),
        count_chars(char_classes == CAPITAL),
    ]


def _in_repeated_window(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within its document.

    Trigram ids are collision-free: they start from the document index and are dictionary-encoded
    with one more word at a time.
    """
    starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    ngram_ids = doc_indices[starts]
    for shift in range(3):
        ngram_ids = _dictionary_encode(
            pa.array(ngram_ids * len(word_ids) + word_ids[starts + shift])
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[repeated_starts[:, None] + np.arange(3)] = True
    return covered


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
