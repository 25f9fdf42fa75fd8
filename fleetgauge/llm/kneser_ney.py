"""Per-language interpolated Kneser-Ney character models (Chen and Goodman, 1999).

Text is normalized to lowercase words, each followed by one space. An n-gram of up to four
characters is packed into 64 bits, with the last character in the lowest 16. Spark counts and
smooths the n-grams into an unpruned table. Executors receive sorted arrays of n-gram hashes and
weights; models too large to broadcast are queried with joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.batches import (
    lengths_to_offsets,
    iter_equal_runs,
    map_batches,
    iter_slices,
)
from fleetgauge.llm.characters import (
    LETTER,
    MARK,
    classify_code_points,
    to_code_points,
    to_lower_case,
    splitmix64,
)
from fleetgauge.session import materialize

NGRAM_ORDER = 4

_BITS_PER_CHAR = 16
_SPACE_PADDING = 0x0020_0020_0020_0020
_SURROGATE_START = 0xD800
_MIN_BACKOFF_WEIGHT = float(np.finfo(float).eps)


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and each text's offsets into the n-grams.

    Texts without letters produce no n-grams.
    """
    code_points, offsets = to_code_points(texts)
    char_classes = classify_code_points(code_points)
    has_letter = np.maximum.reduceat(char_classes, offsets[:-1]) >= LETTER
    in_word = (char_classes >= MARK) & np.repeat(has_letter, np.diff(offsets))
    keep_mask = in_word | np.roll(in_word, 1)
    symbols = np.where(in_word, to_lower_case(code_points), ord(" "))[keep_mask].astype(
        np.uint64
    )
    # Map the rare code points above 16 bits into the surrogate range, where they may collide.
    non_bmp_indices = np.flatnonzero(symbols >= 2**_BITS_PER_CHAR)
    symbols[non_bmp_indices] = _SURROGATE_START + symbols[non_bmp_indices] % 2048
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    ngrams = symbols.copy()
    for lag in range(1, NGRAM_ORDER):
        ngrams[lag:] |= symbols[:-lag] << _BITS_PER_CHAR * lag
    for length in range(1, NGRAM_ORDER):
        pad_indices = (offsets[:-1] + length - 1)[np.diff(offsets) >= length]
        ngrams[pad_indices] = ngrams[pad_indices] & _suffix_mask(
            length
        ) | _SPACE_PADDING & ~_suffix_mask(length)
    return ngrams, offsets


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count each `gram` in `text` by `lang` and `fold`. Only partial counts are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            rows_by_group: dict[tuple, list[int]] = {}
            for row, group in enumerate(
                zip(batch["lang"].to_pylist(), batch["fold"].to_pylist())
            ):
                rows_by_group.setdefault(group, []).append(row)
            for group, rows in rows_by_group.items():
                group_texts = batch["text"].take(rows)
                for row_slice in iter_slices(group_texts):
                    ngrams, counts = np.unique(
                        extract_ngrams(group_texts[row_slice])[0], return_counts=True
                    )
                    keys = (pa.repeat(value, len(ngrams)) for value in group)
                    yield *keys, ngrams.view(np.int64), counts

    schema = "lang string, fold long, gram long, count long"
    partial_counts = map_batches(
        texts.select("lang", "fold", "text"), count_partition, schema
    )
    return partial_counts.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


@dataclass(frozen=True)
class HashArray:
    """A map from packed n-grams to weights, stored as sorted hashes for binary search.

    The last axis of `weights` is aligned with `hashes`, so an n-gram may have multiple weights.
    """

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, weights: np.ndarray) -> "HashArray":
        """Build a map from distinct n-grams. The hash is bijective, so there are no collisions."""
        hashes = splitmix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], weights[..., order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the weight of each hash, or `default` if it is missing."""
        if not len(self.hashes):
            return np.full((*self.weights.shape[:-1], len(hashes)), default)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(
            self.hashes[indices] == hashes, self.weights[..., indices], default
        )


@dataclass(frozen=True)
class LanguageModels:
    """Discounted probabilities and backoff weights, keyed by language and n-gram length."""

    languages: list[str]
    levels: dict[tuple[str, int], tuple[HashArray, HashArray]]

    def probabilities(
        self, ngrams: np.ndarray, length: int = NGRAM_ORDER
    ) -> np.ndarray:
        """Return P(last character | context) for each language and n-gram."""
        if length == 0:
            return np.full((len(self.languages), len(ngrams)), 2.0**-_BITS_PER_CHAR)
        encoded = pa.array(ngrams & _suffix_mask(length)).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        probs = self.probabilities(distinct_ngrams, length - 1)
        hashes = splitmix64(distinct_ngrams)
        context_hashes = splitmix64(distinct_ngrams >> _BITS_PER_CHAR)
        for row, language in enumerate(self.languages):
            if level := self.levels.get((language, length)):
                probs[row] = (
                    level[0].get(hashes, 0)
                    + level[1].get(context_hashes, 1) * probs[row]
                )
        return probs.take(encoded.indices.to_numpy(), axis=1)

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits for each language and n-gram."""
        return -np.log2(self.probabilities(ngrams))


@dataclass(frozen=True)
class ModelTable:
    """DataFrame-backed language models of any `size`.

    `entries` has one row per `lang`, `length` and `gram`, with columns `weight` and `seen`.
    """

    languages: list[str]
    entries: DataFrame
    size: int

    def load(self) -> LanguageModels:
        """Collect the full models to the driver as arrays. Check `size` before calling."""
        entries = self.entries.select("lang", "length", "gram", "weight").toArrow()
        entries = entries.sort_by([("lang", "ascending"), ("length", "ascending")])
        languages = entries["lang"].combine_chunks().dictionary_encode()
        lengths = entries["length"].to_numpy()
        weights = entries["weight"].to_numpy()
        ngrams = entries["gram"].to_numpy().view(np.uint64)
        levels = {}
        for run in iter_equal_runs(
            languages.indices.to_numpy() * NGRAM_ORDER + lengths
        ):
            contexts, context_indices = np.unique(
                ngrams[run] >> _BITS_PER_CHAR, return_inverse=True
            )
            backoff_weights = np.maximum(
                1 - np.bincount(context_indices, weights[run]), _MIN_BACKOFF_WEIGHT
            )
            level = HashArray.of(ngrams[run], weights[run]), HashArray.of(
                contexts, backoff_weights
            )
            levels[languages[run.start].as_py(), lengths.item(run.start)] = level
        return LanguageModels(self.languages, levels)

    def costs(self, ngrams: DataFrame) -> DataFrame:
        """Compute `LanguageModels.costs` as `bits` per distinct `gram`, without loading the models.

        N-grams are deduplicated at each length, so a join key has at most one row per character.
        """
        bits = F.transform("chances", lambda prob: -F.log2(prob)).alias("bits")
        return self._probabilities(ngrams, NGRAM_ORDER).select("gram", bits)

    def _probabilities(self, ngrams: DataFrame, length: int) -> DataFrame:
        distinct_ngrams = materialize(
            ngrams.select(_ngram_suffix(length).alias("gram")).distinct()
        )
        if length == 1:
            uniform_probs = F.array_repeat(
                F.lit(2.0**-_BITS_PER_CHAR), len(self.languages)
            )
            with_lower_order = distinct_ngrams.withColumn("lower", uniform_probs)
        else:
            lower_order = self._probabilities(distinct_ngrams, length - 1).toDF(
                "ending", "lower"
            )
            with_lower_order = distinct_ngrams.withColumn(
                "ending", _ngram_suffix(length - 1)
            ).join(lower_order, "ending")

        def collect_by_language(column: str) -> Column:
            return F.map_from_entries(F.collect_list(F.struct("lang", column))).alias(
                column
            )

        def interpolate(language: Column, lower_order_prob: Column) -> Column:
            discounted_prob = F.coalesce(F.try_element_at("weight", language), F.lit(0))
            return (
                discounted_prob
                + F.coalesce(F.try_element_at("left_over", language), F.lit(1))
                * lower_order_prob
            )

        level = self.entries.filter(F.col("length") == length)
        context = F.shiftrightunsigned("gram", _BITS_PER_CHAR).alias("context")
        backoff_weight = F.greatest(
            1 - F.sum("weight"), F.lit(_MIN_BACKOFF_WEIGHT)
        ).alias("left_over")
        contexts = level.groupBy("lang", context).agg(backoff_weight)
        joined = (
            with_lower_order.select("*", context)
            .join(
                level.groupBy("gram").agg(collect_by_language("weight")), "gram", "left"
            )
            .join(
                contexts.groupBy("context").agg(collect_by_language("left_over")),
                "context",
                "left",
            )
        )
        probs = F.zip_with(F.lit(self.languages), "lower", interpolate)
        return joined.select("gram", probs.alias("chances"))


def estimate_models(counts: DataFrame) -> ModelTable:
    """Apply Kneser-Ney smoothing to the output of `count_ngrams`. Rare n-grams are not pruned."""
    highest_order = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    levels = [
        highest_order.withColumns(
            {"seen": F.col("count"), "length": F.lit(NGRAM_ORDER)}
        )
    ]
    for length in range(NGRAM_ORDER - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        aggregations = F.count("*").alias("count"), F.sum("seen").alias("seen")
        lower_order = (
            levels[-1]
            .groupBy("lang", _ngram_suffix(length).alias("gram"))
            .agg(*aggregations)
        )
        levels.append(lower_order.withColumn("length", F.lit(length)))
    entries = materialize(reduce(DataFrame.unionByName, levels))
    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = entries.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context_window = Window.partitionBy(
        "lang", "length", F.shiftrightunsigned("gram", _BITS_PER_CHAR)
    )
    smoothed = entries.join(materialize(discounts), ["lang", "length"]).select(
        "lang",
        "length",
        "gram",
        (
            (F.col("count") - F.col("discount")) / F.sum("count").over(context_window)
        ).alias("weight"),
        "seen",
    )
    model_sizes = dict(entries.groupBy("lang").count().collect())
    return ModelTable(
        sorted(model_sizes), materialize(smoothed), sum(model_sizes.values())
    )


def _ngram_suffix(length: int) -> Column:
    return (
        F.col("gram")
        if length == NGRAM_ORDER
        else F.col("gram").bitwiseAND(_suffix_mask(length))
    )


def _suffix_mask(length: int) -> int:
    return 2 ** (_BITS_PER_CHAR * length) - 1
