"""Seeded word-level local alignment of texts against benchmark items."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetgauge.llm.batches import lengths_to_offsets, iter_equal_runs, concat_ranges
from fleetgauge.llm.characters import Words, splitmix64

# In each block of an item's n-grams, the most frequent 25% are not used as seeds.
_BLOCK_SIZE = 16
# Maximum span of a seed cluster in the text: two blocks, plus an equal number of inserted words.
_MAX_SEED_DISTANCE = 4 * _BLOCK_SIZE
_MAX_REQUIRED_SEEDS = 4
_FILTER_BITS = 23
_HITS_PER_BATCH = 2**20


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a passage matches a benchmark item.

    An alignment scores +1 per matching word and -1 per substitution, insertion or deletion. The
    required score is `share` of the item's word count, clamped between `least_score` and
    `enough_score` and capped at the item's length. Items shorter than `min_words` words never
    match, because they can occur by chance.

    Seeds are n-grams of `seed_words` words. Bigram seeds find every match that reaches its required
    score within two adjacent 16-word blocks of the item: a score of s leaves s - 1 bigrams intact,
    and too few of them can be excluded as frequent. Longer seeds are faster, but give this
    guarantee only for unedited passages.
    """

    share: float = 0.4
    least_score: int = 8
    enough_score: int = 13
    min_words: int = 5
    seed_words: int = 2

    def needed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score for each item length."""
        scores = np.clip(
            np.ceil(self.share * lengths), self.least_score, self.enough_score
        )
        return np.maximum(np.minimum(scores, lengths), self.min_words).astype(np.int64)


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, start and exclusive end in `passage`.

    Each cell packs its score into the high bits and its alignment start into the low bits. Gaps
    within a row are computed as a running maximum, so each item word takes a few vectorized steps.
    """
    score_unit = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * score_unit
    row = initial_row
    best_cell = 0
    end = 0
    for word in item:
        candidates = np.maximum(initial_row, row - score_unit)
        diagonal = row[:-1] + np.where(passage == word, score_unit, -score_unit)
        np.maximum(candidates[1:], diagonal, out=candidates[1:])
        row = np.maximum.accumulate(candidates + gap_penalties) - gap_penalties
        column = int(row.argmax())
        if row.item(column) // score_unit > best_cell // score_unit:
            best_cell, end = row.item(column), column
    return *divmod(best_cell, score_unit), end


class ItemIndex:
    """Index of the words and sorted distinct n-grams of benchmark items."""

    def __init__(self, items: Words, rule: MatchRule) -> None:
        self.words = items.hashes
        self.bounds = items.bounds
        self.rule = rule
        hashes, _, self.owners = _hash_ngrams(items, rule.seed_words)
        self.grams, self.gram_numbers = np.unique(hashes, return_inverse=True)
        # Most n-grams appear in no item; this single-hash Bloom filter rejects them in one lookup.
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[self.grams >> (64 - _FILTER_BITS)] = True

    def look_up(self, texts: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram ID, first word index and text ID of each indexed n-gram in `texts`."""
        hashes, positions, text_ids = _hash_ngrams(texts, self.rule.seed_words)
        candidates = np.flatnonzero(self._may_hold[hashes >> (64 - _FILTER_BITS)])
        ngram_ids = np.searchsorted(self.grams[:-1], hashes[candidates])
        is_match = self.grams[ngram_ids] == hashes[candidates]
        return (
            ngram_ids[is_match],
            positions[candidates[is_match]],
            text_ids[candidates[is_match]],
        )


class SeededAligner:
    """Seed-and-extend aligner that selects seeds by the corpus frequency of each indexed n-gram.

    Frequencies are ranked within each item, so even a heavily leaked item keeps its seeds.
    """

    def __init__(self, index: ItemIndex, corpus_counts: np.ndarray) -> None:
        self._index = index
        self._lengths = np.diff(index.bounds)
        self._needed = index.rule.needed(self._lengths)
        positions = np.arange(len(index.owners))
        block_starts = (
            positions
            - (positions - np.searchsorted(index.owners, index.owners)) % _BLOCK_SIZE
        )
        frequency_order = np.lexsort((-corpus_counts[index.gram_numbers], block_starts))
        is_frequent = (
            positions - block_starts < np.bincount(block_starts)[block_starts] // 4
        )
        seeds = frequency_order[~is_frequent]
        num_skipped = np.bincount(
            index.owners[is_frequent], minlength=len(self._lengths)
        )
        min_intact = (
            self._needed
            - (index.rule.seed_words - 1)
            - np.minimum(num_skipped, _BLOCK_SIZE // 2)
        )
        self._seeds_needed = np.clip(min_intact, 1, _MAX_REQUIRED_SEEDS)
        postings = np.unique(
            np.stack([index.gram_numbers[seeds], index.owners[seeds]]), axis=1
        )
        self._posting_bounds = np.searchsorted(
            postings[0], np.arange(len(index.grams) + 1)
        )
        self._posting_items = postings[1]

    def matches(self, texts: Words) -> Iterator[tuple[int, int, int, float, int, int]]:
        """Yield (text ID, item ID, score, similarity, start, end) for each pair's best match."""
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_id, item_id, window_start, window_end in self._passages(texts):
            item_words = self._index.words[
                self._index.bounds[item_id] : self._index.bounds[item_id + 1]
            ]
            score, start, end = smith_waterman(
                item_words, texts.hashes[window_start:window_end]
            )
            if (
                score
                > best_matches.get((text_id, item_id), [self._needed[item_id] - 1])[0]
            ):
                best_matches[text_id, item_id] = (
                    score,
                    texts.starts[window_start + start],
                    texts.ends[window_start + end - 1],
                )
        for (text_id, item_id), (score, start, end) in best_matches.items():
            yield text_id, item_id, score, score / self._lengths[item_id], start, end

    def _passages(self, texts: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text ID, item ID and word range of each candidate passage.

        A seed can belong to many items, so texts are joined in batches to limit the fan-out.
        """
        ngram_ids, positions, text_ids = self._index.look_up(texts)
        hit_offsets = lengths_to_offsets(
            self._posting_bounds[ngram_ids + 1] - self._posting_bounds[ngram_ids]
        )
        for batch in iter_equal_runs(
            hit_offsets[np.searchsorted(text_ids, text_ids)] // _HITS_PER_BATCH
        ):
            yield from self._around_clusters(
                texts, ngram_ids[batch], positions[batch], text_ids[batch]
            )

    def _around_clusters(
        self,
        texts: Words,
        ngram_ids: np.ndarray,
        positions: np.ndarray,
        text_ids: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Join n-grams to items by seed and yield the word window around each seed cluster."""
        posting_starts = self._posting_bounds[ngram_ids]
        posting_counts = self._posting_bounds[ngram_ids + 1] - posting_starts
        item_ids = self._posting_items[concat_ranges(posting_starts, posting_counts)]
        order = np.argsort(item_ids, kind="stable")
        item_ids, positions, text_ids = (
            x[order]
            for x in (item_ids, *np.repeat([positions, text_ids], posting_counts, 1))
        )
        pair_keys = item_ids * len(texts.bounds) + text_ids
        last_seed_indices = np.arange(len(item_ids)) + self._seeds_needed[item_ids] - 1
        is_clustered = (
            (last_seed_indices < len(item_ids))
            & (pair_keys.take(last_seed_indices, mode="clip") == pair_keys)
            & (
                positions.take(last_seed_indices, mode="clip") - positions
                <= _MAX_SEED_DISTANCE
            )
        )
        item_ids, positions, text_ids, pair_keys = (
            x[is_clustered] for x in (item_ids, positions, text_ids, pair_keys)
        )
        # An alignment with a positive score spans less than twice the item's length.
        max_spans = 2 * self._lengths[item_ids]
        is_new_window = (np.diff(pair_keys, prepend=-1) != 0) | (
            np.diff(positions, prepend=0) > 2 * max_spans
        )
        for run in iter_equal_runs(np.cumsum(is_new_window)):
            text_id = text_ids.item(run.start)
            margin = max_spans.item(run.start)
            window_start = max(
                positions.item(run.start) - margin, texts.bounds[text_id]
            )
            window_end = min(
                positions.item(run.stop - 1) + margin, texts.bounds[text_id + 1]
            )
            yield text_id, item_ids.item(run.start), window_start, window_end


def _hash_ngrams(
    texts: Words, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, first word index and text ID of each n-gram."""
    counts = np.maximum(np.diff(texts.bounds) - ngram_size + 1, 0)
    positions = concat_ranges(texts.bounds[:-1], counts)
    hashes = texts.hashes[positions]
    for offset in range(1, ngram_size):
        hashes = splitmix64(hashes) + texts.hashes[positions + offset]
    return hashes, positions, np.arange(len(counts)).repeat(counts)
