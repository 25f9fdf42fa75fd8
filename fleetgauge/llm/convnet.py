"""A convolutional text classifier in numpy (Kim, 2014) over hashed word embeddings."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetgauge.llm.batches import lengths_to_offsets

# Priors for marker words, which indicate the positive class: their prevalence and precision.
_MARKER_SHARE, _MARKER_PRECISION = 1e-3, 0.95


@dataclass(frozen=True)
class ConvNetConfig:
    """Architecture and training hyperparameters."""

    buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    word_dropout: float = 0.2
    seed: int = 0


class ConvNet:
    """Text CNN with embeddings, multi-width filters, global max pooling, ReLU and a sigmoid output.

    Inputs are 64-bit word hashes plus each text's offsets into them. The low bits of a hash select
    an embedding bucket, and the high bits must match that bucket's tag, otherwise the word is out
    of vocabulary. Without tags, any long text would contain a hash collision with a toxic word.
    """

    def __init__(self, config: ConvNetConfig = ConvNetConfig()) -> None:
        self.settings = config
        rng = np.random.default_rng(config.seed)
        self._reach = max(config.widths)
        channels = config.dimensions
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters share one matrix; the trailing weights of narrower filters are masked to 0.
        self._taps = np.arange(self._reach * channels) < widths[:, None] * channels
        # The last row is reserved for out-of-vocabulary words and padding, and stays zero.
        self.embeddings = np.zeros((config.buckets + 1, channels), np.float32)
        self._tags = np.zeros(config.buckets, np.uint32)
        self.filters = (rng.normal(0, 0.2, self._taps.shape) * self._taps).astype(
            np.float32
        )
        self.filter_bias = np.full(len(widths), 0.01, np.float32)
        self.weights = np.full(len(widths), 0.1, np.float32)
        self.bias = np.full(1, -2, np.float32)

    def predict(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each text."""
        _, windows, window_offsets = self._windows(hashes, offsets)
        pooled = np.maximum.reduceat(
            self.filters @ windows.T, window_offsets[:-1], axis=1
        ).T
        return _sigmoid(
            np.maximum(pooled + self.filter_bias, 0) @ self.weights + self.bias
        )

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> "ConvNet":
        """Minimize cross-entropy over class-balanced mini-batches.

        Training is skipped unless both classes are present, in which case every text scores low.
        """
        if labels.all() or not labels.any():
            return self
        self._start_from_word_counts(texts, labels)
        config = self.settings
        rng = np.random.default_rng(self.settings.seed)
        sample_probs = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
        optimizer = _Adam([self.filters, self.filter_bias, self.weights, self.bias])
        for decay in np.linspace(1, 0, config.steps, endpoint=False):
            batch = rng.choice(len(texts), config.batch_size, p=sample_probs)
            words = [
                texts[i][rng.random(len(texts[i])) >= config.word_dropout]
                for i in batch
            ]
            offsets = lengths_to_offsets(np.array([len(text) for text in words]))
            dense_grads, rows, sparse_grads = self.gradients(
                np.concatenate(words), offsets, labels[batch]
            )
            optimizer.step(dense_grads, decay * config.learning_rate)
            np.subtract.at(self.embeddings, rows, config.embedding_rate * sparse_grads)
            self.embeddings[-1] = 0
        return self

    def gradients(
        self, hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean loss.

        Returns the dense gradients (filters, filter bias, weights, bias), the indices of the
        affected embedding rows, and the gradients for those rows.
        """
        rows, windows, window_offsets = self._windows(hashes, offsets)
        feature_maps = self.filters @ windows.T
        max_indices = np.array(
            [
                a + feature_maps[:, a:b].argmax(1)
                for a, b in zip(window_offsets, window_offsets[1:])
            ]
        )
        hidden = np.maximum(
            np.take_along_axis(feature_maps.T, max_indices, 0) + self.filter_bias, 0
        )
        grad_logits = (_sigmoid(hidden @ self.weights + self.bias) - labels) / len(
            labels
        )
        grad_hidden = grad_logits[:, None] * self.weights * (hidden > 0)
        grad_filters = (
            np.einsum("tf,tfc->fc", grad_hidden, windows[max_indices]) * self._taps
        )
        grad_windows = (grad_hidden[:, :, None] * self.filters).astype(np.float32)
        dense_grads = [
            grad_filters,
            grad_hidden.sum(0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]
        active_rows = rows[max_indices[:, :, None] + np.arange(self._reach)].ravel()
        return dense_grads, active_rows, grad_windows.reshape(len(active_rows), -1)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes % self.settings.buckets).astype(np.intp)
        return np.where(self._tags[buckets] == hashes >> 32, buckets, -1)

    def _windows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return padded embedding row indices, sliding windows, and each text's window offsets."""
        padding = self._reach - 1
        rows = np.insert(self._rows(hashes), np.repeat(offsets, padding), -1)
        vectors = self.embeddings.take(rows, axis=0)
        shifted = [
            vectors[shift : len(rows) - padding + shift] for shift in range(self._reach)
        ]
        return rows, np.hstack(shifted), offsets + padding * np.arange(len(offsets))

    def _start_from_word_counts(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Assign buckets to words seen in multiple texts and initialize them with naive Bayes.

        Max pooling backpropagates to only one window per filter. With random initialization it
        rarely selects the few informative words in a long text, and the model overfits instead. One
        dimension is therefore initialized to the probability that the word is a positive marker.
        """
        unique_words = [np.unique(text) for text in texts]
        words, counts = np.unique(np.concatenate(unique_words), return_counts=True)
        words = words[counts > 1]
        counts = counts[counts > 1]
        pos_words = np.sort(
            np.concatenate([unique_words[i] for i in np.flatnonzero(labels)])
        )
        pos_counts = np.searchsorted(pos_words, words, "right") - np.searchsorted(
            pos_words, words
        )
        base_rate = min(
            (len(pos_words) + 1) / (sum(map(len, unique_words)) + 2), _MARKER_PRECISION
        )
        log_odds = np.log(_MARKER_SHARE) + pos_counts * np.log(
            _MARKER_PRECISION / base_rate
        )
        log_odds += (counts - pos_counts) * np.log(
            (1 - _MARKER_PRECISION) / (1 - base_rate)
        )
        # Resolve bucket collisions in favour of likely markers, then the most frequent word.
        priority_order = np.lexsort((-counts, log_odds < 0))
        buckets, first_indices = np.unique(
            words[priority_order] % self.settings.buckets, return_index=True
        )
        self._tags[buckets] = words[priority_order[first_indices]] >> 32
        self.embeddings[buckets, 0] = _sigmoid(log_odds[priority_order[first_indices]])


class _Adam:
    """The Adam optimizer (Kingma and Ba, 2015), updating arrays in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros(param.shape), np.zeros(param.shape))
            for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values.astype(np.float64)))
