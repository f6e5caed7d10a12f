"""A text classifier that runs `spendloom.llm.gru` over sliding windows of words, and its training loop.

Each word is represented by its hashed word embedding concatenated with the pooled embeddings of its hashed character
n-grams, so the model generalizes to unseen inflections and spellings. A text's score is the maximum over its windows.
Labels apply to whole texts, so training backpropagates through the top-scoring window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm import arrays, gru
from spendloom.llm.columns import bounded_batches

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_PUNCTUATION = ".,;:!?\"'()[]{}«»“”‘’"
_NGRAM_BYTES = (4, 6)
_BUCKET_BITS = 18
_EMBEDDING, _HIDDEN = 8, 12
_WINDOW_BATCH_SIZE = 384
_WINDOW_NOISE = 0.3
_WEIGHT_DECAY_INTERVAL = 10
_PRIOR_COUNT, _CLEAR_RATIO = 10, 5


class WindowBatch:
    """A batch of texts encoded as sliding windows of word ids. Every text, even if empty, has at least one window."""

    def __init__(self, texts: pa.Array) -> None:
        raw_words, offsets = arrays.split_words(texts)
        unique_raw_words, raw_word_ids = arrays.distinct(raw_words)
        words, word_ids = arrays.distinct(
            pc.utf8_lower(pc.utf8_trim(unique_raw_words, _PUNCTUATION))
        )
        self.word_buckets = (arrays.hash_strings(words) >> 64 - _BUCKET_BITS).view(
            np.int64
        )
        self.ngram_words, self.ngram_buckets = _character_ngrams(words)
        self.has_words = np.diff(offsets) > 0

        window_counts = 1 + np.maximum(
            0, -(-(np.diff(offsets) - WINDOW_WORDS) // WINDOW_STRIDE)
        )
        self.offsets = arrays.lengths_to_offsets(window_counts)
        text_indices, window_indices = arrays.expand_group_indices(window_counts)
        positions = (
            offsets[text_indices]
            + window_indices * WINDOW_STRIDE
            + np.arange(WINDOW_WORDS)[:, None]
        )
        self.present = positions < offsets[text_indices + 1]
        # Positions past the end of a text use an extra padding id whose embedding is zero.
        self.words = np.append(word_ids[raw_word_ids], len(words))[
            np.where(self.present, positions, -1)
        ]

    def texts_per_word(self) -> np.ndarray:
        """Return the document frequency of each distinct word in the batch."""
        text_word_pairs = np.unique(
            (arrays.owners(self.offsets) << 32 | self.words)[self.present]
        )
        return np.bincount(text_word_pairs & 0xFFFFFFFF).astype(float)


def _character_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash bucket of every UTF-8 byte n-gram. Words are padded with a space on each side."""
    data, offsets = arrays.buffers(words)
    padded = np.pad(np.insert(data, offsets, ord(" ")), (0, 8))
    starts = offsets + np.arange(len(offsets))
    word_ids = arrays.owners(starts)
    remaining_bytes = starts[word_ids + 1] + 1 - np.arange(len(word_ids))
    byte_windows = np.ndarray(len(word_ids), "<u8", padded, strides=(1,))
    ngrams = np.concatenate(
        [
            byte_windows[remaining_bytes >= size] << 64 - 8 * size
            for size in _NGRAM_BYTES
        ]
    )
    ngram_word_ids = np.concatenate(
        [word_ids[remaining_bytes >= size] for size in _NGRAM_BYTES]
    )
    return ngram_word_ids, (arrays.hash_integers(ngrams) >> 64 - _BUCKET_BITS).view(
        np.int64
    )


@dataclass
class WindowNetwork:
    """Model parameters: word and n-gram embedding tables, each of shape (feature, bucket), and the GRU weights."""

    word_table: np.ndarray
    ngram_table: np.ndarray
    weights: gru.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text, or 0 for a text with no words."""
        windows = WindowBatch(texts)
        max_logits = np.maximum.reduceat(
            self.window_logits(windows, self.embed(windows)), windows.offsets[:-1]
        )
        return gru.sigmoid(max_logits.astype(np.float64)) * windows.has_words

    def embed(self, windows: WindowBatch) -> np.ndarray:
        """Return one embedding row per distinct word, plus a final zero row for padding."""
        n_words = len(windows.word_buckets)
        pooled = [
            np.bincount(windows.ngram_words, row.take(windows.ngram_buckets), n_words)
            for row in self.ngram_table
        ]
        embedded = np.zeros((n_words + 1, 2 * _EMBEDDING), np.float32)
        embedded[:-1] = np.vstack(
            [self.word_table[:, windows.word_buckets], np.tanh(pooled)]
        ).T
        return embedded

    def window_logits(self, windows: WindowBatch, embedded: np.ndarray) -> np.ndarray:
        starts = range(0, windows.offsets[-1], _WINDOW_BATCH_SIZE)
        return np.concatenate(
            [
                self.read(windows, embedded, slice(i, i + _WINDOW_BATCH_SIZE))[0]
                for i in starts
            ]
        )

    def read(
        self, windows: WindowBatch, embedded: np.ndarray, chosen: slice | np.ndarray
    ) -> tuple:
        """Run `gru.forward` on the windows selected by ``chosen``."""
        return gru.forward(
            self.weights,
            embedded.take(windows.words[:, chosen], axis=0).mT,
            windows.present[:, chosen],
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each step samples ``texts_per_label`` whole texts per label.

    The GRU weights are optimized with Adam. The embeddings use plain SGD with a small per-step shrinkage, so only
    recurring features retain their weight, which prevents overfitting to individual texts.
    """

    steps: int = 200
    texts_per_label: int = 16
    adam_rate: float = 0.01
    word_rate: float = 0.3
    ngram_rate: float = 0.09
    shrinkage: float = 0.0006
    seed: int = 0


def fit(
    texts: pa.Array, labels: np.ndarray, schedule: TrainingConfig = TrainingConfig()
) -> WindowNetwork:
    """Train a network on texts with 0/1 ``labels``. With no training data, it scores every text close to 0."""
    rng = np.random.default_rng(schedule.seed)
    tables = np.zeros((2, _EMBEDDING, 1 << _BUCKET_BITS), np.float32)
    network = WindowNetwork(*tables, gru.init_weights(2 * _EMBEDDING, _HIDDEN, rng))
    if not len(labels):
        network.weights["offset"][:] = -20
        return network
    indices_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    tables += _init_embeddings(network.weights, texts, labels)
    optimizer = _Adam(network.weights)
    for step in range(schedule.steps):
        lr_scale = min(1, 2 * (1 - step / schedule.steps))
        batch = np.concatenate(
            [
                rng.choice(indices, schedule.texts_per_label)
                for indices in indices_by_label
            ]
        )
        windows = WindowBatch(texts.take(batch))
        gradients, d_words, d_ngrams = _compute_gradients(
            network, windows, labels[batch], rng
        )
        optimizer.step(gradients, lr_scale * schedule.adam_rate)
        has_gradient = d_words.any(axis=1)
        update = lr_scale * schedule.word_rate * d_words[has_gradient]
        np.subtract.at(network.word_table.T, windows.word_buckets[has_gradient], update)
        ngram_indices = np.flatnonzero(has_gradient[windows.ngram_words])
        update = (
            lr_scale
            * schedule.ngram_rate
            * d_ngrams[windows.ngram_words[ngram_indices]]
        )
        np.subtract.at(
            network.ngram_table.T, windows.ngram_buckets[ngram_indices], update
        )
        if (step + 1) % _WEIGHT_DECAY_INTERVAL == 0:
            norms = np.sqrt(np.einsum("tfb,tfb->tb", tables, tables))[:, None]
            tables *= np.maximum(
                norms - _WEIGHT_DECAY_INTERVAL * lr_scale * schedule.shrinkage, 0
            ) / np.maximum(norms, 1e-12)
    return network


def _init_embeddings(
    weights: gru.Weights, texts: pa.Array, labels: np.ndarray
) -> np.ndarray:
    """Initialize features that are much more frequent under label 1 in the direction that increases the logit.

    With few examples, gradients from single windows cannot distinguish these features from neighboring words.
    """
    counts = np.zeros((2, 2, 1 << _BUCKET_BITS))
    for label, (word_counts, ngram_counts) in enumerate(counts):
        for windows in map(WindowBatch, bounded_batches(texts.filter(labels == label))):
            doc_frequencies = windows.texts_per_word()
            np.add.at(word_counts, windows.word_buckets, doc_frequencies)
            np.add.at(
                ngram_counts,
                windows.ngram_buckets,
                doc_frequencies[windows.ngram_words],
            )
    label_fractions = (counts.sum(axis=(1, 2), keepdims=True) + 1) / (counts.sum() + 2)
    rates = counts / label_fractions + _PRIOR_COUNT
    log_ratios = np.maximum(np.log(rates[1] / rates[0] / _CLEAR_RATIO), 0)
    _, backward = gru.forward(
        weights, np.zeros((1, 2 * _EMBEDDING, 1), np.float32), np.ones((1, 1), bool)
    )
    direction = backward(np.ones(1, np.float32))[1].reshape(2, _EMBEDDING, 1)
    return (
        2
        * log_ratios[:, None].astype(np.float32)
        * direction
        / np.linalg.norm(direction, axis=1, keepdims=True)
    )


def _compute_gradients(
    network: WindowNetwork,
    windows: WindowBatch,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> tuple[gru.Weights, np.ndarray, np.ndarray]:
    """Return log-loss gradients for the GRU weights and for each distinct word's embedding and n-gram sum."""
    embedded = network.embed(windows)
    logits = network.window_logits(windows, embedded)
    # Gumbel noise gives every window with a near-maximum logit a chance of being selected.
    ranking = np.lexsort(
        (
            logits + rng.gumbel(0, _WINDOW_NOISE, len(logits)),
            arrays.owners(windows.offsets),
        )
    )
    top_windows = ranking[windows.offsets[1:] - 1]
    logits, backward = network.read(windows, embedded, top_windows)
    gradients, d_inputs = backward((gru.sigmoid(logits) - labels).astype(np.float32))
    d_embedded = np.zeros_like(embedded)
    np.add.at(d_embedded, windows.words[:, top_windows], d_inputs.mT)
    return (
        gradients,
        d_embedded[:-1, :_EMBEDDING],
        (d_embedded * (1 - embedded**2))[:-1, _EMBEDDING:],
    )


class _Adam:
    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: gru.Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: gru.Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += (1 - self._MEAN_DECAY) * (gradients[name] - first_moment)
            second_moment += (1 - self._SQUARE_DECAY) * (
                gradients[name] ** 2 - second_moment
            )
            scale = (
                np.sqrt(second_moment / (1 - self._SQUARE_DECAY**self._steps)) + 1e-8
            )
            self._weights[name] -= (
                learning_rate
                * first_moment
                / (1 - self._MEAN_DECAY**self._steps)
                / scale
            )
