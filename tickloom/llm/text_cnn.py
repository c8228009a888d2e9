"""A convolutional text classifier in NumPy.

Each word vector is the sum of hashed embeddings of the word and its prefixes, so unseen inflections
share features with their stem. The model applies convolutional filters of several widths, global
max pooling over each text, and a logistic output layer.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import sequence_indices
from tickloom.llm.words import WordSpans

BUCKET_BITS = 22
STEM_LETTERS = (3, 4, 5, 7)
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8

# Minimum document frequency for a bucket to get an embedding; rarer buckets share the zero vector.
LEAST_TEXTS = 3

BATCH_TEXTS = 32
LEARNING_RATE = 0.01
EMBEDDING_RATE = 0.3

# Number of words convolved at a time. This bounds memory usage on long texts.
SLAB_WORDS = 2**14

_REACH = max(WIDTHS)
# Mask of the kernel positions each filter uses, as all filters are padded to the maximum width.
_TAPS = (np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] > np.arange(_REACH))[:, :, None]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its prefixes, one row per word, and text offsets."""
    words = WordSpans.of_letters(texts)
    hashes = [words.hashes(prefix_length) for prefix_length in (None, *STEM_LETTERS)]
    buckets = np.column_stack(
        [(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for h in hashes]
    )
    return buckets ^ np.arange(len(hashes), dtype=np.int32), words.offsets


@dataclass
class TextCnn:
    """Text CNN weights. Embedding row 0 is all zeros; the other rows correspond to ``buckets``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> TextCnn:
        """Train for ``steps`` iterations of mini-batch gradient descent.

        If either class has no examples, training is skipped and every score is near 0.
        """
        rng = np.random.default_rng(seed)
        model = cls._initial(texts, labels, rng)
        if not 0 < labels.sum() < len(labels):
            model.weights[:], model.bias[:] = 0, -10
            return model
        optimizer = _Adam([model.filters, model.filter_bias, model.weights, model.bias])
        epochs = steps * BATCH_TEXTS // len(texts) + 1
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        for step, batch in enumerate(
            order[: steps * BATCH_TEXTS].reshape(steps, BATCH_TEXTS)
        ):
            model._learn(texts.take(batch), labels[batch], optimizer, 1 - step / steps)
        return model

    @classmethod
    def from_bytes(cls, saved: bytes) -> TextCnn:
        return cls(**np.load(io.BytesIO(saved)))

    def to_bytes(self) -> bytes:
        """Serialise the weights in ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        pooled, _ = self._pool(*self._padded(texts))
        return self._probability(pooled)

    @classmethod
    def _initial(
        cls, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialise the weights, setting one embedding dimension to each bucket's log odds ratio.

        Max pooling backpropagates to only one position per filter and text. With purely random
        initialisation, the model would overfit long texts before finding the few predictive words.
        """
        doc_counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
        for batch_start in range(0, len(texts), BATCH_TEXTS):
            buckets, offsets = hash_words(
                texts[batch_start : batch_start + BATCH_TEXTS]
            )
            for label, (start, stop) in zip(labels[batch_start:], pairwise(offsets)):
                doc_counts[label, buckets[start:stop].ravel()] += 1
        vocab = np.flatnonzero(doc_counts[0] + doc_counts[1] >= LEAST_TEXTS).astype(
            np.int32
        )
        embeddings = 0.02 * rng.standard_normal(
            (len(vocab) + 1, DIMENSIONS), np.float32
        )
        embeddings[0], embeddings[1:, 0] = 0, _shrunk_log_odds(
            *doc_counts[:, vocab], labels
        )
        filters = rng.normal(0, 0.3, (*_TAPS.shape[:2], DIMENSIONS))
        filters[:, :, 0] = np.abs(filters[:, :, 0])
        params = (
            filters * _TAPS,
            np.zeros(len(filters)),
            np.full(len(filters), 0.1),
            np.full(1, -4),
        )
        return cls(vocab, embeddings, *(param.astype(np.float32) for param in params))

    @cached_property
    def _rows(self) -> np.ndarray:
        """Lookup table from hash bucket to embedding row."""
        rows = np.zeros(2**BUCKET_BITS, np.int32)
        rows[self.buckets] = 1 + np.arange(len(self.buckets))
        return rows

    def _padded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices and text offsets, zero-padded so no window spans two texts."""
        buckets, offsets = hash_words(texts)
        padding = np.zeros((_REACH, buckets.shape[1]), np.int32)
        ids_by_text = np.split(self._rows.take(buckets), offsets[1:-1])
        word_ids = np.concatenate(
            [part for ids in ids_by_text for part in (ids, padding)]
        )
        return word_ids, offsets + _REACH * np.arange(len(offsets))

    def _vectors(self, word_ids: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(column, axis=0)
            for column in np.moveaxis(word_ids, -1, 0)
        )

    def _pool(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation per text and filter, and its window's start."""
        maxima = np.full((len(offsets) - 1, len(self.filters)), -np.inf, np.float32)
        positions = np.zeros(maxima.shape, np.int64)
        kernel = self.filters.reshape(len(self.filters), -1)
        for base in range(0, len(word_ids) - _REACH + 1, SLAB_WORDS):
            vectors = self._vectors(word_ids[base : base + SLAB_WORDS + _REACH - 1])
            count = len(vectors) - _REACH + 1
            conv_out = (
                kernel
                @ np.hstack([vectors[tap : tap + count] for tap in range(_REACH)]).T
            )
            for doc in range(
                sequence_indices(offsets, base),
                sequence_indices(offsets, base + count - 1) + 1,
            ):
                start = max(offsets[doc], base)
                stop = offsets[doc + 1] - _REACH + 1
                if start < stop:
                    feature_map = conv_out[:, start - base : stop - base]
                    argmax = feature_map.argmax(axis=1)
                    local_max = feature_map[np.arange(len(feature_map)), argmax]
                    mask = local_max > maxima[doc]
                    maxima[doc, mask], positions[doc, mask] = (
                        local_max[mask],
                        start + argmax[mask],
                    )
        return np.maximum(maxima + self.filter_bias, 0), positions

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return (
            1 + np.tanh((pooled.astype(np.float64) @ self.weights + self.bias) / 2)
        ) / 2

    def _learn(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        optimizer: _Adam,
        lr_scale: float,
    ) -> None:
        """Run one training step on the log loss. Only windows chosen by pooling get a gradient."""
        word_ids, offsets = self._padded(texts)
        pooled, positions = self._pool(word_ids, offsets)
        max_windows = word_ids[positions[:, :, None] + np.arange(_REACH)]
        grad_logits = (self._probability(pooled) - labels) / len(labels)
        grad_conv = grad_logits[:, None] * self.weights * (pooled > 0)
        grad_filters = (
            np.einsum("tf,tfwd->fwd", grad_conv, self._vectors(max_windows)) * _TAPS
        )
        grad_vectors = grad_conv[:, :, None, None] * self.filters
        update = (lr_scale * EMBEDDING_RATE * grad_vectors[:, :, :, None]).astype(
            np.float32
        )
        np.subtract.at(self.embeddings, max_windows, update)
        self.embeddings[0] = 0
        gradients = (
            grad_filters,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(),
        )
        optimizer.step(gradients, lr_scale * LEARNING_RATE)


class _Adam:
    """Adam optimiser that updates its parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._slots = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _shrunk_log_odds(
    negative: np.ndarray, positive: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute log odds ratios from class counts, shrunk by their uncertainty and floored at 0."""
    prior = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    std_error = np.sqrt(1 / (positive + 1) + 1 / (negative + 1))
    return np.maximum(
        np.log((positive + prior) / (negative + 1) / prior) - 2 * std_error - 0.5, 0
    )
