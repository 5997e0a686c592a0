"""A convolutional text classifier (Kim, 2014) on hashed word embeddings, trained in NumPy.

Each word is hashed in full and by its prefixes, so that inflections share parameters. Its vector
has trainable channels, plus fixed channels holding its buckets' log-odds in the training texts
(Wang and Manning, 2012), which makes a few hundred labels sufficient. Filters of several widths
are convolved over the whole text, and k-max pooling keeps each filter's top activations, so that
one isolated word counts for less than several, regardless of text length.
"""

import math
import pickle
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.adam import Adam
from tillwatch.llm.arrays import lengths_to_offsets, slice_by_size
from tillwatch.llm.words import split_on_whitespace_and_punctuation

BUCKET_BITS = 24
BEGINNING_BYTES = (4, 6)

# Only buckets seen in training are stored, most informative first; the others share a zero row.
STORED_BUCKETS = np.iinfo(np.uint16).max

# Pseudo-count, in texts, that smooths each bucket's log-odds towards the overall positive rate.
PRIOR_TEXTS = 4

_HASHES_PER_WORD = 1 + len(BEGINNING_BYTES)
_WORDS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters. Small samples still train for ``min_steps``."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    trained_channels: int = 5
    pooled_responses: int = 3
    epochs: int = 2
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.001
    positive_weight: float = 2.0
    seed: int = 0


class _MaxPoolResult(NamedTuple):
    """Top activations (``responses``) per text and filter, with word positions (``places``)."""

    responses: np.ndarray
    places: np.ndarray


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of hash buckets for each text, with one row per word."""
    words = split_on_whitespace_and_punctuation(texts)
    hashes = np.stack([words.hashes(), *map(words.beginnings, BEGINNING_BYTES)], axis=1)
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int32)
    return [buckets[start:end] for start, end in pairwise(words.offsets.tolist())]


class TextCnn:
    """A classifier for texts encoded by ``hash_words``.

    The constructor computes buckets and their log-odds from all ``texts``; ``fit`` then trains the
    network. When one of those texts is scored, its label is passed in to select leave-one-out
    log-odds, which prevents target leakage.
    """

    def __init__(
        self, texts: Iterable[np.ndarray], labels: np.ndarray, settings: CnnSettings
    ):
        self._settings = settings
        self._random = rng = np.random.default_rng(settings.seed)
        self._buckets, self._log_odds = _compute_bucket_log_odds(texts, labels)
        self._rows_of_buckets = None

        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._reach = max(settings.widths)
        channels = _HASHES_PER_WORD + settings.trained_channels
        self._in_width = np.arange(self._reach * channels) < widths[:, None] * channels
        self._embeddings = np.zeros(
            (len(self._buckets) + 1, settings.trained_channels), np.float32
        )
        # Initialize the filters and output layer to respond to high log-odds.
        filters = rng.normal(0, 0.1, (len(widths), self._reach, channels))
        filters[:, 0, :_HASHES_PER_WORD] = rng.dirichlet(
            [1] * _HASHES_PER_WORD, len(widths)
        )
        self._filters = (filters.reshape(len(widths), -1) * self._in_width).astype(
            np.float32
        )
        self._filter_bias = rng.uniform(-2, 0, (len(widths), 1)).astype(np.float32)
        self._output = np.full(
            (len(widths), settings.pooled_responses), 0.02, np.float32
        )
        self._output_bias = np.array(
            [_logit(_smoothed_positive_rate(labels))], np.float32
        )

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows_of_buckets": None}

    def to_bytes(self) -> bytes:
        """Serialize all state except the settings, so that a task can return its fitted model."""
        return pickle.dumps(self.__getstate__() | {"_settings": None})

    @classmethod
    def from_bytes(cls, state: bytes, settings: CnnSettings) -> Self:
        """Deserialize a classifier from the output of ``to_bytes``."""
        classifier = cls.__new__(cls)
        vars(classifier).update(pickle.loads(state), _settings=settings)
        return classifier

    def fit(self, texts: Iterable[np.ndarray], labels: np.ndarray) -> None:
        """Minimize cross-entropy on a subset of the texts passed to the constructor."""
        settings, texts = self._settings, [self._rows(text) for text in texts]
        batch_size = min(settings.batch_size, len(texts))
        if not batch_size:
            return
        optimiser = Adam(
            [self._filters, self._filter_bias, self._output, self._output_bias]
        )
        steps = max(
            settings.min_steps, math.ceil(settings.epochs * len(texts) / batch_size)
        )
        epochs = math.ceil(steps * batch_size / len(texts))
        order = np.concatenate(
            [self._random.permutation(len(texts)) for _ in range(epochs)]
        )
        for step, batch in enumerate(
            order[: steps * batch_size].reshape(steps, batch_size)
        ):
            lr = settings.learning_rate * (1 - step / steps)
            optimiser.step(
                self._learn([texts[i] for i in batch], labels[batch], lr), lr
            )

    def scores(
        self, texts: Sequence[np.ndarray], labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Score each text from 0 to 1. Pass ``labels`` only for texts given to the constructor."""
        variants = np.full(len(texts), 2) if labels is None else labels
        scores = np.zeros(len(texts))
        for chunk in slice_by_size(
            np.array([len(text) + 1 for text in texts]), _WORDS_AT_ONCE
        ):
            if batch := [self._rows(text) for text in texts[chunk]]:
                scores[chunk] = self._decide(
                    self._pool(*self._line_up(batch, variants[chunk])).responses
                )
        return scores

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        if self._rows_of_buckets is None:
            self._rows_of_buckets = np.zeros(1 << BUCKET_BITS, np.uint16)
            self._rows_of_buckets[self._buckets] = np.arange(1, len(self._buckets) + 1)
        return self._rows_of_buckets.take(buckets)

    def _line_up(
        self, texts: Sequence[np.ndarray], variants: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pad and concatenate texts; return word rows, their log-odds variants and text offsets."""
        pad_size = max(self._reach - 1, self._settings.pooled_responses)
        padding = np.zeros((pad_size, _HASHES_PER_WORD), np.uint16)
        rows = np.concatenate(
            [*(part for text in texts for part in (text, padding)), padding]
        )
        lengths = [len(text) + pad_size for text in texts]
        return (
            rows,
            np.repeat(np.int32([*variants, 0]), [*lengths, pad_size]),
            lengths_to_offsets(lengths),
        )

    def _vectors(self, rows: np.ndarray, variants: np.ndarray) -> np.ndarray:
        log_odds = self._log_odds.take(
            rows + variants[:, None] * self._log_odds.shape[1]
        )
        embeddings = sum(self._embeddings.take(indices, axis=0) for indices in rows.T)
        return np.hstack([log_odds, embeddings])

    def _pool(
        self, rows: np.ndarray, variants: np.ndarray, offsets: np.ndarray
    ) -> _MaxPoolResult:
        """Convolve the words in chunks and apply k-max pooling to each text."""
        shape = (len(offsets) - 1, *self._output.shape)
        pooled = _MaxPoolResult(
            np.full(shape, -np.inf, np.float32), np.zeros(shape, np.int64)
        )
        for start in range(0, offsets[-1], 2 * _WORDS_AT_ONCE):
            end = min(start + 2 * _WORDS_AT_ONCE, offsets[-1])
            chunk = slice(start, end + self._reach - 1)
            vectors = self._vectors(rows[chunk], variants[chunk])
            windows = sliding_window_view(vectors.ravel(), self._filters.shape[1])
            activations = (
                self._filters @ np.ascontiguousarray(windows[:: vectors.shape[1]]).T
            )
            for text_idx in range(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            ):
                text_start = max(offsets[text_idx], start)
                text_activations = activations[
                    :, text_start - start : offsets[text_idx + 1] - start
                ]
                _update_max_pool(
                    text_activations,
                    text_start,
                    pooled.responses[text_idx],
                    pooled.places[text_idx],
                )
        return _MaxPoolResult(
            np.maximum(pooled.responses + self._filter_bias, 0), pooled.places
        )

    def _decide(self, activations: np.ndarray) -> np.ndarray:
        logits = np.einsum("tfr,fr->t", activations, self._output) + self._output_bias
        return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))

    def _learn(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, lr: float
    ) -> list[np.ndarray]:
        """Update the pooled words' embeddings by SGD and return the other weights' gradients."""
        rows, variants, offsets = self._line_up(texts, labels)
        activations, positions = self._pool(rows, variants, offsets)
        sample_weights = np.where(labels, self._settings.positive_weight, 1) / len(
            labels
        )
        logit_grads = ((self._decide(activations) - labels) * sample_weights).astype(
            np.float32
        )
        conv_grads = logit_grads[:, None, None] * self._output * (activations > 0)

        word_indices = (positions[..., None] + np.arange(self._reach)).ravel()
        windows = self._vectors(rows[word_indices], variants[word_indices]).reshape(
            *positions.shape, -1
        )
        word_grads = (conv_grads[..., None] * self._filters[:, None]).reshape(
            len(word_indices), -1
        )
        for indices in rows[word_indices].T:
            np.add.at(
                self._embeddings, indices, -10 * lr * word_grads[:, _HASHES_PER_WORD:]
            )
        self._embeddings[0] = 0

        decay = self._settings.weight_decay
        return [
            (np.einsum("tfr,tfrc->fc", conv_grads, windows) + decay * self._filters)
            * self._in_width,
            conv_grads.sum(axis=(0, 2))[:, None],
            np.einsum("t,tfr->fr", logit_grads, activations) + decay * self._output,
            logit_grads.sum(keepdims=True),
        ]


def _update_max_pool(
    activations: np.ndarray, start: int, top_values: np.ndarray, positions: np.ndarray
) -> None:
    """Merge activations from word ``start`` on into each filter's top k and positions, in place."""
    filter_indices = np.arange(len(top_values))
    k = top_values.shape[1]
    candidates = np.hstack([top_values, activations])
    prev_positions = positions.copy()
    for rank in range(k):
        positions[:, rank] = max_indices = candidates.argmax(axis=1)
        top_values[:, rank] = candidates[filter_indices, max_indices]
        candidates[filter_indices, max_indices] = -np.inf
    retained_positions = prev_positions[
        filter_indices[:, None], np.minimum(positions, k - 1)
    ]
    positions[:] = np.where(positions < k, retained_positions, positions - k + start)


def _compute_bucket_log_odds(
    texts: Iterable[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to store and how much each raises the log-odds of label 1.

    The log-odds have three variants: leaving out one negative text, one positive text, or none.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.min_scalar_type(len(labels)))
    for text, label in zip(texts, labels, strict=True):
        # Fancy indexing increments a bucket only once, however often it occurs in the text.
        counts[label, text] += 1
    buckets = np.flatnonzero(counts.any(axis=0))
    doc_freq = counts[:, buckets].sum(axis=0, dtype=int)
    positives = counts[1, buckets].astype(int)

    base_rate = _smoothed_positive_rate(labels)
    importance = np.abs(positives - base_rate * doc_freq) / np.sqrt(
        doc_freq + PRIOR_TEXTS
    )
    selected = np.argsort(-importance, kind="stable")[:STORED_BUCKETS]
    smoothed_pos = (
        np.maximum(positives[selected] - [[0], [1], [0]], 0) + PRIOR_TEXTS * base_rate
    )
    smoothed_neg = np.maximum(
        (doc_freq - positives)[selected] - [[1], [0], [0]], 0
    ) + PRIOR_TEXTS * (1 - base_rate)
    gain = np.maximum(np.log(smoothed_pos / smoothed_neg) - _logit(base_rate), 0)
    return buckets[selected], np.pad(gain, ((0, 0), (1, 0))).astype(np.float32)


def _smoothed_positive_rate(labels: np.ndarray) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _logit(share: float) -> float:
    return math.log(share / (1 - share))
