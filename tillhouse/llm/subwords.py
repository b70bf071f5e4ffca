"""A linear softmax classifier over averaged subword embeddings, trained in NumPy.

A word's embedding is the mean of its character n-gram embeddings (Bojanowski et al., 2017), so
out-of-vocabulary words stay close to similarly spelled ones. A passage is a sliding window of
words, embedded as their mean. A text takes the score of its highest-scoring passage, because
averaging over a long document would dilute a short toxic span.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    EncodedWords,
    character_ngrams,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    slice_batches,
)

_NGRAM_SIZES = range(3, 7)
_BUCKETS = 1 << 22
_WORDS_PER_STEP = 8192
_BYTES_PER_STEP = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. `dictionary` caps the number of embedded n-grams and thus the model size."""

    dimensions: int = 8
    passage_words: int = 2
    dictionary: int = 50_000
    min_evidence: float = 12.0
    steps: int = 400
    batch_size: int = 128
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Row n of `embeddings` belongs to hash bucket `buckets[n]`; other n-grams embed as zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    passage_words: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of class 1. Texts with no words use the zero vector."""
        words = _normalise_words(texts)
        bags = _NgramBags(words.vocabulary, self.buckets)
        return self._forward(bags, words.codes, words.offsets)[0][:, 1]

    def _forward(
        self, bags: _NgramBags, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Return each text's class probabilities, top passage embedding and contributing terms."""
        word_scores = bags.means(
            self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        )
        text_idx, positions = _find_top_scoring_windows(
            word_scores[codes], offsets, self.passage_words
        )
        word_idx, embedding_idx, term_weights = bags.terms(codes[positions])
        text_idx = text_idx[word_idx]
        term_weights = term_weights[:, None] / self.passage_words
        hidden = np.zeros((len(offsets) - 1, self.embeddings.shape[1]))
        np.add.at(hidden, text_idx, term_weights * self.embeddings[embedding_idx])
        logits = hidden @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            exp_logits / exp_logits.sum(axis=1, keepdims=True),
            hidden,
            (text_idx, embedding_idx, term_weights),
        )


def train(
    texts: pa.Array | pa.ChunkedArray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer by SGD on class-balanced mini-batches.

    If either class has no examples, the model predicts the smoothed class prior for every text.
    """
    rng = np.random.default_rng(config.seed)
    direction = rng.normal(size=config.dimensions)
    direction /= np.linalg.norm(direction)
    weights = np.column_stack([-direction, direction])
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        bias = np.log([len(indices) + 1 for indices in class_indices])
        empty_embeddings = np.empty((0, len(direction)))
        return SubwordModel(
            np.empty(0, int), empty_embeddings, weights, bias, config.passage_words
        )

    chunks = slice_batches(
        pa.table({"text": texts}).to_batches(), limit=_BYTES_PER_STEP
    )
    words = EncodedWords.joined(_normalise_words(chunk["text"]) for chunk in chunks)
    buckets, log_odds = _select_features(words, labels, config)
    # Only each text's top passage receives gradients, so initialise embeddings from the log odds.
    embeddings = np.outer(log_odds, direction) + rng.normal(
        0, 0.01, (len(buckets), len(direction))
    )
    model = SubwordModel(
        buckets, embeddings, weights, np.zeros(2), config.passage_words
    )
    bags = _NgramBags(words.vocabulary, buckets)
    lengths = np.diff(words.offsets)
    parameters = (model.embeddings, model.weights, model.bias)
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    for _ in range(config.steps):
        batch = np.concatenate(
            [rng.choice(indices, config.batch_size // 2) for indices in class_indices]
        )
        codes = words.codes[concat_ranges(words.offsets[batch], lengths[batch])]
        probs, hidden, (text_idx, embedding_idx, term_weights) = model._forward(
            bags, codes, lengths_to_offsets(lengths[batch])
        )
        logit_grad = (probs - np.eye(2)[labels[batch]]) / len(batch)
        embedding_grad = np.zeros_like(model.embeddings)
        np.add.at(
            embedding_grad,
            embedding_idx,
            term_weights * (logit_grad @ model.weights.T)[text_idx],
        )
        gradients = (
            embedding_grad * len(batch),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        )
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            velocity *= 0.9
            velocity -= config.learning_rate * gradient
            parameter += velocity
    return model


class _NgramBags:
    """Maps each word to its n-grams' embedding rows, averaged over its total n-gram count."""

    def __init__(self, vocabulary: pa.Array, buckets: np.ndarray):
        has_embedding = np.zeros(_BUCKETS, bool)
        has_embedding[buckets] = True
        matches = [np.empty((2, 0), np.int64)]
        for word_idx, bucket_ids in _iter_ngrams(vocabulary):
            hits = np.flatnonzero(has_embedding[bucket_ids])
            matches.append(
                np.stack([word_idx[hits], np.searchsorted(buckets, bucket_ids[hits])])
            )
        entries = np.concatenate(matches, axis=1)
        self._words, self._rows = entries[:, np.argsort(entries[0], kind="stable")]
        self._offsets = lengths_to_offsets(
            np.bincount(self._words, minlength=len(vocabulary))
        )
        padded_lengths = pc.utf8_length(vocabulary).to_numpy() + 2
        self._shares = 1 / np.maximum(
            sum(np.maximum(padded_lengths - size + 1, 0) for size in _NGRAM_SIZES), 1
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self._words, values[self._rows], len(self._shares))
            * self._shares
        )

    def terms(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each known n-gram's index into `word_ids`, embedding row and averaging weight."""
        lengths = self._offsets[word_ids + 1] - self._offsets[word_ids]
        positions = parent_indices(lengths_to_offsets(lengths))
        return (
            positions,
            self._rows[concat_ranges(self._offsets[word_ids], lengths)],
            self._shares[word_ids][positions],
        )


def _normalise_words(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.of(texts)
    return words.respelled(
        pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    )


def _iter_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(vocabulary), _WORDS_PER_STEP):
        chunk = vocabulary.slice(start, _WORDS_PER_STEP)
        for word_idx, bucket_ids in character_ngrams(chunk, _NGRAM_SIZES, _BUCKETS):
            yield start + word_idx, bucket_ids


def _select_features(
    words: EncodedWords, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Return the sorted buckets most associated with class 1 by a G-test, and their log odds."""
    doc_freqs = np.zeros((2, len(words.vocabulary)), np.int32)
    for label, (start, end) in zip(labels, pairwise(words.offsets)):
        # With fancy indexing, += counts each word once per text even if it is repeated.
        doc_freqs[label, words.codes[start:end]] += 1
    counts = np.zeros((2, _BUCKETS), np.int32)
    for word_idx, bucket_ids in _iter_ngrams(words.vocabulary):
        for label in (0, 1):
            np.add.at(counts[label], bucket_ids, doc_freqs[label, word_idx])
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    buckets = np.flatnonzero(counts[1])
    observed = counts[:, buckets]
    g_stats = 2 * (
        observed * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * priors))
    ).sum(axis=0)
    log_odds = np.diff(np.log(observed / priors + 2), axis=0)[0]
    candidates = np.flatnonzero((g_stats >= config.min_evidence) & (log_odds > 1))
    selected = np.sort(
        candidates[np.argsort(-g_stats[candidates], kind="stable")[: config.dictionary]]
    )
    return buckets[selected], log_odds[selected]


def _find_top_scoring_windows(
    word_scores: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and position of every word in each text's first top-scoring window."""
    text_idx = parent_indices(offsets)
    window_scores = word_scores.copy()
    for shift in range(1, window_size):
        window_scores[:-shift] += word_scores[shift:] * (
            text_idx[shift:] == text_idx[:-shift]
        )
    max_positions = np.flatnonzero(
        window_scores == reduce_lists(np.maximum, window_scores, offsets)[text_idx]
    )
    starts = max_positions[np.diff(text_idx[max_positions], prepend=-1) > 0]
    positions = concat_ranges(
        starts, np.minimum(window_size, offsets[text_idx[starts] + 1] - starts)
    )
    return text_idx[positions], positions
