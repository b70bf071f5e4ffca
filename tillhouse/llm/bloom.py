"""The log-frequency Bloom filter of Talbot and Osborne (2007).

Each count is quantised to a level (its bit length), and a key of level q is inserted q times, as
(key, 1) through (key, q). A lookup probes those pairs in order until the first miss. Levels may be
overestimated, with geometrically decreasing probability, but are never underestimated.

Shards are built and sized independently. A key is a shard id followed by a 32-bit fingerprint.
All bits for a (key, level) pair are in the same word, so each probe needs one memory read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import mix_hashes, scale

BITS_PER_ENTRY = 16
MAX_LEVEL = 63
# Representative count for each level: the geometric mean of its lowest and highest counts.
TYPICAL_COUNTS = np.sqrt(
    [2.0 ** (level - 1) * (2.0**level - 1) for level in range(MAX_LEVEL + 1)]
)

_BIT_PAIRS = np.array([1 << (n % 64) | 1 << (n // 64) for n in range(4096)], np.uint64)


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)


def get_shard_ids(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32)).view(np.int64)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter stored as consecutive, non-empty shards starting at `first_shard`."""

    words: np.ndarray
    offsets: np.ndarray
    first_shard: int = 0

    @classmethod
    def of_shard(cls, shard_id: int, words: np.ndarray) -> LogFrequencyFilter:
        return cls(words, np.array([0, len(words)]), shard_id)

    @classmethod
    def holding(
        cls, shard_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> LogFrequencyFilter:
        """Build a single-shard filter from keys and their counts, sized to fit them."""
        levels = quantise_counts(counts)
        num_words = 64 + int(levels.sum()) * BITS_PER_ENTRY // 64
        bloom = cls.of_shard(shard_id, np.zeros(num_words, np.uint64))
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(bloom.words, *_address(keys, level, *bloom._extents(keys)))
        return bloom

    def levels(self, keys: np.ndarray) -> np.ndarray:
        levels, indices = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        start, size = self._extents(keys)
        for level in range(1, MAX_LEVEL + 1):
            word_indices, masks = _address(keys, level, start, size)
            hits = np.flatnonzero(self.words.take(word_indices) & masks == masks)
            if not len(hits):
                break
            indices, keys, start, size = (
                arr.take(hits) for arr in (indices, keys, start, size)
            )
            levels[indices] = level
        return levels

    def _extents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length, in words, of each key's shard."""
        shard_indices = get_shard_ids(keys) - self.first_shard
        start = self.offsets.take(shard_indices)
        return start, (self.offsets[1:].take(shard_indices) - start).view(np.uint64)


def _address(
    keys: np.ndarray, level: int, start: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask (up to six set bits) at the given level."""
    hashes = mix_hashes(keys, level)
    signed_hashes = hashes.view(np.int64)
    masks = _BIT_PAIRS.take(signed_hashes & 4095)
    for shift in (12, 24):
        masks |= _BIT_PAIRS.take(signed_hashes >> shift & 4095)
    return start + scale(hashes, size), masks
