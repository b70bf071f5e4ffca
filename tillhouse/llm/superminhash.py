"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    EncodedWords,
    extend_hashes,
    mix_hashes,
    parent_indices,
    concat_ranges,
    scale,
)

_HASH_BASE = np.uint64(0xD1342543DE82EF95)
_FRACTION_MASK = np.uint64(2**32 - 1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct 64-bit hashes of each text's `width`-word shingles, with offsets."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_BASE
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = rolling_hashes[
        concat_ranges(words.offsets[:-1] + (width - 1) * np.arange(len(texts)), counts)
    ]
    offsets = np.append(0, np.cumsum(counts))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute a signature of `signature_size` minimum hash values for each set.

    Each element permutes the slots and gives its j-th slot a candidate value of rank j plus a
    random fraction. Using each rank once per element gives lower variance than independent hashes.
    A set stops early once all its slots are below the next rank; large sets need only one pass.
    """
    signatures = np.full((len(offsets) - 1, signature_size), np.iinfo(np.uint64).max)
    set_idx = parent_indices(offsets)
    active_sets = np.diff(offsets) > 0
    swaps = np.empty((0, len(elements)), np.int16)
    for rank in range(signature_size):
        hashes = mix_hashes(elements, rank)
        slots = (rank + scale(hashes, signature_size - rank)).astype(np.int16)
        swaps = np.vstack([swaps, slots])
        # Undo the earlier Fisher-Yates swaps to find the slot at the sampled position.
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        candidates = np.uint64(rank << 32) | (hashes & _FRACTION_MASK)
        np.minimum.at(
            signatures.reshape(-1), set_idx * signature_size + slots, candidates
        )
        active_sets[active_sets] = (
            signatures[active_sets].max(axis=1) >= (rank + 1) << 32
        )
        active_elements = active_sets[set_idx]
        if not active_elements.any():
            break
        elements = elements[active_elements]
        set_idx = set_idx[active_elements]
        swaps = swaps[:, active_elements]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        keys = extend_hashes(keys, banded[:, :, row])
    return keys.view(np.int64)
