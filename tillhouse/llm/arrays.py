"""NumPy and Arrow helpers for vectorized text processing within a task.

Nested lists are stored flattened: `values[offsets[n]:offsets[n + 1]]` is the n-th list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20
_ROW_BYTES = 256
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of size at most `limit`, excluding each one's first row."""
    for batch in filter(len, batches):
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(values).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        num_slices = -(-end_offsets[-1] // limit)
        for start, end in pairwise(
            run_offsets((end_offsets - 1) * num_slices // end_offsets[-1])
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value=0
) -> np.ndarray:
    """Reduce each list with `ufunc`, returning `fill_value` for empty lists."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[non_empty])
    return reduced


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, which must not contain nulls."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list to a binary value, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binaries(
    binaries: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array, which must not contain nulls."""
    binaries = binaries.cast(pa.large_binary())
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    if not len(binaries):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Mix 64-bit values with SplitMix64; each salt gives an independent hash."""
    mixed = values + np.uint64(int(_GOLDEN_GAMMA) * (salt + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with the next element of its sequence."""
    return mix_hashes(prefix_hashes * _GOLDEN_GAMMA + next_values)


def scale(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to [0, num_buckets) by their top 32 bits; needs num_buckets < 2**32."""
    return (((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)).view(
        np.int64
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: `codes` index `vocabulary`, so each word is processed only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize on ASCII whitespace: space and the characters from tab to carriage return."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(pa.array(non_empty)).dictionary_encode()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def joined(cls, parts: Iterable[EncodedWords]) -> EncodedWords:
        """Concatenate one or more parts in order, re-encoding them with a shared vocabulary."""
        word_to_code: dict[str, int] = {}
        codes, lengths = [], []
        for part in parts:
            code_map = [
                word_to_code.setdefault(word, len(word_to_code))
                for word in part.vocabulary.to_pylist()
            ]
            codes.append(np.array(code_map, np.int32)[part.codes])
            lengths.append(np.diff(part.offsets))
        vocabulary = pa.array(list(word_to_code), pa.string())
        return cls(
            vocabulary,
            np.concatenate(codes),
            lengths_to_offsets(np.concatenate(lengths)),
        )

    def respelled(self, replacements: pa.Array) -> EncodedWords:
        """Re-encode the texts, replacing each vocabulary word with its entry in `replacements`."""
        encoded = replacements.dictionary_encode()
        return EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word in the texts."""
        return hash_strings(self.vocabulary).take(self.codes)


def character_ngrams(
    words: pa.Array, ngram_range: range, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the word index and hash bucket of every n-gram of `<word>`."""
    padded_words = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    concatenated = from_binaries(padded_words)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_indices = parent_indices(
        lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, ngram_range.stop):
        hashes = extend_hashes(hashes[:-1], code_points[size - 1 :])
        if size in ngram_range:
            within_word = word_indices[: len(hashes)] == word_indices[size - 1 :]
            yield word_indices[: len(hashes)][within_word], scale(
                hashes[within_word], num_buckets
            )
