"""Byte-pair encoding (BPE) as a streaming transducer with bounded lookahead.

Input to the right of a token can change it only through a chain of merges of increasing rank, so
the merge list bounds the lookahead (Berglund and van der Merwe, 2023). The transducer reads a
window, applies the merges, emits the tokens that end at least the lookahead before the window's
end, and resumes from there. Its state is one window per stream, regardless of stream length.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import lengths_to_offsets

_DELETED = -1
_NO_MERGE = np.iinfo(np.uint32).max
_FEW_WINDOWS = 24


def required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return an upper bound on how many symbols after a token's end can affect that token.

    A merge across the window boundary makes its left operand unstable. This propagates further left
    only through a later merge whose right operand starts with that left operand. The bound is the
    longest such chain plus one symbol, since the last symbol read may turn out to be word-final.
    """
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    max_chain_lengths: dict[str, int] = {}
    for rank, (left, right) in reversed(list(enumerate(merges))):
        if max(token_ranks.get(left, -1), token_ranks.get(right, -1)) > rank:
            raise ValueError(
                f"merge {rank} uses a token of a later merge; no lookahead is known"
            )
        chain_length = len(left) + max_chain_lengths.get(left, 0)
        for end in range(1, len(right) + 1):
            max_chain_lengths[right[:end]] = max(
                max_chain_lengths.get(right[:end], 0), chain_length
            )
    return 1 + max(max_chain_lengths.values(), default=0)


class Transducer:
    """Encodes a batch of byte streams as token ids, one window at a time."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        alphabet: Sequence[str],
        word_end: str = "",
    ):
        """`alphabet` maps the 256 bytes to symbols; `word_end` suffixes a stream's last symbol."""
        self.lookahead = required_lookahead(merges)
        self._size = max(vocabulary.values()) + 1
        self._inner = np.array([vocabulary[symbol] for symbol in alphabet], np.int32)
        self._final = np.array(
            [vocabulary[symbol + word_end] for symbol in alphabet], np.int32
        )
        self._pairs = np.array(
            [vocabulary[a] * self._size + vocabulary[b] for a, b in merges], int
        )
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self._widths = np.zeros(self._size, np.int64)
        for token, token_id in vocabulary.items():
            self._widths[token_id] = len(token.removesuffix(word_end))
        self.window = 4 * (self.lookahead + int(self._widths.max()))

    def run(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their offsets for the streams in `data` delimited by `offsets`."""
        positions, ends = offsets[:-1].copy(), offsets[1:]
        stream_id_batches = [np.empty(0, np.int64)]
        token_batches = [np.empty(0, np.int32)]
        active = np.flatnonzero(positions < ends)
        while len(active):
            # Bucket windows by length, one matrix per bucket, to minimize padding.
            buckets = np.ceil(
                2 * np.log2(np.clip(ends[active] - positions[active], 4, self.window))
            )
            for bucket in np.unique(buckets):
                streams = active[buckets == bucket]
                row, emitted = self._step(
                    data, positions[streams], ends[streams] - positions[streams]
                )
                positions[streams] += np.bincount(row, self._widths[emitted]).astype(
                    np.int64
                )
                stream_id_batches.append(streams[row])
                token_batches.append(emitted)
            active = active[positions[active] < ends[active]]
        stream_ids = np.concatenate(stream_id_batches)
        token_ids = np.concatenate(token_batches)[np.argsort(stream_ids, kind="stable")]
        return token_ids, lengths_to_offsets(
            np.bincount(stream_ids, minlength=len(ends))
        )

    def _step(
        self, data: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the next window of each stream; return the row indices and ids of stable tokens."""
        lengths = np.minimum(remaining, self.window)
        is_last = remaining <= self.window
        columns = np.arange(lengths.max() + 1)
        symbols = self._inner[data.take(starts[:, None] + columns, mode="clip")]
        symbols[is_last, lengths[is_last] - 1] = self._final[
            data[(starts + lengths - 1)[is_last]]
        ]
        symbols[columns >= lengths[:, None]] = _DELETED
        if len(symbols) > _FEW_WINDOWS:
            self._merge_together(symbols)
        else:
            symbols[:] = [self._merge_alone(window) for window in symbols.tolist()]
        row, column = np.nonzero(symbols != _DELETED)
        tokens = symbols[row, column]
        is_stable = is_last[row] | (
            column + self._widths[tokens] <= self.window - self.lookahead
        )
        return row[is_stable], tokens[is_stable]

    def _merge_together(self, windows: np.ndarray) -> None:
        """Apply all merges to every row in place, lowest rank first. Rows must end in padding."""
        symbols = windows.reshape(-1)
        width = windows.shape[1]
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        rows = np.arange(len(windows))
        while len(rows):
            left = rows * width + ranks.reshape(windows.shape)[rows].argmin(axis=1)
            has_merge = ranks[left] != _NO_MERGE
            rows, left = rows[has_merge], left[has_merge]
            right = next_pos[left]
            previous = prev_pos[left]
            merged = self._merged[ranks[left]]
            following = next_pos[right]
            symbols[left], symbols[right], ranks[right] = merged, _DELETED, _NO_MERGE
            next_pos[left], prev_pos[following] = following, left
            ranks[left] = self._ranks(merged, symbols[following])
            ranks[previous] = self._ranks(symbols[previous], merged)

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Apply all merges to one window using a heap, which is faster here than vectorizing."""
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rank(left: int) -> int | None:
            if symbols[left] == _DELETED or symbols[next_pos[left]] == _DELETED:
                return None
            return self._rank_of.get(
                symbols[left] * self._size + symbols[next_pos[left]]
            )

        heap = sorted(
            (rank, i) for i in range(len(symbols)) if (rank := get_rank(i)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                symbols[left], symbols[next_pos[left]] = (
                    int(self._merged[rank]),
                    _DELETED,
                )
                next_pos[left] = next_pos[next_pos[left]]
                prev_pos[next_pos[left]] = left
                for i in (prev_pos[left], left):
                    if (rank := get_rank(i)) is not None:
                        heapq.heappush(heap, (rank, i))
        return symbols

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = np.where(
            right == _DELETED, -1, left.astype(np.int64) * self._size + right
        )
        return self._rank_index.get_indexer(pairs).astype(np.uint32)

    @cached_property
    def _rank_index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
