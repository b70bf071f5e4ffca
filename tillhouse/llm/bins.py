"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Items of equal length are interchangeable, so each decision is made once per group of equivalent
bins. Time and memory depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinRun(NamedTuple):
    """Consecutive bins that each hold `copies` equal-length items, contiguous from `offset`.

    Items of each length are numbered from 1, and the run starts at `first_item`.
    """

    length: int
    first_item: int
    first_bin: int
    bins: int
    copies: int
    offset: int
    fixed: bool


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Fix the bins guaranteed to appear in some optimal packing (Martello and Toth, 1990).

    Returns each fixed set of lengths with its bin count, and the remaining histogram.
    Removing items only removes alternatives, so a set stays dominant until its items run out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_sets, changed = [], True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := _find_dominant_set(length, counts, capacity)
            ):
                num_bins = min(
                    int(counts[size]) // per_bin
                    for size, per_bin in Counter(dominant_set).items()
                )
                np.subtract.at(counts, list(dominant_set), num_bins)
                fixed_sets.append((dominant_set, num_bins))
                changed = True
    return fixed_sets, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominant_set(
    length: int, counts: np.ndarray, capacity: int
) -> tuple[int, ...] | None:
    """Find up to three lengths, including `length`, that dominate any other bin containing it."""
    residual = capacity - length
    sizes = np.flatnonzero(counts[: residual + 1])
    candidates = np.repeat(sizes, np.minimum(counts[sizes] - (sizes == length), 3))
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    if largest == residual:
        return length, largest
    if len(candidates) > 2 and candidates[:3].sum() <= residual:
        return None
    # At most two more items fit. Pair each with the largest equal or smaller item that still fits.
    pair_bounds = np.minimum(
        np.searchsorted(candidates, residual - candidates, "right"),
        np.arange(len(candidates)),
    )
    paired_sizes = np.where(pair_bounds > 0, candidates[pair_bounds - 1], 0)
    if not paired_sizes[-1]:
        return (
            (length, largest) if (candidates + paired_sizes <= largest).all() else None
        )
    dominated = (candidates + paired_sizes <= largest) | (
        paired_sizes <= paired_sizes[-1]
    )
    return (length, largest, int(paired_sizes[-1])) if dominated.all() else None


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[BinRun]:
    """Pack all items, given as a count per length from 1 to `capacity`, into zero-indexed bins."""
    runs, packed_counts, next_bin = [], Counter(), 0

    def add_run(
        length: int,
        first_bin: int,
        num_bins: int,
        copies: int,
        offset: int,
        fixed: bool,
    ) -> None:
        runs.append(
            BinRun(
                length,
                packed_counts[length] + 1,
                first_bin,
                num_bins,
                copies,
                offset,
                fixed,
            )
        )
        packed_counts[length] += num_bins * copies

    fixed_sets, remaining_histogram = reduce_instance(histogram, capacity)
    for lengths, num_bins in fixed_sets:
        for slot, length in enumerate(lengths):
            add_run(length, next_bin, num_bins, 1, sum(lengths[:slot]), True)
        next_bin += num_bins

    # Ranges of bins with equal residual capacity as (residual, first bin, bin count), ascending.
    bin_ranges: list[tuple[int, int, int]] = []
    for length in sorted(remaining_histogram, reverse=True):
        while num_unpacked := histogram[length] - packed_counts[length]:
            if (best_fit_index := bisect_left(bin_ranges, (length,))) < len(bin_ranges):
                residual, first_bin, available_bins = bin_ranges.pop(best_fit_index)
            else:
                residual, first_bin, available_bins = (
                    capacity,
                    next_bin,
                    -(-num_unpacked // (capacity // length)),
                )
                next_bin += available_bins
            # After receiving an item, a bin remains the best fit as long as another one fits.
            copies = min(residual // length, num_unpacked)
            num_bins = min(available_bins, num_unpacked // copies)
            add_run(length, first_bin, num_bins, copies, capacity - residual, False)
            insort(bin_ranges, (residual - copies * length, first_bin, num_bins))
            if num_bins < available_bins:
                insort(
                    bin_ranges,
                    (residual, first_bin + num_bins, available_bins - num_bins),
                )
    return runs
