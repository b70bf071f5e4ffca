"""Test dominance reduction against optimal bin packing, and sequences against source documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache

import numpy as np
import pytest
from pyspark.sql import Row, SparkSession

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    generate_text,
)
from tests.llm.test_bpe import reference_token_ids
from tests.support import assert_same_rows
from tillhouse.llm.bins import pack_histogram, reduce_instance
from tillhouse.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces


@cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(rooms)
    size, remaining = items[-1], items[:-1]
    states = [
        (*rooms[:n], free_space - size, *rooms[n + 1 :])
        for n, free_space in enumerate(rooms)
    ]
    states = [state for state in states if min(state) >= 0] + [
        (*rooms, capacity - size)
    ]
    return min(
        fewest_bins(remaining, capacity, tuple(sorted(state))) for state in states
    )


def best_fit_loads(items: Iterable[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(items, reverse=True):
        if feasible_loads := [load for load in loads if load + size <= capacity]:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + size)
    return sorted(loads)


def assert_contiguous_packing(pieces: list[Row], capacity: int) -> int:
    """Assert sequences are contiguous from offset 0 and within capacity, and return their count."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_reduction_preserves_optimal_bin_count() -> None:
    rng, fixed_item_counts = random.Random(0), set()
    for _ in range(400):
        items = sorted(rng.choices(range(rng.randint(1, 8), 21), k=8))
        fixed, remaining = reduce_instance(Counter(items), 24)
        fixed_item_counts |= {len(lengths) for lengths, _ in fixed}
        remaining_bins = fewest_bins(tuple(sorted(Counter(remaining).elements())), 24)
        assert sum(bins for _, bins in fixed) + remaining_bins == fewest_bins(
            tuple(items), 24
        )
    assert fixed_item_counts == {1, 2, 3}


@pytest.mark.parametrize("seed", range(10))
def test_remainder_packing_matches_best_fit_decreasing(seed: int) -> None:
    histogram = Counter(random.Random(seed).choices(range(1, 40 + 5 * seed), k=300))
    loads, packed_counts = defaultdict(int), Counter()
    for run in pack_histogram(histogram, 100):
        packed_counts[run.length] += run.bins * run.copies
        for bin_id in range(run.first_bin, run.first_bin + run.bins * (not run.fixed)):
            loads[bin_id] += run.copies * run.length
    assert packed_counts == histogram
    remainder = Counter(reduce_instance(histogram, 100)[1])
    assert sorted(loads.values()) == best_fit_loads(remainder.elements(), 100)


def test_plan_size_does_not_grow_with_piece_count() -> None:
    histogram = {length: 10**9 // length for length in range(1, 2049)}
    runs = pack_histogram(histogram, 2048)
    assert len(runs) < 20_000
    total_tokens = sum(length * count for length, count in histogram.items())
    assert max(run.first_bin + run.bins for run in runs) < 1.001 * total_tokens / 2048


def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark: SparkSession,
) -> None:
    rows = [*EDGE_CASE_DOCUMENTS, (20, "a " * 63), (21, "a " * 64)]
    rows += [(n, generate_text(n, n % 23)) for n in range(30, 90)]
    packed = pack_pieces(tokenize_into_pieces(documents(spark, rows), capacity=64), 64)
    pieces = packed.collect()
    expected = [
        (doc_id, start // 64, start, np.array(ids[start : start + 64], "<u4").tobytes())
        for doc_id, ids in (
            (doc_id, [*reference_token_ids(text), 0]) for doc_id, text in rows
        )
        for start in range(0, len(ids), 64)
    ]
    assert_same_rows([(p.doc_id, p.piece, p.start, p.ids) for p in pieces], expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == assert_contiguous_packing(pieces, 64)
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_preserves_extra_columns_and_overwrites_existing_offsets(
    spark: SparkSession,
) -> None:
    packed = pack_pieces(
        create_test_df(spark, "length int, position int", [(3, 1), (3, 1), (1, 2)]), 4
    )
    assert_same_rows(
        packed.select("length", "position", "count", "sequence_id", "offset").collect(),
        [(3, 1, "clash", 0, 0), (1, 2, "clash", 0, 3), (3, 1, "clash", 1, 0)],
    )


def test_rejects_invalid_lengths_and_handles_empty_input(spark: SparkSession) -> None:
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_test_df(spark, "length int", [(0,), (4,), (5,), (None,)]), 4)
    assert pack_pieces(tokenize_into_pieces(documents(spark))).collect() == []
