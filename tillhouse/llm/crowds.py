"""Exact clustering of dense candidate groups ("crowds"): many sets near the similarity threshold.

Candidate filters cannot prune these sets, and enumerating their pairs is quadratic. Each group is
therefore split into blocks of bounded size. A task computes intersection sizes for two blocks by
matrix multiplication and returns only a spanning forest. The first pass compares random blocks,
which connects nearly all sets that have many matches. The second pass compares only the sets
outside the largest component against the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.arrays import from_lists, parent_indices
from tillhouse.llm.components import connected_components, with_component
from tillhouse.llm.frames import salted_join
from tillhouse.operators import project
from tillhouse.storage import Workspace

SETS_PER_BLOCK = 2000
# When sizing blocks, this many shingles count as one additional set.
_SHINGLES_PER_WEIGHT = 250
_COLUMNS_PER_PRODUCT = 2048


def unite_crowds(
    ties: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    percent: int,
    work: Workspace,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Merge `components` using all matches within the candidate groups connected by `ties`.

    Two sets match when their Jaccard similarity, as a percentage, is at least `percent`.
    """
    members = ties.toDF("a", "b").selectExpr("explode(array(a, b)) AS node").distinct()
    members = with_component(members, connected_components(ties, work)).toDF(
        "node", "crowd"
    )
    candidates = work.stage(sets.join(members, "node"))

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        weight = f"sum(1 + size(shingles) / {_SHINGLES_PER_WEIGHT})"
        num_blocks = expr(f"ceil({weight} / {sets_per_block}) AS {output_col}")
        return work.stage(df.groupBy("crowd").agg(num_blocks))

    def merge_matches(
        known_edges: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        tile_keys = ("crowd", "across", "down")
        cogrouped = left.groupBy(*tile_keys).cogroup(
            right.toDF(*right.columns).groupBy(*tile_keys)
        )
        edges = cogrouped.applyInArrow(
            lambda a, b: _find_tile_edges(a, b, percent), "a long, b long"
        )
        return connected_components(known_edges.union(edges), work)

    candidates = salted_join(candidates, count_blocks(candidates, "blocks"), ["crowd"])
    left, right = (
        project(
            candidates, "*", across=f"pmod(xxhash64(node, {seed}), blocks)", down="0L"
        )
        for seed in (1, 2)
    )
    components = merge_matches(components, left, right)

    candidates = with_component(candidates.where("blocks > 1"), components)
    sizes = candidates.groupBy("crowd", "component").count()
    largest = sizes.groupBy("crowd").agg(
        expr("max(struct(count, component)).component AS main")
    )
    remaining = work.stage(
        salted_join(candidates, largest, ["crowd"]).where("component != main")
    )
    if remaining.isEmpty():
        return components
    block_counts = count_blocks(remaining, "rows")
    left, right = (
        salted_join(side, block_counts, ["crowd"]) for side in (remaining, candidates)
    )
    hash_block = "pmod(xxhash64(node), {})"
    all_blocks = "explode(sequence(0L, {} - 1))"
    return merge_matches(
        components,
        project(
            left,
            "*",
            across=all_blocks.format("blocks"),
            down=hash_block.format("rows"),
        ),
        project(
            right,
            "*",
            across=hash_block.format("blocks"),
            down=all_blocks.format("rows"),
        ),
    )


def _find_tile_edges(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    (x, x_offsets), (y, y_offsets) = (
        from_lists(side["shingles"]) for side in (left, right)
    )
    shared = pd.Index(pd.unique(x)).intersection(pd.unique(y))
    coords = (parent_indices(x_offsets), shared.get_indexer(x)), (
        parent_indices(y_offsets),
        shared.get_indexer(y),
    )
    overlap = np.zeros((len(left), len(right)))
    for chunk in range(-(-len(shared) // _COLUMNS_PER_PRODUCT)):
        width = min(len(shared), _COLUMNS_PER_PRODUCT)
        indicators = [
            np.zeros((len(side), width), np.float32) for side in (left, right)
        ]
        for indicator, (row, column) in zip(indicators, coords):
            in_chunk = column // _COLUMNS_PER_PRODUCT == chunk
            indicator[row[in_chunk], column[in_chunk] % _COLUMNS_PER_PRODUCT] = 1
        overlap += indicators[0] @ indicators[1].T
    overlap *= 100 + percent
    overlap -= percent * np.diff(y_offsets)
    adjacency = overlap >= percent * np.diff(x_offsets)[:, None]
    edges = list(
        _spanning_forest_edges(
            adjacency, left["node"].to_numpy(), right["node"].to_numpy()
        )
    )
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))


def _spanning_forest_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Search the bipartite graph breadth-first, yielding (root, node) for each node reached."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while len(rows := np.flatnonzero(unvisited_rows)[:1]):
        root = left[rows[0]]
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_columns[columns] = False
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
            yield from ((root, node) for node in (*right[columns], *left[rows]))
