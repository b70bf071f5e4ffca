"""An M-tree over integer vectors for maximum inner product search.

This is a bulk-loaded version of the tree of Ciaccia, Patella and Zezula (1997). The inner product
is not a metric, so each vector is augmented with one coordinate that places it on a sphere around
the origin. For an unaugmented query, a higher inner product is then equivalent to a shorter
Euclidean distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Relative tolerance for pruning bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-6
# At or above this squared norm, compute products with Python integers to avoid overflow.
_OVERFLOW_THRESHOLD = 9e18


class Page(NamedTuple):
    """A tree node. `targets` holds vector ids in a leaf and child page indices otherwise."""

    leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def build_pages(
    ids: np.ndarray, vectors: np.ndarray, page_size: int
) -> tuple[list[Page], float]:
    """Bulk-load a tree and return its pages (root first) and the squared radius of its sphere."""
    exact_vectors = (
        vectors
        if _squared_norms(vectors).max() < _OVERFLOW_THRESHOLD
        else vectors.astype(object)
    )
    sq_norms = (exact_vectors * exact_vectors).sum(axis=1)
    augmented = np.column_stack(
        [vectors, np.sqrt((sq_norms.max() - sq_norms).astype(float))]
    )
    rng = np.random.default_rng(0)

    def distances(members: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(augmented[members] - augmented[centre], axis=1)

    pages = []
    subtrees = [(np.argsort(ids, kind="stable"), None)]
    while len(pages) < len(subtrees):
        members, parent = subtrees[len(pages)]
        if is_leaf := len(members) <= page_size:
            entries, targets, radii = members, ids[members], np.zeros(len(members))
        else:
            clusters = _partition_by_pivots(augmented, members, page_size, rng)
            entries = np.array(
                [
                    c[(augmented[c] @ augmented[c].mean(axis=0)).argmax()]
                    for c in clusters
                ]
            )
            targets = len(subtrees) + np.arange(len(clusters))
            radii = np.array(
                [distances(*subtree).max() for subtree in zip(clusters, entries)]
            )
            subtrees.extend(zip(clusters, entries))
        parent_distances = (
            np.zeros(len(entries)) if parent is None else distances(entries, parent)
        )
        pages.append(Page(is_leaf, targets, vectors[entries], parent_distances, radii))
    return pages, float(sq_norms.max())


def _partition_by_pivots(
    augmented: np.ndarray, members: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Partition vectors by nearest sampled pivot, or evenly if duplicates cause heavy skew."""
    num_pivots = min(page_size, math.ceil(1.5 * len(members) / page_size))
    pivots = augmented[rng.choice(members, num_pivots, replace=False)]
    nearest = (augmented[members] @ pivots.T).argmax(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(members):
        return np.array_split(members[np.argsort(nearest, kind="stable")], num_pivots)
    return [members[nearest == pivot] for pivot in np.unique(nearest)]


def best_first_search(
    pages: Sequence[Page],
    squared_radius: float,
    query: np.ndarray,
    k: int,
    exclude_id: int | None = None,
) -> tuple[list[tuple[int, int]], int]:
    """Return the top `k` `(score, id)` pairs and the number of inner products computed.

    `exclude_id` is omitted from the results. Pages are visited in order of their lower bound.
    Within a page, entries are pruned by the triangle inequality, using the stored parent
    distances, before any product is computed.
    """
    sq_norm_sum = squared_radius + float(_squared_norms(query))
    query = query if sq_norm_sum < _OVERFLOW_THRESHOLD else query.astype(object)
    tolerance = _TOLERANCE * math.sqrt(sq_norm_sum)
    top_k: list[tuple[int, int]] = []
    min_score = -math.inf
    search_radius = math.inf
    num_products = 0
    queue = [(0.0, 0.0, 0)]
    while queue and queue[0][0] <= search_radius:
        _, parent_distance, page_index = heapq.heappop(queue)
        page = pages[page_index]
        candidates = (
            np.abs(page.parent_distances - parent_distance) - page.radii
            <= search_radius
        ).nonzero()[0]
        scores = page.vectors[candidates] @ query
        num_products += len(candidates)
        if not page.leaf:
            distances = np.sqrt(np.maximum(sq_norm_sum - 2 * scores.astype(float), 0))
            lower_bounds = np.maximum(distances - page.radii[candidates], 0)
            for entry in zip(
                lower_bounds.tolist(),
                distances.tolist(),
                page.targets[candidates].tolist(),
            ):
                if entry[0] <= search_radius:
                    heapq.heappush(queue, entry)
        elif len(qualifying := (scores >= min_score).nonzero()[0]):
            matches = zip(
                (-scores[qualifying]).tolist(),
                page.targets[candidates[qualifying]].tolist(),
            )
            top_k = sorted(
                [*top_k, *(entry for entry in matches if entry[1] != exclude_id)]
            )[:k]
            if len(top_k) == k:
                min_score = -top_k[-1][0]
                search_radius = (
                    math.sqrt(max(sq_norm_sum - 2.0 * min_score, 0)) + tolerance
                )
    return [(-neg_score, target) for neg_score, target in top_k], num_products


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=-1)
