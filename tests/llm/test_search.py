"""Test M-tree search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tests.llm.corpus import create_test_df
from tests.support import assert_same_rows
from tillhouse.llm.mtree import best_first_search, build_pages
from tillhouse.llm.search import MTreeIndex, quantize

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    exact_vectors = vectors.astype(object)
    scores = [
        (-score, n) for n, score in enumerate(exact_vectors @ exact_vectors[query_id])
    ]
    return [(-neg_score, n) for neg_score, n in sorted(scores) if n != query_id][:k]


@pytest.mark.parametrize("spread", [2, 300, 10**8, 10**15])
@pytest.mark.parametrize("page_size", [2, 16])
def test_search_is_exact_with_ties_and_duplicates(spread: int, page_size: int) -> None:
    vectors = np.random.default_rng(spread).integers(-spread, spread, (400, 3))
    vectors[::3] = vectors[0]
    pages, sphere = build_pages(np.arange(400), vectors, page_size)
    assert max(len(page.targets) for page in pages) <= page_size
    for query_id in range(0, 400, 13):
        assert best_first_search(pages, sphere, vectors[query_id], 7, query_id)[
            0
        ] == brute_force_top_k(vectors, query_id, 7)


def test_stored_bounds_prune_most_dot_products_on_clustered_vectors() -> None:
    rng = np.random.default_rng(0)
    centroids = rng.integers(-900, 900, (40, 16))
    vectors = centroids.repeat(100, 0) + rng.integers(-9, 9, (4000, 16))
    pages, sphere = build_pages(np.arange(4000), vectors, 32)
    for query_id in range(0, 4000, 500):
        top_k, num_dot_products = best_first_search(
            pages, sphere, vectors[query_id], 5, query_id
        )
        assert top_k == brute_force_top_k(vectors, query_id, 5)
        assert num_dot_products < 800


def test_search_is_exact_across_multiple_trees_and_query_blocks(
    spark: SparkSession,
) -> None:
    vectors = np.random.default_rng(2).integers(-3, 3, (200, 4))
    df = create_test_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = MTreeIndex.build(df, rows_per_tree=50, page_size=8)
    actual = index.search(df.where("vec_id % 10 = 0"), 5, queries_per_block=7)
    expected = [
        (query_id, rank, neighbor_id, score)
        for query_id in range(0, 200, 10)
        for rank, (score, neighbor_id) in enumerate(
            brute_force_top_k(vectors, query_id, 5), 1
        )
    ]
    assert_same_rows(actual.collect(), expected)


def test_search_handles_edge_case_vectors(spark: SparkSession) -> None:
    valid_rows = [(1, [1.0, -0.001]), (2, [0.5]), (2, [0.5]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [None]),
        (6, [np.nan]),
        (7, [-np.inf]),
        (None, [1.0]),
    ]
    df = create_test_df(
        spark, "vec_id long, vector array<float>", valid_rows + invalid_rows
    )
    df = df.withColumn("vector", quantize(col("vector")))
    actual = MTreeIndex.build(df).search(df.where("vec_id <> 2"), 5)
    assert_same_rows(
        actual.collect(), [(1, 1, 2, 32768), (1, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    )


def test_empty_index_returns_no_results(spark: SparkSession) -> None:
    index = MTreeIndex.build(create_test_df(spark, VECTORS_SCHEMA, []))
    assert (
        index.search(create_test_df(spark, VECTORS_SCHEMA, [(1, [1])]), 3).collect()
        == []
    )


def test_search_includes_large_magnitude_vectors(spark: SparkSession) -> None:
    df = create_test_df(
        spark, VECTORS_SCHEMA, [(1, [3]), (2, [2**40]), (3, [-(2**40)])]
    )
    actual = MTreeIndex.build(df).search(df.where("vec_id < 3"), 2).collect()
    assert [row.score for row in sorted(actual)] == [
        3 * 2**40,
        -3 * 2**40,
        3 * 2**40,
        -(2**63),
    ]
