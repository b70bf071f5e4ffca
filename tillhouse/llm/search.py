"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, so identical vectors cause no skew.
Each (query block, tree) pair is searched in one task, and the results are merged per query.

Rows with a null id, null vector or null component are ignored, and duplicate rows are removed.
Shorter vectors, including empty ones, are zero-padded. Scores are clamped to the int64 range. Ties
are broken by ascending id. Empty input yields empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import from_lists
from tillhouse.llm.frames import named
from tillhouse.llm.mtree import Page, best_first_search, build_pages
from tillhouse.llm.tasks import prepare_workers
from tillhouse.storage import checkpoint

_PAGE_SCHEMA = (
    "tree long, page long, sphere double, leaf boolean, "
    "targets binary, vectors binary, parent_distances binary, radii binary"
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`. Non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    return transform(vector, quantize_component)


@dataclass(frozen=True)
class MTreeIndex:
    """An index stored as one row per tree page, which can be saved and loaded like any table."""

    pages: DataFrame
    trees: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "vector",
        rows_per_tree: int = 8192,
        page_size: int = 256,
    ) -> MTreeIndex:
        """Build an index over the integer vectors in `df`."""
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")

        def build_tree(key: tuple, group: pa.Table) -> pa.Table:
            vectors = _to_matrix(group["vector"])
            pages, sphere = build_pages(group["id"].to_numpy(), vectors, page_size)
            return pa.Table.from_pylist(
                [
                    {
                        "tree": key[0].as_py(),
                        "page": page_id,
                        "sphere": sphere,
                        "leaf": page.leaf,
                    }
                    | {name: getattr(page, name).tobytes() for name in Page._fields[1:]}
                    for page_id, page in enumerate(pages)
                ]
            )

        prepare_workers(df.sparkSession)
        num_trees = max(1, math.ceil(df.count() / rows_per_tree))
        partitioned = _select_valid_vectors(df, id_col, vector_col).withColumn(
            "tree", _hash_partition_id(num_trees)
        )
        return cls(
            checkpoint(
                partitioned.groupBy("tree").applyInArrow(build_tree, _PAGE_SCHEMA)
            ),
            num_trees,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "vector",
        exclude_self: bool = True,
        queries_per_block: int = 8192,
    ) -> DataFrame:
        """Return `query_id, rank, vec_id, score` for up to `k` top-scoring vectors per query."""
        if k < 1:
            raise ValueError("k must be positive")

        def search_tree(query_block: pa.Table, page_table: pa.Table) -> pa.Table:
            results = []
            if len(query_block) and len(page_table):
                pages = [
                    _deserialize_page(row)
                    for row in page_table.sort_by("page").to_pylist()
                ]
                sphere = page_table["sphere"][0].as_py()
                vectors = _to_matrix(query_block["vector"], pages[0].vectors.shape[1])
                for query_id, query in zip(query_block["id"].to_pylist(), vectors):
                    excluded_id = query_id if exclude_self else None
                    top_k, _ = best_first_search(pages, sphere, query, k, excluded_id)
                    results.extend(
                        (query_id, _clamp_to_int64(score), vec_id)
                        for score, vec_id in top_k
                    )
            columns = np.array(results, np.int64).reshape(-1, 3).T
            return pa.table(dict(zip(("query_id", "score", "vec_id"), columns)))

        prepare_workers(queries.sparkSession)
        num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
        valid_queries = _select_valid_vectors(queries, id_col, vector_col).withColumn(
            "block", _hash_partition_id(num_blocks)
        )
        grouped_queries = valid_queries.withColumn(
            "tree", _explode_partition_ids(self.trees)
        ).groupBy("tree", "block")
        grouped_pages = self.pages.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).groupBy("tree", "block")
        schema = "query_id long, score long, vec_id long"
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            grouped_queries.cogroup(grouped_pages)
            .applyInArrow(search_tree, schema)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        named(id_col).cast("long").alias("id"),
        named(vector_col).cast("array<long>").alias("vector"),
    )
    return vectors.where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()


def _clamp_to_int64(score: int) -> int:
    return max(-(2**63), min(score, 2**63 - 1))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return expr(f"explode(sequence(0L, {num_partitions - 1}L))")


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack and zero-pad vectors. Components past `width` would multiply zeros, so are dropped."""
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _deserialize_page(row: dict) -> Page:
    targets = np.frombuffer(row["targets"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(targets), -1)
    distances = np.frombuffer(row["parent_distances"])
    radii = np.frombuffer(row["radii"])
    return Page(row["leaf"], targets, vectors, distances, radii)
