"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

Buckets are never expanded into all pairs, and their size is not capped:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node in a bucket is compared with the bucket's leader. This resolves most buckets.
3. Nodes that still share a bucket with another component go through an exact prefix filter, which
   pairs only nodes from different components that could meet the threshold.
4. Where that would give many nodes many candidates each, sets are intersected in blocks instead.

The full text is split into words on ASCII whitespace, with A-Z lowercased. A text with too few
words is a single shingle; a null or empty text has no shingles and matches nothing. Rows that share
an id form one node, and each gets a result. Rows with a null id are ignored. Empty input produces
empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import to_lists
from tillhouse.llm.components import connected_components, with_component
from tillhouse.llm.crowds import unite_crowds
from tillhouse.llm.frames import filter_by_ids, salted_join, select_texts, exclude_ids
from tillhouse.llm.prefix_filter import find_candidate_edges, find_cross_component_keys
from tillhouse.llm.superminhash import band_keys, shingle_sets, compute_signatures
from tillhouse.llm.tasks import map_column
from tillhouse.storage import Workspace, checkpoint, workspace

_SLICE_BYTES = 1 << 20
# In even bands the leader is the smallest set, the best match for texts that only share a passage.
# In odd bands it is the smallest id, so that a few truncated copies cannot lead every bucket.
_LEADER_PRIORITY_EXPR = "if(band % 2 = 0, shiftleft(size, 32) + hash(node), node)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching `width`-word shingle sets at `percent` Jaccard similarity or higher.

    With the defaults, banding misses about one in four million pairs exactly at the threshold.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40
    rows_per_band: int = 4

    def sketch(self, text: pa.Array) -> dict:
        shingles, offsets = shingle_sets(text, self.width)
        keys = band_keys(
            compute_signatures(shingles, offsets, self.bands * self.rows_per_band),
            self.bands,
        )
        return {
            "size": np.diff(offsets),
            "digest": [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "buckets": to_lists(
                keys.reshape(-1), self.bands * np.arange(len(text) + 1)
            ),
        }

    def full_sets(self, text: pa.Array) -> dict:
        shingles, offsets = shingle_sets(text, self.width)
        return {"shingles": to_lists(shingles.view(np.int64), offsets)}


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into components, each identified by its smallest id.

    Returns the columns `doc_id, n_shingles, component_id, kept`.
    """
    texts = select_texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
    percent = config.percent
    sketch_schema = "size long, digest binary, buckets array<long>"
    with workspace(docs.sparkSession) as work:
        sketches = work.stage(
            map_column(texts, "text", config.sketch, sketch_schema, _SLICE_BYTES)
        )
        nodes = work.stage(_deduplicate_shingle_sets(sketches))
        leader_pairs = work.stage(_pair_with_bucket_leaders(nodes, work))
        candidate_ids = work.stage(
            leader_pairs.selectExpr("explode(array(node, leader))").distinct()
        )
        candidate_texts = filter_by_ids(texts, candidate_ids).withColumnRenamed(
            "doc_id", "node"
        )
        sets = work.stage(
            map_column(
                candidate_texts, "text", config.full_sets, "shingles array<long>"
            )
        )

        size_filter = (
            f"100 * least(size, leader_size) >= {percent} * greatest(size, leader_size)"
        )
        edges = _verified(
            leader_pairs.where(size_filter).select("node", "leader"),
            sets,
            percent,
            work,
        )
        components = connected_components(edges, work)
        unresolved = work.stage(_find_unresolved_nodes(leader_pairs, components, work))
        if not unresolved.isEmpty():
            candidate_pairs, group_edges = find_candidate_edges(
                sets.join(unresolved, "node"), percent, work
            )
            edges = _verified(candidate_pairs, sets, percent, work)
            components = connected_components(components.union(edges), work)
            if not group_edges.isEmpty():
                components = unite_crowds(group_edges, sets, components, percent, work)

        node_components = nodes.select("digest", "node").join(
            components, "node", "left"
        )
        doc_digests = sketches.select("doc_id", "size", "digest")
        grouped = salted_join(
            doc_digests, node_components, ["digest"], "left", sizes=nodes
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, node, doc_id) AS component_id",
        )
        return checkpoint(grouped.withColumn("kept", expr("doc_id = component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the documents with the smallest id in each group, plus all rows with a null id."""
    groups = find_near_duplicates(docs, config, id_col, text_col)
    return exclude_ids(docs, groups.where("NOT kept").select("doc_id"), id_col)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    first_values = (first(name).alias(name) for name in ("size", "buckets"))
    by_digest = sketches.where("size > 0").groupBy("digest")
    return by_digest.agg(
        expr("min(doc_id) AS node"), expr("count(*) AS count"), *first_values
    )


def _pair_with_bucket_leaders(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Pair each non-leader node in a bucket with the bucket's leader and `count`."""
    members = nodes.selectExpr("node", "size", "posexplode(buckets) AS (band, bucket)")
    buckets = members.groupBy("bucket").agg(
        expr("count(*) AS count"),
        expr(f"min_by(node, {_LEADER_PRIORITY_EXPR}) AS leader"),
        expr(f"min_by(size, {_LEADER_PRIORITY_EXPR}) AS leader_size"),
    )
    shared_buckets = work.stage(buckets.where("count > 1"))
    with_leaders = salted_join(
        members.drop("band"), shared_buckets, ["bucket"], sizes=shared_buckets
    )
    return with_leaders.where("node != leader")


def _verified(
    pairs: DataFrame, sets: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Return the node pairs whose exact Jaccard similarity meets the threshold."""
    ordered = pairs.toDF("a", "b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    joined = pairs = work.stage(ordered.distinct())
    for join_key in ("a", "b"):
        key_counts = pairs.groupBy(join_key).count()
        joined = salted_join(
            joined, sets.toDF(join_key, f"set_{join_key}"), [join_key], sizes=key_counts
        )
    overlap = "size(array_intersect(set_a, set_b))"
    total_size = "(0L + size(set_a) + size(set_b))"
    return joined.where(
        f"{100 + percent}L * {overlap} >= {percent} * {total_size}"
    ).select("a", "b")


def _find_unresolved_nodes(
    leader_pairs: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Return `node, component` for non-leaders in buckets where they span multiple components."""
    labelled = with_component(
        leader_pairs.where("count > 2").select("node", "bucket"), components
    )
    mixed_buckets = work.stage(find_cross_component_keys(labelled, "bucket"))
    return (
        salted_join(labelled, mixed_buckets, ["bucket"], "left_semi", mixed_buckets)
        .drop("bucket")
        .distinct()
    )
