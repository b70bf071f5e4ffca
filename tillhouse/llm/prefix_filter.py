"""Positional prefix filter (Xiao et al., 2008) for sets already partly grouped into components.

With shingles ordered rarest first, two sets can overlap only from their first shared shingle
onwards. This gives a set's `reach` at each shingle: the size of the largest set it could match.
Passages common to many texts sort last, so they only pair up texts with little other content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.llm.frames import salted_join
from tillhouse.storage import Workspace

# Skip pair enumeration when more than this many sets each have more than this many candidates.
LARGE_GROUP_THRESHOLD = 24

_CANDIDATE_CONDITION = (
    "NOT component <=> side AND least <= least(size, reach) AND size <= most"
)
_BOUND_AGGREGATES = ("min(least) AS least", "max(most) AS most", "sum(count) AS count")


def find_candidate_edges(
    sets: DataFrame, percent: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return candidate node pairs across components, and the edges that connect large groups.

    Every match between components is either a candidate pair or lies within one of those groups.
    `sets` has the columns `node, component, shingles`.
    """
    prefixes = work.stage(_build_prefixes(sets, percent, work))
    # The smaller set of a pair has a reach of at least its own size. Check these sets per
    # component first, so that members of one large component are never joined with each other.
    smaller_sets = prefixes.where("reach >= size").selectExpr(
        "shingle",
        "component AS side",
        "node AS rival",
        "size AS least",
        "reach AS most",
    )
    bounds = _aggregate_component_bounds(smaller_sets, work)
    candidates = work.stage(
        salted_join(prefixes, bounds, ["shingle"]).where(_CANDIDATE_CONDITION)
    )
    high_fanout = candidates.where(f"count > {LARGE_GROUP_THRESHOLD}").groupBy(
        "shingle", "side"
    )
    group_stats = high_fanout.agg(
        *map(expr, ("count(*) AS count", "min(node) AS anchor"))
    )
    anchors = (
        group_stats.where(f"count > {LARGE_GROUP_THRESHOLD}")
        .groupBy("shingle")
        .agg(F.min("anchor").alias("to"))
    )
    anchors = work.stage(anchors)
    candidates = candidates.select(*prefixes.columns, "side")

    group_edges = anchors
    if not anchors.isEmpty():
        members = candidates.select("shingle", "node").union(
            smaller_sets.select("shingle", "rival")
        )
        group_edges = work.stage(
            salted_join(members, anchors, ["shingle"]).drop("shingle").distinct()
        )
        candidates = salted_join(candidates, anchors, ["shingle"], "left_anti")
    pairs = salted_join(smaller_sets, candidates, ["shingle", "side"], sizes=bounds)
    return pairs.where(_CANDIDATE_CONDITION).select("node", "rival"), group_edges


def find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows span multiple components, with their row `count`."""
    spans_components = expr("min(component) != max(component) AS spanning")
    key_stats = df.groupBy(key).agg(expr("count(*) AS count"), spans_components)
    return key_stats.where("spanning").drop("spanning")


def _build_prefixes(sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    shingles = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = work.stage(find_cross_component_keys(shingles, "shingle"))
    max_overlap = (
        "row_number() OVER (PARTITION BY node, size ORDER BY count DESC, shingle)"
    )
    return (
        salted_join(shingles, shared_shingles, ["shingle"], sizes=shared_shingles)
        .withColumn(
            "reach", expr(f"{100 + percent}L * {max_overlap} DIV {percent} - size")
        )
        .where(f"100 * reach >= {percent}L * size")
        .drop("count")
    )


def _aggregate_component_bounds(smaller_sets: DataFrame, work: Workspace) -> DataFrame:
    """Aggregate size bounds by shingle and component.

    A shingle with more than `LARGE_GROUP_THRESHOLD` components gets one row with a null `side`.
    """

    def aggregate_bounds(df: DataFrame) -> DataFrame:
        return work.stage(
            df.groupBy("shingle", "side").agg(*map(expr, _BOUND_AGGREGATES))
        )

    bounds = aggregate_bounds(smaller_sets.withColumn("count", lit(1)))
    hot_shingles = (
        bounds.groupBy("shingle").count().where(f"count > {LARGE_GROUP_THRESHOLD}")
    )
    if hot_shingles.isEmpty():
        return bounds
    hot_flags = hot_shingles.selectExpr("shingle", "TRUE AS many")
    flagged = salted_join(bounds, hot_flags, ["shingle"], "left", hot_shingles)
    return aggregate_bounds(flagged.withColumn("side", expr("if(many, NULL, side)")))
