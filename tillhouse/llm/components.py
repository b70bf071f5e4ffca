"""Connected components using union-find with bounded memory per task."""

from __future__ import annotations

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillhouse.llm.frames import salted_join
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.storage import Workspace

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, work: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node, component` for every node connected to a smaller id; `edges` are id pairs.

    Each task runs union-find on its partition. Edges are then redirected to their grandparent
    (pointer jumping) and repartitioned by their larger endpoint, until every node points to a
    root. Shuffles keyed by root always use a salted join, so components can be of any size.
    """

    def contract_partitions(df: DataFrame) -> DataFrame:
        contract = partial(_contract_edges, limit=edges_per_task)
        return work.stage(map_batches(df, contract, "node long, component long"))

    edges = work.stage(edges.toDF("node", "component"))
    num_tasks = math.ceil(edges.count() / edges_per_task)
    if num_tasks <= 1:
        return contract_partitions(edges.coalesce(1))
    while True:
        edges = contract_partitions(edges)
        parents = edges.groupBy("node").agg(
            expr("min(component) AS up"), expr("count(*) AS n")
        )
        parents = work.stage(parents.withColumnRenamed("node", "component"))
        joined = work.stage(salted_join(edges, parents, ["component"], "left"))
        if (
            parents.where("n > 1").isEmpty()
            and joined.where("up IS NOT NULL").isEmpty()
        ):
            return edges
        redirected = joined.selectExpr("node", "coalesce(up, component) AS component")
        edges = (
            redirected.repartition(2 * num_tasks, "node")
            .distinct()
            .sortWithinPartitions("node")
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each `node`'s `component`, defaulting to its own id if it has no smaller connected id."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _contract_edges(batches: Batches, limit: int) -> Batches:
    """Emit an edge from each node to the smallest id in its local component, in O(limit) memory."""
    parent: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent_id := parent.get(node, node)) != node:
            parent[node] = parent.get(parent_id, parent_id)
            node = parent[node]
        return node

    def flush_edges() -> pa.RecordBatch:
        nodes = list(parent)
        columns = [
            pa.array(ids, pa.int64()) for ids in (nodes, [find(node) for node in nodes])
        ]
        parent.clear()
        return pa.record_batch(columns, ["node", "component"])

    previous_node = None
    for batch in batches:
        for node, neighbour in zip(*batch.to_pydict().values()):
            if len(parent) > limit * (2 if node == previous_node else 1):
                yield flush_edges()
            previous_node, (min_root, max_root) = node, sorted(
                (find(node), find(neighbour))
            )
            if min_root != max_root:
                parent[max_root] = min_root
    yield flush_edges()
