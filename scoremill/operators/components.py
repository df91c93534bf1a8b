"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.operators.skew import salted_join
from scoremill.session import materialize

# A graph with no more edges than this fits in a few dozen megabytes of one task's memory.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another by an edge (``a``, ``b``).

    Each component is labelled with an arbitrary member. Each iteration merges every node into the
    neighbour with the smallest hash, removing a constant fraction of the nodes even on a path graph,
    so the number of iterations is logarithmic. Contraction stops once the remaining edges fit in one
    task. Each iteration is materialised to keep query plans short and tolerate executor loss.
    """
    edges = _materialize_edges(edges)
    contractions = []
    while edges.count() > edges_per_task:
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = _materialize_edges(_contract_edges(edges, representatives))

    labels = _label_with_union_find(edges)
    for representatives in reversed(contractions):
        labels = _propagate_labels(representatives, materialize(labels))
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace the endpoints of each edge with their representatives."""
    joined = edges
    for endpoint in ("a", "b"):
        joined = salted_join(
            joined,
            representatives.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            gauge=edges,
        )
    return joined.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b"))


def _propagate_labels(representatives: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node the component label of its representative.

    A representative with no remaining edges is a fully contracted component and is its own label.
    """
    representative_labels = (
        representatives.select("leader")
        .distinct()
        .join(labels.withColumnRenamed("node", "leader"), "leader", "left")
        .select("leader", F.coalesce("component", "leader").alias("component"))
    )
    return salted_join(representatives, representative_labels, "leader").select(
        "node", "component"
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components using union-find. The caller must ensure that ``edges`` fit in one task."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            columns = [list(parent), [find_root(node) for node in parent]]
            yield pa.record_batch(
                [pa.array(c, node_type) for c in columns], ["node", "component"]
            )

    return edges.coalesce(1).mapInArrow(
        union_find, edges.toDF("node", "component").schema
    )
