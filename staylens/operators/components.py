"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected ``(a, b)`` edges, ignoring self-loops.

    Each component is identified by one of its nodes. Each iteration merges every node into a nearby one,
    shrinking the graph by a constant factor regardless of topology, so even a long chain needs only
    O(log n) iterations. Returns a scratch table and releases all intermediate tables.
    """
    edges = materialize(_normalize_edges(edges))
    labels = merges = materialize(_choose_merges(edges, seed=0))
    for seed in count(1):
        remapped = edges
        for side in ("a", "b"):
            remapped = join_lookup(
                remapped, merges.toDF(side, f"new_{side}"), [side], sample_from=edges
            )
        stale_tables = {edges, merges} - {labels}
        edges = materialize(
            _normalize_edges(remapped.selectExpr("new_a AS a", "new_b AS b"))
        )
        release(*stale_tables)
        if edges.isEmpty():
            break
        merges = materialize(_choose_merges(edges, seed))
        joined = join_lookup(
            labels, merges.toDF("component", "onward"), ["component"], "left"
        )
        prev_labels = labels
        labels = materialize(
            joined.selectExpr("node", "coalesce(onward, component) AS component")
        )
        release(prev_labels)
    release(edges)
    return labels


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into: the node with the lowest hash within two hops."""
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )

    def min_by_hash(candidates: DataFrame, col_name: str) -> DataFrame:
        return candidates.groupBy("node").agg(
            min_by(col_name, xxhash64(col_name, lit(seed))).alias("component")
        )

    one_hop = min_by_hash(adjacency, "neighbour").toDF("neighbour", "beyond")
    return min_by_hash(join_lookup(adjacency, one_hop, ["neighbour"]), "beyond")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
