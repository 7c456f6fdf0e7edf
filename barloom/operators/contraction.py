"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its lowest-hash neighbour, removing a constant fraction of
the nodes regardless of path length. An edge is a `node` and a `neighbour` of the same data type.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from barloom.sources.folders import materialize


def build_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Materialize each edge in both directions, dropping self-loops and duplicates."""
    both_directions = "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    return materialize(
        edges.where("node != neighbour").selectExpr(both_directions).distinct()
    )


def joined_to_merges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Add a `merge` struct holding the row of `merges` whose `key` matches the edge's node."""
    return edges.join(merges.selectExpr("key AS node", "struct(*) AS merge"), "node")


def find_component_roots(
    edges: DataFrame,
    with_merge: Callable[[DataFrame, DataFrame], DataFrame] = joined_to_merges,
    remainder: int = 0,
    resolve: Callable[[DataFrame], DataFrame] = lambda empty_edges: empty_edges,
) -> DataFrame:
    """Map each `node` to its component's `root`, given edges from `build_bidirectional_edges`.

    Iteration stops when at most `remainder` edges remain, which `resolve` converts to node-to-root
    edges. `with_merge` can override the default join; the `rows` column of the merges gives the
    number of edges for each join key.
    """
    merge_history = []
    while not merge_history or edges.count() > remainder:
        merge_history.append(_find_min_neighbours(edges, seed=len(merge_history)))
        # Reverse the edges after each relabelling so that both endpoints are relabelled.
        for _ in range(2):
            merged = with_merge(edges, merge_history[-1])
            edges = merged.selectExpr("neighbour AS node", "merge.into AS neighbour")
        edges = build_bidirectional_edges(edges)
    roots = resolve(edges).toDF("node", "root")
    for merges in reversed(merge_history):
        # Both sides are materialized, so AQE can split partitions skewed by high-degree nodes.
        contracted_roots = materialize(roots).withColumnRenamed("node", "into")
        roots = merges.join(contracted_roots, "into", "left").select(
            col("key").alias("node"), coalesce("root", "into").alias("root")
        )
    return roots


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_node, hashed_neighbour = (
        struct(xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("node", "neighbour")
    )
    merge_target = F.min(least(hashed_node, hashed_neighbour))["node"].alias("into")
    by_node = edges.groupBy(col("node").alias("key"))
    return materialize(by_node.agg(count("*").alias("rows"), merge_target))
