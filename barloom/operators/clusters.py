"""Cluster symbols by the connected components of the pair graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barloom.operators.contraction import (
    build_bidirectional_edges,
    find_component_roots,
)
from barloom.sources.folders import materialize


def find_connected_clusters(pairs: DataFrame) -> DataFrame:
    """Return each paired symbol's degree (`links`) and its cluster's smallest symbol and size."""
    edges = build_bidirectional_edges(
        pairs.selectExpr("symbol AS node", "pair_symbol AS neighbour")
    )
    degrees = edges.groupBy("node").agg(count("*").alias("links"))
    members = materialize(find_component_roots(edges).join(degrees, "node"))
    clusters = members.groupBy("root").agg(
        F.min("node").alias("cluster_symbol"), count("*").alias("cluster_size")
    )
    return members.join(materialize(clusters), "root").selectExpr(
        "node AS symbol", "cluster_symbol", "cluster_size", "links"
    )
