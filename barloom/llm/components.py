"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.llm.frames import with_lookup
from barloom.operators.contraction import (
    build_bidirectional_edges,
    find_component_roots,
)
from barloom.settings import segment_rows

LINK_SCHEMA = "node long, neighbour long"


def spanning_links(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "neighbour": nodes[parent[non_roots]]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with `root`, the representative node of its component.

    The graph is contracted in Spark, spreading the edges of high-degree nodes across tasks to
    avoid skew. Once the remaining edges fit in one segment, a single task resolves them.
    """
    return find_component_roots(
        build_bidirectional_edges(edges),
        with_merge=_join_merges,
        remainder=segment_rows(edges.sparkSession),
        resolve=lambda edges: edges.coalesce(1).mapInArrow(
            _resolve_components, LINK_SCHEMA
        ),
    )


def _join_merges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return with_lookup(edges, "merge", col("node"), merges, spread_by=col("neighbour"))


def _resolve_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        yield spanning_links(edges["node"].to_numpy(), edges["neighbour"].to_numpy())
