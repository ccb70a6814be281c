"""Connected components for graphs with 64-bit node IDs.

Each task contracts its local edges into stars, then a join redirects each edge to the root of its smaller endpoint.
These are the large-star and small-star steps of Kiveris et al. (2014), with small-star extended to all edges in a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from cointide.llm.corpus import salted_join_by_counts, store

EDGE_SCHEMA = "node long, root long"
EDGE_BATCH_SIZE = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component. Edges must point from ``node`` to a smaller ``root``."""
    while True:
        adjacency = edges.groupBy("node").agg(collect_set("root").alias("roots"))
        star_edges = store(adjacency.mapInArrow(_contract_edges, EDGE_SCHEMA))
        unresolved_nodes = store(_find_unresolved_nodes(star_edges))
        if unresolved_nodes.isEmpty():
            return star_edges.unionByName(
                star_edges.select(col("root").alias("node"), "root").distinct()
            )
        joined = salted_join_by_counts(star_edges, unresolved_nodes, ["root"], "left")
        edges = joined.select("node", coalesce("lowest", "root").alias("root"))


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    left, right = np.split(node_indices, 2)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    is_non_root = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parents[is_non_root]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, roots = [], []
    for batch in batches:
        nodes.append(
            np.repeat(
                batch["node"].to_numpy(), batch["roots"].value_lengths().to_numpy()
            )
        )
        roots.append(batch["roots"].flatten().to_numpy())
        if sum(map(len, nodes)) >= EDGE_BATCH_SIZE:
            yield build_star_edges(np.concatenate(nodes), np.concatenate(roots))
            nodes, roots = [], []
    if nodes:
        yield build_star_edges(np.concatenate(nodes), np.concatenate(roots))


def _find_unresolved_nodes(star_edges: DataFrame) -> DataFrame:
    """Return nodes that have an outgoing edge and degree above one, with their smallest neighbor as ``lowest``."""
    src_endpoints = star_edges.select(
        col("node").alias("root"), col("root").alias("lowest")
    )
    endpoints = src_endpoints.unionByName(
        star_edges.select("root"), allowMissingColumns=True
    )
    degrees = endpoints.groupBy("root").agg(
        F.min("lowest").alias("lowest"), count("*").alias("n_rows")
    )
    return degrees.filter(col("lowest").isNotNull() & (col("n_rows") > 1))
