"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cointide.operators.joins import salted_join
from cointide.session import checkpoint


def find_connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected edges (``node``, ``other``).

    The smallest node itself has no output row. Node IDs are scoped to the ``group_keys`` columns. Even a long path
    converges in a logarithmic number of steps, and each step is checkpointed.
    """
    edges = _canonicalize_edges(edges, group_keys)
    while not _is_star_forest(edges, group_keys):
        edges = _small_star(_large_star(edges, group_keys), group_keys)
    return edges


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges, group_keys).withColumnRenamed(
        "node", "other"
    )
    joined = salted_join(
        edges, min_neighbours, [*group_keys, "other"], ["node"], "left"
    )
    return _canonicalize_edges(
        joined.withColumn("other", coalesce("lowest", "other")), group_keys
    )


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = salted_join(
        edges, _get_min_neighbours(edges, group_keys), [*group_keys, "node"], ["other"]
    )
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return _canonicalize_edges(
        joined.select(
            *group_keys, source_node.alias("node"), col("lowest").alias("other")
        ),
        group_keys,
    )


def _get_min_neighbours(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_keys, "node").agg(F.min("other").alias("lowest"))


def _canonicalize_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return checkpoint(
        edges.filter(col("node") != col("other"))
        .select(*group_keys, *endpoints)
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        *group_keys, posexplode(array("node", "other")).alias("side", "end")
    )
    has_extra_edges = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy(*group_keys, "end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
