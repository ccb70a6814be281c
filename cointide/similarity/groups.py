"""Group profiles into connected components, where edges join highly correlated profiles."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, count

from cointide.operators.joins import salted_join
from cointide.session import checkpoint
from cointide.similarity.cells import Blocks, CellIndex, Pivots, PartitionSizing
from cointide.similarity.components import find_connected_components
from cointide.similarity.profiles import correlation_to_distance, to_unit_matrix
from cointide.sources.tables import literal_table


def find_correlated_groups(
    profiles: DataFrame,
    min_correlation: float = 0.98,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Label each profile with its group's smallest symbol and size. Groups are exact and computed per year.

    A large group has too many edges to materialize, so only enough are kept to preserve connectivity. A cell's core
    members are connected through its pivot, and cores whose pivots are already connected are not compared.
    """
    index = CellIndex.build(profiles, sizing, core_correlation=min_correlation)
    leaders = _label_pivot_components(index.pivots, min_correlation)
    cell_leaders = literal_table(
        profiles.sparkSession,
        enumerate(index.pivots.symbols[leaders]),
        "cell int, other string",
    )
    core_edges = index.members.filter("is_core").join(broadcast(cell_leaders), "cell")
    spanning_edges = index.search(
        partial(_route_to_blocks, index.pivots, leaders, min_correlation),
        _find_spanning_edges,
        "symbol string, other string",
    )
    edges = spanning_edges.unionByName(core_edges.select(*spanning_edges.columns))
    components = find_connected_components(
        edges.withColumnRenamed("symbol", "node"), ["yr"]
    ).withColumnRenamed("node", "symbol")
    joined = index.members.join(components, ["yr", "symbol"], "left")
    grouped = checkpoint(
        joined.select("yr", "symbol", coalesce("other", "symbol").alias("group_symbol"))
    )
    sizes = grouped.groupBy("yr", "group_symbol").agg(count("*").alias("group_size"))
    return salted_join(grouped, sizes, ["yr", "group_symbol"], ["symbol"]).select(
        *grouped.columns, "group_size"
    )


def _label_pivot_components(pivots: Pivots, min_correlation: float) -> np.ndarray:
    """Return each pivot's leader: the smallest pivot index in its connected component."""
    leaders = np.full(len(pivots.years), -1)
    for leader in range(len(leaders)):
        if leaders[leader] >= 0:
            continue
        leaders[leader], frontier = leader, [leader]
        same_year = slice(
            leader, np.searchsorted(pivots.years, pivots.years[leader], side="right")
        )
        while frontier:
            is_adjacent = (
                pivots.units[same_year] @ pivots.units[frontier.pop()]
                >= min_correlation
            )
            new_neighbours = leader + np.flatnonzero(
                is_adjacent & (leaders[same_year] < 0)
            )
            leaders[new_neighbours] = leader
            frontier.extend(new_neighbours)
    return leaders


def _route_to_blocks(
    pivots: Pivots,
    leaders: np.ndarray,
    min_correlation: float,
    members: pa.Table,
    blocks: Blocks,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's correlation threshold and a mask of the blocks to probe.

    Each pair of blocks is compared at most once: a non-core block probes a core block, and otherwise the block with
    the lower ID probes the other.
    """
    source_cell = members["cell"][0].as_py()
    block_id = members["block"][0].as_py()
    if members["is_core"][0].as_py():
        is_candidate = (
            blocks.is_core
            & (blocks.numbers > block_id)
            & (leaders[blocks.cells] != leaders[source_cell])
        )
    else:
        is_candidate = blocks.is_core | (blocks.numbers >= block_id)
    in_radius = pivots.within_reach(
        source_cell,
        to_unit_matrix(members),
        correlation_to_distance(min_correlation),
        blocks.cells,
    )
    return np.full(len(members), min_correlation), in_radius & is_candidate


def _find_spanning_edges(visitors: pa.Table, members: pa.Table) -> pa.Table:
    """Return a spanning forest (at most one edge per profile) of matches between queries (``visitors``) and members."""
    is_adjacent = (
        to_unit_matrix(visitors) @ to_unit_matrix(members).T
        >= visitors["floor"].to_numpy()[:, None]
    )
    query_idx, member_idx = np.nonzero(is_adjacent)
    symbols = pa.chunked_array(
        [*members["symbol"].chunks, *visitors["symbol"].chunks], members["symbol"].type
    )
    roots = _find_component_roots(len(symbols), member_idx, len(members) + query_idx)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"symbol": symbols.take(non_roots), "other": symbols.take(roots[non_roots])}
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorized union-find with pointer jumping."""
    roots = np.arange(n_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
