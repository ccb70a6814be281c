"""K-nearest-neighbour search over profiles of the same year."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from cointide.similarity.cells import Blocks, CellIndex, Pivots, PartitionSizing, chunks
from cointide.similarity.profiles import correlation_to_distance, to_unit_matrix

# Correlations that are equal to this many decimal places count as ties.
DECIMALS = 12
# Sentinel value lower than any valid correlation.
NO_MATCH = -2.0
N_PROBES = 20


def find_nearest_neighbours(
    profiles: DataFrame,
    n_neighbours: int = 5,
    sizing: PartitionSizing = PartitionSizing(),
    n_probes: int | None = N_PROBES,
) -> DataFrame:
    """Return the top ``n_neighbours`` other coins found per profile, ranked by ``place``, with exact correlations.

    Initial candidates come from the profile's own block. Cells that could contain better matches are then probed only
    if they are among its ``n_probes`` nearest, so the work per profile does not grow with the data. With
    ``n_probes=None``, all such cells are probed and the search is exact. A profile with enough duplicates in its own
    block cannot find better matches, so it probes no other blocks.
    """
    index = CellIndex.build(profiles, sizing)
    candidates = index.search(
        partial(route, index.pivots, n_neighbours, n_probes),
        partial(_build_neighbour_table, n_neighbours),
        "symbol string, neighbour string, correlation double",
    )
    rank_window = Window.partitionBy("yr", "symbol").orderBy(
        desc("correlation"), "neighbour"
    )
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= n_neighbours).select(
        "yr", "symbol", "place", "neighbour", "correlation"
    )


def route(
    pivots: Pivots,
    n_neighbours: int,
    n_probes: int | None,
    members: pa.Table,
    blocks: Blocks,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's threshold (the k-th best correlation in its own block) and a mask of the blocks to probe."""
    local_top_k = [
        _find_top_k(n_neighbours, members[chunk], members)[1]
        for chunk in chunks(len(members), len(members))
    ]
    thresholds = np.concatenate(local_top_k)[:, -1]
    probe_mask = pivots.within_reach(
        members["cell"][0].as_py(),
        to_unit_matrix(members),
        correlation_to_distance(thresholds),
        blocks.cells,
    )
    cells, block_to_cell = np.unique(blocks.cells, return_inverse=True)
    if n_probes and len(cells) > (n_cells := max(n_probes, n_neighbours + 1)):
        similarities = to_unit_matrix(members) @ pivots.units[cells].T
        probe_mask &= (
            similarities >= np.partition(similarities, -n_cells, axis=1)[:, [-n_cells]]
        )[:, block_to_cell]
    return thresholds, (probe_mask & (thresholds < 1)[:, None]) | (
        blocks.numbers == members["block"][0].as_py()
    )


def _build_neighbour_table(
    n_neighbours: int, visitors: pa.Table, members: pa.Table
) -> pa.Table:
    neighbour_idx, correlations = _find_top_k(n_neighbours, visitors, members)
    is_match = (correlations > NO_MATCH) & (
        correlations >= visitors["floor"].to_numpy()[:, None] - 2 * 10.0**-DECIMALS
    )
    return pa.table(
        {
            "symbol": visitors["symbol"].take(np.nonzero(is_match)[0]),
            "neighbour": members["symbol"].take(neighbour_idx[is_match]),
            "correlation": correlations[is_match],
        }
    )


def _find_top_k(
    n_neighbours: int, visitors: pa.Table, members: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and correlations of the top-k members for each query in ``visitors``.

    Self-matches are excluded. Correlations are padded with ``NO_MATCH`` when there are too few members.
    """
    correlations = to_unit_matrix(visitors) @ to_unit_matrix(members).T
    self_idx = (
        pc.index_in(visitors["symbol"], members["symbol"]).fill_null(-1).to_numpy()
    )
    correlations[self_idx >= 0, self_idx[self_idx >= 0]] = NO_MATCH
    rows = np.arange(len(visitors))
    neighbour_idx = []
    top_correlations = []
    for _ in range(n_neighbours):
        neighbour_idx.append(correlations.argmax(axis=1))
        top_correlations.append(correlations[rows, neighbour_idx[-1]])
        correlations[rows, neighbour_idx[-1]] = NO_MATCH
    return np.column_stack(neighbour_idx), np.column_stack(top_correlations).round(
        DECIMALS
    )
