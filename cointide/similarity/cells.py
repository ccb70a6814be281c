"""Partition profiles into Voronoi cells to prune the comparisons in a similarity search.

A bounded sample of profiles serves as pivots, and each profile is assigned to the nearest pivot of the same year. The
distance to the hyperplane bisecting two pivots is a lower bound on the distance to any member of the other cell, so a
radius search can prune every cell whose hyperplane is outside the radius. The sample affects only the speed of such a
search, not its result.

To bound task size, large cells are split into blocks, and each block's queries are split into salt buckets (``lane``).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cointide.operators.sampling import sample_by_lowest_hash
from cointide.session import checkpoint
from cointide.similarity.profiles import N_MONTHS, to_unit_matrix
from cointide.sources.tables import literal_table

MAX_PIVOTS = 32_768
MATRIX_CELLS = 1_000_000
ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class PartitionSizing:
    """Target sizes: average profiles per cell, maximum profiles per block, and query blocks per salt bucket."""

    cell_rows: int = 1024
    block_rows: int = 4096
    lane_blocks: int = 128


@dataclass(frozen=True)
class Pivots:
    """Up to ``MAX_PIVOTS`` sampled profiles, plus one per year. A pivot's array index is its cell ID."""

    years: np.ndarray
    symbols: np.ndarray
    units: np.ndarray

    @classmethod
    def sample(cls, profiles: DataFrame, sizing: PartitionSizing) -> "Pivots":
        sample_hash = xxhash64("yr", "symbol")
        yearly_pivot = min_by(struct("yr", "symbol", "unit"), sample_hash)
        years = (
            profiles.groupBy("yr")
            .agg(count("*").alias("n_profiles"), yearly_pivot.alias("pivot"))
            .collect()
        )
        n_samples = min(
            sum(year.n_profiles // sizing.cell_rows for year in years), MAX_PIVOTS
        )
        sampled = sample_by_lowest_hash(
            profiles.withColumn("lot", sample_hash),
            n_samples,
            sum(year.n_profiles for year in years),
        ).collect()
        distinct = {
            (row.yr, *row.unit): row
            for row in sorted([*sampled, *[year.pivot for year in years]])
        }.values()
        return cls(
            np.array([row.yr for row in distinct]),
            np.array([row.symbol for row in distinct], dtype=object),
            np.array([row.unit for row in distinct]).reshape(-1, N_MONTHS),
        )

    def nearest(
        self, years: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each profile's cell ID and its correlation with that cell's pivot."""
        cells = np.empty(len(years), dtype=np.int32)
        for year in np.unique(years):
            rows = np.flatnonzero(years == year)
            candidates = np.flatnonzero(self.years == year)
            for chunk in chunks(len(rows), len(candidates)):
                cells[rows[chunk]] = candidates[
                    (vectors[rows[chunk]] @ self.units[candidates].T).argmax(axis=1)
                ]
        return cells, (vectors * self.units[cells]).sum(axis=1)

    def within_reach(
        self,
        source_cell: int,
        vectors: np.ndarray,
        radius: np.ndarray,
        cells: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``cells`` that may have a match within ``radius`` of each profile in ``source_cell``."""
        pivot_distances = np.linalg.norm(
            self.units[cells] - self.units[source_cell], axis=1
        )
        margins = vectors @ (self.units[source_cell] - self.units[cells]).T
        return (
            margins
            <= np.reshape(radius, (-1, 1)) * pivot_distances + ROUNDING_TOLERANCE
        )


@dataclass(frozen=True)
class Blocks:
    """Block metadata as parallel arrays: block ID, cell ID, and whether the block is part of the cell's core."""

    numbers: np.ndarray
    cells: np.ndarray
    is_core: np.ndarray


@dataclass(frozen=True)
class CellIndex:
    """A search index that assigns ``cell``, ``is_core`` and ``block`` to each profile.

    A cell's core consists of the members whose correlation with its pivot is at least ``core_correlation``. Core
    members are stored in separate blocks. ``n_blocks`` holds the non-core and core block counts of each cell.
    """

    members: DataFrame
    pivots: Pivots
    n_blocks: np.ndarray
    sizing: PartitionSizing

    @classmethod
    def build(
        cls,
        profiles: DataFrame,
        sizing: PartitionSizing,
        core_correlation: float = math.inf,
    ) -> "CellIndex":
        profiles = checkpoint(profiles)
        pivots = Pivots.sample(profiles, sizing)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells, correlations = pivots.nearest(
                    batch["yr"].to_numpy(), to_unit_matrix(batch)
                )
                is_core = pa.array(correlations >= core_correlation)
                yield batch.append_column("cell", pa.array(cells)).append_column(
                    "is_core", is_core
                )

        schema = "yr int, symbol string, unit array<double>, cell int, is_core boolean"
        assigned = checkpoint(profiles.mapInArrow(assign_cells, schema))
        n_blocks = np.zeros((len(pivots.years), 2), dtype=int)
        first_block = 0
        block_ranges = []
        for cell, is_core, n_members in sorted(
            assigned.groupBy("cell", "is_core").count().collect()
        ):
            n_blocks[cell, int(is_core)] = block_count = math.ceil(
                n_members / sizing.block_rows
            )
            block_ranges.append((cell, is_core, first_block, block_count))
            first_block += block_count
        block_ranges = literal_table(
            profiles.sparkSession,
            block_ranges,
            "cell int, is_core boolean, first_block int, n_blocks int",
        )
        block_id = col("first_block") + pmod(F.hash("symbol"), "n_blocks")
        members = assigned.join(broadcast(block_ranges), ["cell", "is_core"]).select(
            *assigned.columns, block_id.alias("block")
        )
        return cls(members, pivots, n_blocks, sizing)

    def search(
        self,
        route: Callable[[pa.Table, Blocks], tuple[np.ndarray, np.ndarray]],
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Route each profile as a query to its candidate blocks and compare it with their members.

        ``route`` takes one block's members and all blocks of the same year. It returns each member's minimum
        correlation threshold (``floor``) and a mask of the blocks that each member probes. ``compare`` takes query
        profiles and one block's members, sorted by symbol, and returns rows matching ``schema``; ``yr`` is appended.
        """
        years, n_blocks = self.pivots.years, self.n_blocks
        max_blocks_per_year = max(
            (n_blocks[years == year].sum() for year in np.unique(years)), default=1
        )
        n_salts = math.ceil(max_blocks_per_year / self.sizing.lane_blocks)

        def route_queries(members: pa.Table) -> pa.Table:
            cells, is_core = np.divmod(
                np.repeat(np.arange(n_blocks.size), n_blocks.ravel()), 2
            )
            block_ids = np.flatnonzero(years[cells] == members["yr"][0].as_py()).astype(
                np.int32
            )
            thresholds, probe_mask = route(
                members, Blocks(block_ids, cells[block_ids], is_core[block_ids] == 1)
            )
            query_idx, block_idx = np.nonzero(probe_mask)
            salt = np.full(
                len(query_idx), members["block"][0].as_py() % n_salts, dtype=np.int32
            )
            query_columns = {
                name: members[name].take(query_idx) for name in ("symbol", "unit")
            }
            return pa.table(
                {
                    "block": block_ids[block_idx],
                    "lane": salt,
                    **query_columns,
                    "floor": thresholds[query_idx],
                }
            )

        def search_block(queries: pa.Table, members: pa.Table) -> pa.Table:
            members = members.sort_by("symbol")
            matches = pa.concat_tables(
                compare(queries[chunk], members)
                for chunk in chunks(len(queries), len(members))
            )
            return matches.append_column(
                "yr", pa.repeat(members["yr"][0], len(matches))
            )

        query_schema = (
            "block int, lane int, symbol string, unit array<double>, floor double"
        )
        queries = self.members.groupBy("block").applyInArrow(
            route_queries, query_schema
        )
        salts = explode(sequence(lit(0), lit(n_salts - 1)))
        replicated_members = self.members.select(
            "block", salts.alias("lane"), "yr", "symbol", "unit"
        )
        cogrouped = queries.groupBy("block", "lane").cogroup(
            replicated_members.groupBy("block", "lane")
        )
        return cogrouped.applyInArrow(search_block, f"{schema}, yr int")


def chunks(n_rows: int, n_columns: int) -> list[slice]:
    """Return one or more row slices, each limiting a matrix with ``n_columns`` columns to a few megabytes."""
    step = max(MATRIX_CELLS // max(n_columns, 1), 1)
    return [
        slice(start, min(start + step, n_rows))
        for start in range(0, max(n_rows, 1), step)
    ]
