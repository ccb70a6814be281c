"""Approximate nearest neighbour search with a permutation index (Chavez et al., 2008; Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots similarly by distance. Each vector is added to the posting lists of its
nearest pivots, along with each pivot's rank. A search reads the posting lists of the query's nearest pivots, orders
candidates by Spearman's footrule, and reranks them by exact distance.

The index is partitioned into bounded-size shards by row hash rather than by pivot, so a hot pivot or a large group of
identical vectors does not cause skew.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from cointide.llm.batches import to_list_array
from cointide.llm.corpus import store
from cointide.operators.joins import repartition_rows
from cointide.settings import SEED

N_PIVOTS = 512
PREFIX_LENGTH = 96
SHARD_ROWS = 4096
BLOCK_VALUES = 1 << 22
SHARDS_PER_GROUP = 16
QUERY_BATCH_SIZE = 128
RERANK_BATCH_PER_NEIGHBOUR = 20

SHARD_SCHEMA = "shard long, vec_ids array<long>, vectors binary, slots array<array<short>>, positions array<array<short>>"
MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded inverted index over pivot permutations.

    ``shards`` has one row per shard, holding its vectors and a posting list (``slots``, ``positions``) per pivot.
    """

    pivots: np.ndarray
    prefix_length: int
    shards: DataFrame
    n_shards: int

    def search(
        self, queries: DataFrame, k: int = 10, wave: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score``.

        Each shard is reranked in footrule order, in batches of ``wave`` ranks, until a batch fails to improve its top
        ``k``. Equal footrule distances share a rank, so duplicates cannot fill a batch and stop the search early. The
        search is exact if ``wave`` covers a whole shard. Rows with the query's id are excluded, ties are broken by the
        smaller id, and queries with the same id share one result list. Invalid queries return no rows.
        """
        pivots, prefix_length, wave = (
            self.pivots,
            self.prefix_length,
            wave or RERANK_BATCH_PER_NEIGHBOUR * k,
        )
        queries = (
            _filter_valid_vectors(queries)
            .filter(size("embedding") == pivots.shape[1])
            .distinct()
        )
        n_blocks = max(math.ceil(queries.count() * pivots.shape[1] / BLOCK_VALUES), 1)
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_groups = max(
            math.ceil(self.n_shards / SHARDS_PER_GROUP), min(self.n_shards, n_cores)
        )
        query_blocks = queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
            "lane", _explode_range(n_groups)
        )
        shard_groups = self.shards.withColumn(
            "lane", col("shard") % n_groups
        ).withColumn("block", _explode_range(n_blocks))

        def search_group(query_block: pa.Table, shard_group: pa.Table) -> pa.Table:
            return _search_shard_group(
                query_block, shard_group, pivots, prefix_length, k, wave
            )

        # Each task holds one query block and one shard group, both of bounded size.
        grouped_queries, grouped_shards = (
            repartition_rows(df, "block", "lane").groupBy("block", "lane")
            for df in (query_blocks, shard_groups)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        matches = grouped_queries.cogroup(grouped_shards).applyInArrow(
            search_group, MATCH_SCHEMA
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )

    def recall(
        self, queries: DataFrame, k: int = 10, wave: int | None = None
    ) -> float | None:
        """Return the recall@k of ``search``, or None if there are no true neighbours.

        The ground truth is computed by brute force, so use a small query set.
        """
        join_keys = ["query_id", "vec_id"]
        approximate = (
            self.search(queries, k, wave)
            .select(*join_keys, lit(True).alias("found"))
            .distinct()
        )
        exact = self.search(queries, k, sys.maxsize).join(
            approximate, join_keys, "left"
        )
        return exact.agg(try_divide(count("found"), count("*"))).first()[0]


def build_index(
    vectors: DataFrame,
    n_pivots: int = N_PIVOTS,
    prefix_length: int = PREFIX_LENGTH,
    shard_rows: int = SHARD_ROWS,
    seed: int = SEED,
) -> PermutationIndex:
    """Index valid (``vec_id``, ``embedding``) rows, using a seeded sample of ``n_pivots`` distinct vectors as pivots.

    A row is invalid if its id or vector is null, or if the vector is all zeros, has a null or non-finite component, or
    does not have the most common dimension. Duplicate rows are indexed once and other columns are ignored. Searching
    an empty index returns no rows.
    """
    if not 0 < shard_rows <= 16_384:
        raise ValueError(
            f"Slots are 16-bit numbers, so a shard has 1 to 16384 rows, not {shard_rows}."
        )
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    n_dims, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_vectors = valid_vectors.filter(size("embedding") == n_dims)

    pivot_candidates = valid_vectors.filter(
        pmod(xxhash64(lit(seed), "vec_id", "embedding"), lit(max(n_rows, 1)))
        < 8 * n_pivots
    )
    sample = (
        pivot_candidates.select("embedding")
        .distinct()
        .orderBy(xxhash64(lit(seed), "embedding"))
        .limit(n_pivots)
    )
    pivots = np.array([row.embedding for row in sample.collect()] or [[0.0] * n_dims])
    prefix_length = min(prefix_length, len(pivots))

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id").combine_chunks()
        points = rows["embedding"].chunk(0).flatten().to_numpy().reshape(-1, n_dims)
        prefixes = _nearest_pivots(points, pivots, prefix_length).ravel()
        slots, positions = np.divmod(np.argsort(prefixes, kind="stable"), prefix_length)
        posting_counts = np.bincount(prefixes, minlength=len(pivots))
        postings = [
            to_list_array(
                to_list_array(values.astype(np.int16), posting_counts), [len(pivots)]
            )
            for values in (slots, positions)
        ]
        columns = [
            [key[0].as_py()],
            to_list_array(rows["vec_id"].chunk(0), [len(rows)]),
            [points.tobytes()],
            *postings,
        ]
        return pa.table(columns, ["shard", "vec_ids", "vectors", "slots", "positions"])

    n_shards = max(math.ceil(n_rows / shard_rows), 1)
    sharded = valid_vectors.distinct().withColumn("shard", _hash_bucket(n_shards))
    return PermutationIndex(
        pivots,
        prefix_length,
        store(sharded.groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA)),
        n_shards,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(n_buckets))


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n - 1).cast("long")))


def _nearest_pivots(
    points: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each point's nearest pivots, sorted by ascending distance."""
    centroid = pivots.mean(axis=0)
    distances = (
        np.square(pivots - centroid).sum(axis=1)
        - 2 * (points - centroid) @ (pivots - centroid).T
    )
    return np.argsort(distances, axis=1)[:, :prefix_length]


def _search_shard_group(
    query_block: pa.Table,
    shard_group: pa.Table,
    pivots: np.ndarray,
    prefix_length: int,
    k: int,
    wave: int,
) -> pa.Table:
    shards = [_Shard.of(row) for row in shard_group.to_struct_array()]
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for batch in query_block.to_batches(QUERY_BATCH_SIZE) if shards else []:
        queries = batch["embedding"].flatten().to_numpy().reshape(-1, pivots.shape[1])
        prefixes = _nearest_pivots(queries, pivots, prefix_length)
        for query_id, query, prefix in zip(
            batch["vec_id"].to_numpy(), queries, prefixes
        ):
            shard_matches = [
                shard.nearest(query_id, query, prefix, k, wave) for shard in shards
            ]
            vec_ids, scores = map(np.concatenate, zip(*shard_matches))
            top_k = np.lexsort((vec_ids, scores))[:k]
            matches.append(
                (np.full(len(top_k), query_id), vec_ids[top_k], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )


@dataclass(frozen=True)
class _Shard:
    """NumPy representation of one ``PermutationIndex.shards`` row. Slots are vector indices, ordered by id."""

    vec_ids: np.ndarray
    points: np.ndarray
    slots: list[np.ndarray]
    positions: list[np.ndarray]

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        vec_ids = row["vec_ids"].values.to_numpy()
        posting_ends = row["slots"].values.value_lengths().to_numpy().cumsum()
        postings = [
            np.split(row[name].values.flatten().to_numpy(), posting_ends[:-1])
            for name in ("slots", "positions")
        ]
        return cls(
            vec_ids,
            np.frombuffer(row["vectors"].as_py()).reshape(len(vec_ids), -1),
            *postings,
        )

    def nearest(
        self, query_id: int, query: np.ndarray, prefix: np.ndarray, k: int, wave: int
    ) -> tuple:
        footrules = footrule_distances(
            prefix, self.slots, self.positions, len(self.vec_ids)
        )
        order = np.argsort(footrules, kind="stable")
        order = order[self.vec_ids[order] != query_id]
        rank_boundaries = np.flatnonzero(np.diff(footrules[order])) + 1
        slots, scores = _rerank(
            query, self.points, np.split(order, rank_boundaries[wave - 1 :: wave]), k
        )
        return self.vec_ids[slots], scores


def footrule_distances(
    prefix: np.ndarray,
    slots: list[np.ndarray],
    positions: list[np.ndarray],
    n_slots: int,
) -> np.ndarray:
    """Compute Spearman's footrule distance from a query to each slot, reading only its pivots' posting lists.

    A pivot missing from a prefix of length ``n`` is assigned position ``n``. Disjoint prefixes then have distance
    ``n * (n + 1)``, and each shared pivot subtracts ``2 * (n - p)``, where ``p`` is the larger of its two positions.
    """
    n = len(prefix)
    query_positions = np.repeat(
        np.arange(n, dtype=np.int16), [len(slots[pivot]) for pivot in prefix]
    )
    max_positions = np.maximum(
        query_positions, np.concatenate([positions[pivot] for pivot in prefix])
    )
    overlap = np.bincount(
        np.concatenate([slots[pivot] for pivot in prefix]), n - max_positions, n_slots
    )
    return (n * (n + 1) - 2 * overlap).astype(np.min_scalar_type(n * (n + 1)))


def _rerank(
    query: np.ndarray, points: np.ndarray, candidate_batches: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` slots and their exact distances, stopping at the first batch with no improvement."""
    nearest = np.empty(0, np.intp)
    scores = np.empty(0)
    for candidates in candidate_batches:
        slots = np.concatenate([nearest, candidates])
        distances = np.concatenate(
            [scores, np.sqrt(np.square(points[candidates] - query).sum(axis=1))]
        )
        top_k = np.lexsort((slots, distances))[:k]
        if (top_k < len(nearest)).all():
            break
        nearest, scores = slots[top_k], distances[top_k]
    return nearest, scores
