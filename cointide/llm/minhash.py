"""MinHash LSH banding (Broder, 1997) with exact verification of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from cointide.llm.batches import (
    WordHashes,
    combine_hashes,
    to_list_array,
    make_text_udf,
)
from cointide.llm.components import EDGE_SCHEMA, build_star_edges
from cointide.llm.corpus import with_group_aggregates, store
from cointide.settings import SEED

TILE_WORDS = 250_000
TILE_TEXTS = 500
SHINGLES_AT_ONCE = 2048


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold shares a bucket with probability at least ``recall``, which rises with similarity.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    max_hashes: int = 32
    seed: int = SEED

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the band count and rows per band, maximising rows within ``max_hashes`` to reduce false positives."""
        for n_rows in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // n_rows + 1):
                if 1 - (1 - self.threshold**n_rows) ** n_bands >= self.recall:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}."
        )

    def buckets(
        self, words: WordHashes, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return one bucket per band for each word range. Ranges must be ascending, disjoint and at least a shingle long."""
        n_bands, n_rows = self.banding()
        hash_params = np.random.default_rng(self.seed % 2**64).integers(
            0, 2**64, (n_bands, n_rows, 2), np.uint64
        )
        shingles = np.append(words.windows(self.shingle_words)[0], np.uint64(0))
        bounds = np.column_stack([starts, stops - self.shingle_words + 1]).ravel()
        signatures = [
            [
                np.minimum.reduceat((shingles ^ b) * (a | 1), bounds)[::2]
                for a, b in band
            ]
            for band in hash_params
        ]
        return np.column_stack([combine_hashes(band) for band in signatures]).view(
            np.int64
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.split()
        return set(zip(*(words[offset:] for offset in range(self.shingle_words))))

    def are_similar(self, text: bytes, other: bytes) -> bool:
        shingles = self.shingles(text)
        other_shingles = self.shingles(other)
        n_shared = len(shingles & other_shingles)
        return (
            n_shared / (len(shingles) + len(other_shingles) - n_shared)
            >= self.threshold
        )

    def similar_pairs(self, texts: list[bytes]) -> np.ndarray:
        """Return the index pairs of similar texts, using exact intersections over shingles found in two or more texts."""
        if len(texts) == 2:
            return np.array([[0, 1]])[: int(self.are_similar(*texts))]
        shingle_ids = {}
        shingle_sets = list(map(self.shingles, texts))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        columns = np.array(
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingles in shingle_sets
                for shingle in shingles
            ]
        )
        is_shared = np.bincount(columns) > 1
        rows = np.repeat(np.arange(len(texts)), sizes)[is_shared[columns]]
        blocks, columns = np.divmod(
            (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]], SHINGLES_AT_ONCE
        )
        n_shared = np.zeros((len(texts), len(texts)))
        for block in range(math.ceil(is_shared.sum() / SHINGLES_AT_ONCE)):
            incidence = np.zeros(
                (len(texts), min(is_shared.sum(), SHINGLES_AT_ONCE)), np.float32
            )
            incidence[rows[blocks == block], columns[blocks == block]] = 1
            n_shared += incidence @ incidence.T
        return np.argwhere(
            np.triu(n_shared / (sizes[:, None] + sizes - n_shared) >= self.threshold, 1)
        )


def tile_load(n_words: Column) -> Column:
    """Return a text's cost against the ``TILE_WORDS`` capacity of a tile, the largest block compared at once."""
    return greatest(n_words, lit(TILE_WORDS // TILE_TEXTS))


def find_verified_edges(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges that connect all similar texts sharing a bucket, with at most one edge per tile member.

    ``members`` must be materialised and contain ``bucket``, ``bucket_load``, and each distinct text's ``node``,
    ``text``, ``load`` and ``n_copies``. A bucket larger than a tile mostly holds variants of one text. In these buckets,
    members with too many unique shingles to match any other are pruned, and the rest are compared with the leader, the
    most duplicated text. Matches are connected to the leader. Only unmatched members still need comparing with every
    other member, which is done tile by tile across as many tasks as needed.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, texts = batch["members"].flatten().flatten()
            nodes = nodes.to_numpy()
            texts = texts.cast(pa.large_binary())
            bounds = batch["members"].offsets.to_numpy()
            edges = [np.empty((0, 2), np.int64)]
            for start, stop in zip(bounds - bounds[0], bounds[1:] - bounds[0]):
                pairs = nodes[
                    start + minhash.similar_pairs(texts[start:stop].to_pylist())
                ]
                edges.append(
                    pairs
                    if len(pairs) < stop - start
                    else np.column_stack(build_star_edges(*pairs.T).columns)
                )
            yield build_star_edges(*np.concatenate(edges).T)

    def find_tile_edges(df: DataFrame, *tile_keys: str | Column) -> DataFrame:
        tiles = df.groupBy(*tile_keys).agg(
            collect_list(struct("node", "text")).alias("members")
        )
        return tiles.select("members").mapInArrow(verify_tiles, EDGE_SCHEMA)

    fits_in_tile = col("bucket_load") <= TILE_WORDS
    edges = find_tile_edges(members.filter(fits_in_tile), "bucket")
    if members.filter(~fits_in_tile).isEmpty():
        return edges
    oversized = store(_compare_with_leader(members.filter(~fits_in_tile), minhash))
    endpoints = [
        greatest("node", "leader").alias("node"),
        least("node", "leader").alias("root"),
    ]
    leader_edges = oversized.filter(
        col("matches") & (col("node") != col("leader"))
    ).select(*endpoints)
    tile_pair = [least("tile", "other_tile"), greatest("tile", "other_tile")]

    def compact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
            for batch in batches
        )

    return edges.union(leader_edges.mapInArrow(compact_edges, EDGE_SCHEMA)).union(
        find_tile_edges(_meetings(oversized), "bucket", *tile_pair)
    )


def _count_unique_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Count each text's unique shingles (``n_own``) and total shingles (``n_shingles``).

    A shingle is unique if no other member has it, and texts with none are omitted. Shingles are only aggregated, never
    used as a join key, so one that appears in every text costs just one row per task.
    """

    def hash_shingles(texts: list[bytes]) -> list:
        words = WordHashes(texts)
        hashes = words.windows(shingle_words)[0].view(np.int64)
        hash_sets = [
            np.unique(hashes[start : stop - shingle_words + 1])
            for start, stop in pairwise(words.bounds)
        ]
        return [to_list_array(np.concatenate(hash_sets), list(map(len, hash_sets)))]

    shingles = make_text_udf(hash_shingles, "shingles array<long>")("text")[
        "shingles"
    ].alias("shingles")
    shingle_sets = members.select("node", "text").distinct().select("node", shingles)
    exploded = shingle_sets.select(
        "node",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    node_aggs = [F.min(name).alias(name) for name in ("node", "n_shingles")]
    unique_shingles = (
        exploded.groupBy("shingle")
        .agg(count("*").alias("n_holders"), *node_aggs)
        .filter(col("n_holders") == 1)
    )
    return unique_shingles.groupBy("node", "n_shingles").agg(count("*").alias("n_own"))


def _compare_with_leader(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Prune members that cannot match within their bucket, and flag whether each remaining one ``matches`` its ``leader``.

    A text's unique shingles add to the union of any pair but never to the intersection, giving an upper bound on its
    Jaccard similarity. The leader is the most duplicated text. Ties go to the text with the fewest unique shingles, as
    it is the most representative of the bucket.
    """

    @arrow_udf("boolean")
    def is_similar(texts: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), others.cast(pa.large_binary()))
        return pa.array(
            [minhash.are_similar(text.as_py(), other.as_py()) for text, other in pairs],
            pa.bool_(),
        )

    with_counts = members.join(
        store(_count_unique_shingles(members, minhash.shingle_words)), "node", "left"
    ).fillna({"n_own": 0})
    n_unique = col("n_own")
    n_shingles = col("n_shingles")
    leader = F.max(struct("n_copies", (-n_unique).alias("plainness"), "node", "text"))
    max_jaccard = (n_shingles - n_unique) / (n_shingles + col("fewest_own"))
    candidates = with_group_aggregates(
        with_counts, ["bucket"], best=leader, fewest_own=F.min(n_unique)
    )
    candidates = candidates.filter((n_unique == 0) | (max_jaccard >= minhash.threshold))
    match_cols = [
        col("best.node").alias("leader"),
        is_similar("text", "best.text").alias("matches"),
    ]
    return candidates.select("bucket", "node", "text", "load", *match_cols)


def _meetings(crowded: DataFrame) -> DataFrame:
    """Assign each member a ``tile`` and emit one row per ``other_tile`` it must be compared with.

    Tiles of members that match their leader are numbered last.
    """

    def count_tiles(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, least("load", lit(TILE_WORDS))).otherwise(0))
            / TILE_WORDS
        )

    matches = col("matches")
    n_unmatched_tiles = col("n_open")
    with_counts = with_group_aggregates(
        crowded,
        ["bucket"],
        n_open=count_tiles(~matches),
        n_settled=count_tiles(matches),
    ).filter(n_unmatched_tiles > 0)
    tile = when(matches, n_unmatched_tiles + pmod("node", "n_settled")).otherwise(
        pmod("node", n_unmatched_tiles)
    )
    n_tiles_to_compare = when(matches, n_unmatched_tiles).otherwise(
        n_unmatched_tiles + col("n_settled")
    )
    other_tiles = explode(sequence(lit(0).cast("long"), n_tiles_to_compare - 1))
    return with_counts.select(
        "bucket", "node", "text", tile.alias("tile"), other_tiles.alias("other_tile")
    )
