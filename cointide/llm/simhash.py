"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016)."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    struct,
    xxhash64,
)

from cointide.llm.batches import offsets, make_text_udf
from cointide.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
)
from cointide.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    salted_join_by_counts,
    with_group_aggregates,
    pack_rows,
    store,
    unpack_rows,
)
from cointide.operators.joins import broadcast_if_small
from cointide.sources.tables import literal_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_BUCKET_ROWS = 512
SHINGLE_BATCH_SIZE = 65_535


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. ``component_id`` is
    the smallest ``doc_id`` in the component, and is null only if all its ids are null. Text that is null or has no
    words gets fingerprint zero and is matched like any other. Every shingle counts regardless of text length, and tied
    bits are 0. Duplicate rows each count towards the size. Other columns are ignored; empty input gives empty output.
    """
    with_roots = _with_component_roots(docs, shingle_words, max_distance)
    grouped = with_group_aggregates(with_roots, ["root"], component_id=F.min("doc_id"))
    return grouped.select(
        "doc_id", "fingerprint", "component_id", col("n_rows").alias("component_size")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``group_by_simhash`` component, preserving all columns.

    Only keys of documents that are dropped, or that are kept but occur more than once, are joined back to the texts.
    """
    key = struct(*DOCUMENT_KEY)
    grouped = with_group_aggregates(
        _with_component_roots(docs, shingle_words, max_distance),
        ["root"],
        min_rows=2,
        first=F.min(key),
    )
    key_counts = grouped.groupBy(
        *DOCUMENT_KEY, (key == col("first")).alias("stays")
    ).count()
    duplicate_keys = store(key_counts.filter(~col("stays") | (col("count") > 1)))
    rows = pack_rows(docs, *document_key())
    deduplicated = rows.join(broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "anti")
    if not duplicate_keys.filter("stays").isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(duplicate_keys.filter("stays")), DOCUMENT_KEY, "semi"
        )
        canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy(*DOCUMENT_KEY).agg(canonical_row)
        )
    return unpack_rows(deduplicated)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    return make_text_udf(
        lambda texts: [[_fingerprint(t, shingle_words) for t in texts]], "bits long"
    )(text)["bits"]


def build_covering_masks(fixed_mask: int, max_distance: int) -> list[int]:
    """Build masks extending ``fixed_mask`` such that any ``max_distance`` free bits are all unset in at least one.

    Each free bit is labelled with a non-zero vector of ``max_distance + 1`` bits, and mask ``v`` includes the bits
    whose label has an odd dot product with ``v``. No ``max_distance`` labels can span the vector space, so some ``v``
    is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    extensions = [
        sum(1 << bit for bit in free_bits if (labels[bit] & v).bit_count() % 2)
        for v in vectors
    ]
    return [fixed_mask | (bits + 2**63) % 2**64 - 2**63 for bits in extensions]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges that put every pair of fingerprints within ``max_distance`` bits in the same component.

    The input must be materialised, with distinct ``fingerprint`` values. Buckets larger than ``bucket_rows`` are split
    recursively on the bits their mask left free. This introduces no false negatives, and terminates because each level
    fixes about half of the remaining bits.
    """
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            f"max_distance must be from 0 to {bucket_rows.bit_length() - 1}, not {max_distance}."
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _link_bucket_members(batch["members"], max_distance) for batch in batches
        )

    spark = fingerprints.sparkSession
    bucket_key = ["mask", "masked"]
    edge_dfs = []
    pending, fixed_masks = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("fixed")
    ), [0]
    while fixed_masks:
        masks = [
            (fixed, mask)
            for fixed in fixed_masks
            for mask in build_covering_masks(fixed, max_distance)
        ]
        with_masks = pending.join(
            broadcast(literal_table(spark, masks, "fixed long, mask long")), "fixed"
        )
        entries = with_masks.select(
            "fingerprint",
            "mask",
            col("fingerprint").bitwiseAND(col("mask")).alias("masked"),
        )
        collisions = store(
            with_group_aggregates(
                entries.distinct() if edge_dfs else entries, bucket_key, min_rows=2
            )
        )
        within_limit = col("n_rows") <= bucket_rows
        buckets = (
            collisions.filter(within_limit)
            .groupBy(*bucket_key)
            .agg(collect_list("fingerprint").alias("members"))
        )
        edge_dfs.append(
            buckets.select("members").mapInArrow(verify_candidates, EDGE_SCHEMA)
        )
        pending = collisions.filter(~within_limit).select(
            "fingerprint", col("mask").alias("fixed")
        )
        fixed_masks = [
            row.fixed for row in pending.select("fixed").distinct().collect()
        ]
    return reduce(DataFrame.unionByName, edge_dfs)


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's keys and fingerprint, with the smallest fingerprint in its component as ``root``."""
    rows = store(
        docs.select(
            "doc_id",
            *document_key(),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    fingerprint_counts = store(
        rows.groupBy("fingerprint").agg(count("*").alias("n_rows"))
    )
    roots = find_connected_components(
        find_hamming_edges(fingerprint_counts, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = salted_join_by_counts(
        rows,
        store(fingerprint_counts.join(roots, "fingerprint")),
        ["fingerprint"],
        "left",
    )
    return store(
        with_roots.select(*rows.columns, coalesce("root", "fingerprint").alias("root"))
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _link_bucket_members(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each bucket and return a minimal edge set connecting those within ``max_distance``."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(offsets(sizes)[1:], sizes)
    indices = np.arange(len(members))
    sources = [members[:0]]
    targets = [members[:0]]
    for shift in range(1, sizes.max(initial=0)):
        indices = indices[indices + shift < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(
                (members[indices] ^ members[indices + shift]).view(np.uint64)
            )
            <= max_distance
        ]
        sources.append(members[matches])
        targets.append(members[matches + shift])
        if sum(map(len, sources)) > 2 * len(members):
            star_edges = build_star_edges(
                np.concatenate(sources), np.concatenate(targets)
            )
            sources = [star_edges["node"].to_numpy()]
            targets = [star_edges["root"].to_numpy()]
    return build_star_edges(np.concatenate(sources), np.concatenate(targets))
