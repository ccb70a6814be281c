"""Helpers for processing text with NumPy inside Spark tasks, with bounded memory."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
MEMO_ENTRIES = 400_000
MEMO_KEY_LENGTH = 48
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Built = TypeVar("Built")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (start row index, UTF-8 texts) in chunks of about 1 MB. Nulls become empty byte strings."""
    texts = texts.cast(pa.large_binary())
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield start, [text or b"" for text in texts[start:stop].to_pylist()]


def make_text_udf(
    compute: Callable[[list[bytes]], Sequence], fields: str
) -> Callable[[Column | str], Column]:
    """Create a text-to-struct Arrow UDF. ``compute`` takes a chunk of texts and returns one sequence per field."""
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield results per chunk, so a worker never buffers the output of a whole batch."""
        for texts in batches:
            for _, chunk in iter_text_chunks(texts):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(chunk), arrow_type, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(arrow_type))
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    return arrow_udf(process_batches, schema).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, source: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that lazily computes ``build(source)`` and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


class BoundedCache(dict):
    """Size-limited cache that memoizes ``compute`` for short keys. Misses affect performance but never results."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self.compute(key)
        if len(key) <= MEMO_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                # Frequent keys tend to appear early, so evict the newer half.
                for _ in range(len(self) // 2):
                    self.popitem()
            self[key] = value
        return value


class WordHashes:
    """Flattened 64-bit word ``hashes`` for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: list[bytes]):
        self.lists = [text.split() for text in texts]
        self.counts = np.array([len(words) for words in self.lists], np.int64)
        self.bounds = offsets(self.counts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        hashes_per_text = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            for words in self.lists
        ]
        self.hashes = np.concatenate(hashes_per_text)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-gram starting at each word, and a mask of those that fit in their text."""
        n = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        in_bounds = np.arange(n) + width <= self.bounds[1:][self.owners]
        return (
            combine_hashes([padded[shift : shift + n] for shift in range(width)]),
            in_bounds,
        )


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine unsigned columns into one well-mixed 64-bit hash per row, sensitive to column order and count."""
    hashes = np.full(len(columns[0]), len(columns) << 40, np.uint64)
    for column in columns:
        hashes += column
        hashes *= ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: Sequence[int]) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)
