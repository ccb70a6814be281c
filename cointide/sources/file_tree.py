"""List and read a directory tree of raw text files on the executors.

Spark's built-in readers are unsuitable here. They map CSV columns by position, but these files have mixed layouts and
preambles. They also hold the full listing on the driver, ignore names starting with ``_`` or ``.``, and fail on
misleading file extensions.

Instead, tasks list the directories and read only the first lines of each file. The header metadata is attached to the
file's input splits, so data is read once, large files are read in parallel, and no shuffle is needed to join lines to
their headers.
"""

import math
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, get, least, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cointide.functions.csv_text import split_non_empty_lines
from cointide.operators.joins import repartition_rows
from cointide.session import checkpoint
from cointide.sources.file_store import BLOCK_BYTES, FileStore
from cointide.sources.storage import HadoopPath

ENTRIES = "file_path string, is_folder boolean"
HEADS = (
    "file_path string, n_bytes bigint, first_line string, second_line string, "
    "body struct<starts: array<bigint>, stop: bigint, can_split: boolean>"
)
SPLIT_BYTES = 64 * 1024 * 1024
FOLDERS_TO_SHARE = 256
ROWS_PER_BATCH = 1000


class LoadedFiles(NamedTuple):
    """A loader's result: the loaded rows and the skipped files (``file_path``, ``reason``)."""

    rows: DataFrame
    skipped: DataFrame


class FileTree:
    """A file source that recursively finds files under ``root`` whose names match ``name_glob``.

    A missing root raises ``FileNotFoundError``, or is treated as empty if ``missing_ok`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name_glob: str = "*",
        missing_ok: bool = False,
        split_bytes: int = SPLIT_BYTES,
    ):
        root_path = HadoopPath(spark, str(root))
        if not missing_ok and not root_path.exists():
            raise FileNotFoundError(f"There is no folder {root}.")
        self.spark = spark
        self._uri = root_path.uri()
        self._name_glob = name_glob
        self._split_bytes = split_bytes

    def paths(self) -> DataFrame:
        """Return each file's ``file_path`` relative to the root."""
        return self._listed(self.spark.range(0, 1, 1, 1))

    def arriving_paths(self) -> DataFrame:
        """Stream new file paths. Every trigger lists the tree, and stateful deduplication emits each path once."""
        triggers = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return self._listed(triggers.select("value")).dropDuplicates(["file_path"])

    def heads(self, selected_paths: DataFrame | None = None) -> DataFrame:
        """Return each file's size, ``first_line``, ``second_line`` and ``body``.

        If given, ``selected_paths`` holds the distinct paths to read, and no other files are opened. Empty lines and a
        leading byte-order mark are skipped.
        """
        paths = (
            self.paths()
            if selected_paths is None
            else selected_paths.select("file_path")
        )
        read_heads = partial(
            _read_heads, self._uri, to_arrow_schema(StructType.fromDDL(HEADS))
        )
        return checkpoint(
            repartition_rows(paths, "file_path").mapInArrow(read_heads, HEADS)
        )

    def lines(self, heads: DataFrame, skip: int = 0) -> DataFrame:
        """Explode ``heads`` to one row per non-empty ``line`` after each file's first ``skip``, dropping ``body``."""
        data_start = get("body.starts", skip)
        data_end = col("body.stop")
        split_size = when(col("body.can_split"), lit(self._split_bytes)).otherwise(
            data_end
        )
        split_starts = heads.where(data_start < data_end).withColumn(
            "start", explode(sequence(data_start, data_end - 1, split_size))
        )
        bounds = {
            "stop": least(col("start") + split_size, data_end),
            "starts_line": col("start") == data_start,
        }
        splits = split_starts.withColumns(bounds).drop("body")
        files = heads.drop("body")
        read_blocks = partial(_read_blocks, self._uri, files.columns)
        blocks = repartition_rows(splits, "file_path", "start").mapInArrow(
            read_blocks, f"{files.schema.toDDL()}, block binary"
        )
        return blocks.select(
            *files.columns,
            explode(split_non_empty_lines(col("block").cast("string"))).alias("line"),
        )

    def outlines(self) -> DataFrame:
        """Return each file's size, first two lines and non-empty line count (``n_lines``)."""
        heads = self.heads()
        counts = (
            self.lines(heads.select("file_path", "body"))
            .groupBy("file_path")
            .agg(count("*").alias("n_lines"))
        )
        return heads.drop("body").join(counts, "file_path", "left").fillna(0)

    def _listed(self, triggers: DataFrame) -> DataFrame:
        """List files in two stages: one task finds enough folders to distribute, then tasks list them in parallel."""
        roots = triggers.select(
            lit("").alias("file_path"), lit(True).alias("is_folder")
        )
        list_folders = partial(_list_folders, self._uri, self._name_glob)
        initial_entries = roots.mapInArrow(
            partial(list_folders, FOLDERS_TO_SHARE), ENTRIES
        )
        return (
            repartition_rows(initial_entries, "file_path")
            .mapInArrow(partial(list_folders, math.inf), ENTRIES)
            .select("file_path")
        )


def find_skipped_files(
    heads: DataFrame, loaded_files: DataFrame, default_reason: str
) -> DataFrame:
    """Return the files not in ``loaded_files``, with a reason of ``unreadable``, ``empty`` or ``default_reason``."""
    skip_reason = (
        when(col("body").isNull(), "unreadable")
        .when(col("first_line").isNull(), "empty")
        .otherwise(default_reason)
    )
    return heads.select("file_path", skip_reason.alias("reason")).join(
        loaded_files.select("file_path"), "file_path", "anti"
    )


def _list_folders(
    uri: str, name_glob: str, max_waiting: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = FileStore(uri)
    input_entries = (
        entry for batch in batches for entry in zip(*batch.to_pydict().values())
    )
    listings = (
        store.walk(path, max_waiting) if is_folder else [(path, False)]
        for path, is_folder in input_entries
    )
    listed_entries = chain.from_iterable(listings)
    matching = (
        entry
        for entry in listed_entries
        if entry[1] or fnmatchcase(entry[0].rpartition("/")[2], name_glob)
    )
    for entries in batched(matching, ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*entries)), ["file_path", "is_folder"])


def _read_heads(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = FileStore(uri)
    for batch in batches:
        for paths in batched(batch["file_path"].to_pylist(), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(map(store.head, paths)), schema)


def _read_blocks(
    uri: str, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = FileStore(uri)
    for batch in batches:
        splits = zip(
            *batch.select(["file_path", "start", "stop", "starts_line"])
            .to_pydict()
            .values()
        )
        indexed_blocks = (
            (row_idx, block)
            for row_idx, split in enumerate(splits)
            for block in store.blocks(*split)
        )
        for row_indices, blocks in _batch_blocks(indexed_blocks):
            yield batch.select(columns).take(row_indices).append_column(
                "block", pa.array(blocks, pa.binary())
            )


def _batch_blocks(
    indexed_blocks: Iterator[tuple[int, bytes]],
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Buffer blocks until they reach ``BLOCK_BYTES`` to avoid emitting one batch per small file."""
    row_indices, blocks, n_bytes = [], [], 0
    for row_idx, block in indexed_blocks:
        row_indices.append(row_idx)
        blocks.append(block)
        if (n_bytes := n_bytes + len(block)) >= BLOCK_BYTES:
            yield row_indices, blocks
            row_indices, blocks, n_bytes = [], [], 0
    if row_indices:
        yield row_indices, blocks
