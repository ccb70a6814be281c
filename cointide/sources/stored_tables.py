"""Partitioned Parquet tables, updated incrementally by a single writer.

A batch only appends files, so its cost is proportional to the batch size. Its rows carry an increasing ``append_no``
and become visible once a marker file commits that number. Writes are idempotent, so after a failure the caller simply
retries the uncommitted batch.

Partitions with many appends are compacted periodically. Overwriting a partition is not atomic, so its new contents
are first written to ``_staged`` and marked as pending. Pending partitions are read from the staging directory until
the next write completes the overwrite.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from cointide.operators.columns import keep_max_per_key
from cointide.sources.storage import HadoopPath
from cointide.sources.tables import empty_table

MAX_BROADCAST_HASHES = 2_000_000
COMPACT_EVERY = 32
MIN_APPENDS_TO_COMPACT = 8
CONFIRMED_SUFFIX = "-confirmed"


@dataclass(frozen=True)
class Partitioning:
    """A derived integer partition column. It must have low cardinality, such as calendar periods or hash buckets."""

    name: str
    value: Column

    @classmethod
    def by_month(cls, date_col: str) -> "Partitioning":
        return cls("part_month", year(date_col) * 100 + month(date_col))

    @classmethod
    def by_year(cls, date_col: str) -> "Partitioning":
        return cls("part_year", year(date_col))

    @classmethod
    def by_hash(cls, key: str, n_buckets: int = 16) -> "Partitioning":
        return cls("part_bucket", pmod(F.hash(key), n_buckets))

    def row_counts(self, df: DataFrame) -> dict[int, int]:
        """Return the row count for each partition value in ``df``."""
        return dict(df.groupBy(self.value).count().collect())


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` that is unique on ``keys``. The key columns must also determine each row's partition."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partitioning: Partitioning
    compact_every: int = field(default=COMPACT_EVERY, kw_only=True)

    def read(
        self, partitions: Iterable[int] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to ``partitions`` and semi-joined to ``among`` on a subset of the keys."""
        df = self._scan(partitions)
        filtered_df = df if among is None else df.join(among, among.columns, "semi")
        return self._current(filtered_df).select(*df.columns).drop("append_no")

    def compact(self, min_appends: int = 1) -> None:
        """Compact partitions with at least ``min_appends`` appends since their last compaction.

        A compacted partition holds only current rows in a few files, so any Parquet reader can use it directly.
        """
        self._publish_pending()
        by_partition = self._files(self._stored_partitions()).groupBy(
            self.partitioning.name
        )
        append_counts = by_partition.agg(count_distinct("write_no"))
        if to_compact := [
            partition
            for partition, n_appends in append_counts.collect()
            if n_appends >= min_appends
        ]:
            self._current(self._scan(to_compact)).write.parquet(
                self._staged, mode="overwrite"
            )
            self._pending_marker.touch()
            self._publish_pending()

    def _current(self, df: DataFrame) -> DataFrame:
        """Resolve the appended rows to the current table state."""
        return df

    def _append(self, df: DataFrame) -> None:
        """Append ``df`` atomically. Append numbers are never reused, even after a failed append."""
        self._publish_pending()
        append_no = max(self._appends(), default=0) + 1
        marker = HadoopPath(self.spark, f"{self.path}/_appends/{append_no}")
        marker.touch()
        self._write(
            df.withColumn("append_no", lit(append_no).cast("bigint")), append_no
        )
        marker.rename(f"{append_no}{CONFIRMED_SUFFIX}")
        if append_no % self.compact_every == 0:
            self.compact(min(MIN_APPENDS_TO_COMPACT, self.compact_every))

    def _appends(self) -> dict[int, bool]:
        """Map each allocated append number to whether it was committed."""
        names = HadoopPath(self.spark, f"{self.path}/_appends").entries()
        return {
            int(name.removesuffix(CONFIRMED_SUFFIX)): name.endswith(CONFIRMED_SUFFIX)
            for name in names
        }

    def _stored_partitions(self) -> set[int]:
        prefix = f"{self.partitioning.name}="
        names = HadoopPath(self.spark, self.path).entries()
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def _scan(self, partitions: Iterable[int] | None) -> DataFrame:
        """Read all committed rows in the given partitions, including ``append_no``."""
        requested = None if partitions is None else list(partitions)
        stored = self._stored_partitions()
        staged = None
        if self._pending_marker.exists():
            staged = self._read_staged()
            stored -= self.partitioning.row_counts(staged).keys()
        uncommitted = [
            append_no
            for append_no, is_committed in self._appends().items()
            if not is_committed
        ]
        df = self._files(
            stored if requested is None else stored.intersection(requested)
        )
        df = df.filter(~col("append_no").isin(uncommitted)).drop(
            "write_no", self.partitioning.name
        )
        if staged is None:
            return df
        return df.unionByName(
            staged
            if requested is None
            else staged.filter(self.partitioning.value.isin(requested))
        )

    def _files(self, partitions: Iterable[int]) -> DataFrame:
        schema = StructType.fromDDL(
            f"{self.schema}, append_no bigint, write_no bigint, {self.partitioning.name} int"
        )
        partition_dirs = [
            f"{self.path}/{self.partitioning.name}={value}"
            for value in sorted(partitions)
        ]
        if not partition_dirs:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )

    def _write(self, df: DataFrame, write_no: int | None) -> None:
        """Append files tagged with ``write_no``, or overwrite the partitions in ``df`` if it is None.

        Rebalancing avoids small files while still splitting large partitions. Sorting by key enables data skipping.
        """
        name = self.partitioning.name
        output_df = df.withColumns(
            {name: self.partitioning.value, "write_no": lit(write_no).cast("bigint")}
        )
        writer = (
            output_df.hint("rebalance", name)
            .sortWithinPartitions(name, *self.keys)
            .write.partitionBy(name)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "append" if write_no else "overwrite"
        )

    def _publish_pending(self) -> None:
        marker = self._pending_marker
        if marker.exists():
            self._write(self._read_staged(), None)
            marker.rename("_PUBLISHED")

    def _read_staged(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, append_no bigint").parquet(
            self._staged
        )

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staged/rows"

    @property
    def _pending_marker(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self._staged}/_PENDING")


@dataclass(frozen=True)
class AppendTable(StoredTable):
    """An append-only table with unique keys that supports incremental reads."""

    max_broadcast_hashes: int = MAX_BROADCAST_HASHES

    def append_new(self, df: DataFrame) -> list[int]:
        """Insert rows with new keys and return the batch's partitions. ``df`` must be checkpointed and unique by key."""
        counts = self.partitioning.row_counts(df)
        if counts:
            self._publish_pending()
            self._append(
                df.join(self._possible_matches(df, counts), list(self.keys), "anti")
            )
        return list(counts)

    def read_since(self, offsets: Mapping[int, int]) -> DataFrame:
        """Read rows in the given partitions with ``append_no`` above the partition's offset, skipping older files."""
        by_offset = defaultdict(list, {0: []})
        for partition, append_no in offsets.items():
            by_offset[append_no].append(partition)
        scans = [
            self._scan(partitions).filter(col("append_no") > offset)
            for offset, partitions in by_offset.items()
        ]
        return reduce(DataFrame.unionByName, scans)

    def _possible_matches(
        self, batch_df: DataFrame, counts: dict[int, int]
    ) -> DataFrame:
        """Return the stored rows that may share a key with the batch.

        A few late rows must not trigger a full shuffle of the old partitions they belong to. Partitions with the fewest
        new rows, up to ``max_broadcast_hashes`` rows in total, are prefiltered by a broadcast semi-join on key hashes.
        """
        by_count = sorted(
            self._stored_partitions().intersection(counts), key=counts.get
        )
        n_sparse = sum(
            total <= self.max_broadcast_hashes
            for total in accumulate(map(counts.get, by_count))
        )
        sparse_df = self.read(by_count[:n_sparse])
        dense_df = self.read(by_count[n_sparse:])
        key_hash = xxhash64(*self.keys)
        hashes = batch_df.filter(
            self.partitioning.value.isin(by_count[:n_sparse])
        ).select(key_hash.alias("new_hash"))
        return sparse_df.join(
            broadcast(hashes), key_hash == col("new_hash"), "semi"
        ).unionByName(dense_df)


@dataclass(frozen=True)
class MergeTable(StoredTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    On read or compaction, ``combine`` reduces each key's rows to one. Its result must not depend on row order or
    duplicates. By default, the row from the latest append is kept.
    """

    combine: Callable[[DataFrame], DataFrame] | None = None

    def merge(self, changes: DataFrame) -> None:
        """Atomically upsert ``changes``, which must be unique by key, without reading existing rows."""
        self._append(changes)

    def _current(self, df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(df).withColumn("append_no", lit(0).cast("bigint"))
        value_cols = [
            name for name in df.columns if name not in [*self.keys, "append_no"]
        ]
        return keep_max_per_key(df, self.keys, ["append_no", *value_cols])
