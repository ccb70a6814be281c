"""Partition, cache and aggregate training data for fast, reproducible fits."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from cointide.operators.columns import drop_incomplete

ROWS_PER_PARTITION = 50_000
MAX_PARTITIONS = 10_000


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the unscaled features into the vector column ``features``. Incomplete rows are dropped first."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        drop_incomplete(rows, features)
    )


@contextmanager
def training_layout(
    rows: DataFrame,
    identity: Sequence[str],
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> Iterator[DataFrame]:
    """Yield ``rows`` repartitioned and sorted by the ``identity`` key columns, cached until the context exits.

    A seed alone does not make a fit reproducible, because sampling depends on partitioning and row order. This layout
    is independent of the input files and cluster size. ``rows`` should derive from a checkpoint, because they are
    counted first and partitions are recomputed from it if an executor is lost.
    """
    n_partitions = min(
        max(math.ceil(rows.count() / rows_per_partition), 1), MAX_PARTITIONS
    )
    train_df = (
        rows.repartition(n_partitions, *identity)
        .sortWithinPartitions(*identity)
        .persist()
    )
    try:
        yield train_df
    finally:
        train_df.unpersist()


def aggregate_batches(
    train_df: DataFrame,
    stats_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    merge_fn: Callable[[Sequence[np.ndarray]], np.ndarray] = partial(np.sum, axis=0),
) -> list[np.ndarray]:
    """Apply ``stats_fn`` to each batch of a ``training_layout`` and reduce with ``merge_fn`` (sum by default).

    Each partition returns one set of small arrays to the driver, and a layout has at most ``MAX_PARTITIONS``
    partitions. Returns an empty list for empty input.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if totals := [merge_fn(parts) for parts in zip(*map(stats_fn, batches))]:
            shapes = pa.array(
                [[total.shape for total in totals]], pa.list_(pa.list_(pa.int64()))
            )
            yield pa.record_batch(
                {
                    "shapes": shapes,
                    "sums": [[total.ravel().astype(float) for total in totals]],
                }
            )

    partials = train_df.mapInArrow(
        aggregate_partition, "shapes array<array<bigint>>, sums array<array<double>>"
    ).collect()
    return [
        merge_fn(parts)
        for parts in zip(*[map(np.reshape, row.sums, row.shapes) for row in partials])
    ]
