"""Fit a separate k-means model to each of many groups, such as the months of each study.

One MLlib fit per group would launch thousands of tiny jobs. Instead, Spark packs each group into one row, and a task
runs Lloyd's algorithm on all groups in an Arrow batch at once. A group that is too large for one row is split into
blocks, and the same updates are applied to the merged block summaries.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cointide.functions.labels import regime_name
from cointide.models import lloyd
from cointide.models.kmeans import Space
from cointide.operators.joins import broadcast_if_small
from cointide.session import checkpoint
from cointide.settings import REGIME_COUNT, REGIME_NAMES, SEED

POINTS_PER_ROW = 200_000


def cluster_from_quantiles(
    months: DataFrame, key: str, space: Space, k: int = REGIME_COUNT
) -> DataFrame:
    """Cluster each group, initialising centres deterministically at evenly spaced quantiles of its sorted points.

    ``months`` has one row per ``key`` and calendar month, which bounds the group size. An empty cluster keeps its
    centre, and gets no cluster ID unless points are assigned to it again.
    """
    points = months.withColumn("weight", lit(1))
    packed = _pack_groups(points, key, space)
    return _assign_clusters(
        points,
        packed,
        key,
        space,
        lambda groups, _: lloyd.fit_from_quantiles(groups, k),
    ).drop("weight")


def cluster_from_seed(
    points: DataFrame,
    key: str,
    space: Space,
    k: int = REGIME_COUNT,
    seed: int = SEED,
    names: Sequence[str] = REGIME_NAMES,
    points_per_row: int = POINTS_PER_ROW,
) -> DataFrame:
    """Cluster each group using k-means++ initialisation.

    ``points`` must be checkpointed, with non-null, finite features and a ``weight`` column. Every group gets ``k``
    clusters, numbered in order of their means, unless it has fewer distinct points. ``points_per_row`` only controls
    how the work is distributed; it does not affect labels or ``n_rounds``.
    """

    def fit_in_task(groups: lloyd.Groups, _: pa.RecordBatch) -> np.ndarray:
        return lloyd.fit_from_seed(groups, k, seed)

    n_blocks = ceil(count("*") / points_per_row).alias("n_blocks")
    large_groups = points.groupBy(key).agg(n_blocks).filter(col("n_blocks") > 1)
    if large_groups.isEmpty():
        return _assign_clusters(
            points, _pack_groups(points, key, space), key, space, fit_in_task, names
        )

    large_groups = broadcast_if_small(checkpoint(large_groups))
    init_fit = lloyd.init_fits(1, k, len(space.features))
    block_id = pmod(xxhash64(*space.features), "n_blocks").alias("block")
    blocks = checkpoint(
        points.join(large_groups, key)
        .groupBy(key, block_id)
        .agg(_collect_members(points, key, space))
    )
    fitted = blocks.join(
        broadcast_if_small(_fit_distributed(blocks, key, space, init_fit, seed)), key
    )
    small_groups = _pack_groups(points.join(large_groups, key, "anti"), key, space)
    return _assign_clusters(
        points, small_groups, key, space, fit_in_task, names
    ).unionByName(
        _assign_clusters(
            points,
            fitted,
            key,
            space,
            lambda _, batch: _deserialise_records(batch["fit"], init_fit.dtype),
            names,
        )
    )


def _fit_distributed(
    blocks: DataFrame, key: str, space: Space, init_fit: np.ndarray, seed: int
) -> DataFrame:
    """Return the final ``fit`` for each key. Each pass over the blocks updates every unfinished group once."""

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = _batch_to_groups(batch, space)[0]
            fits = _deserialise_records(batch["fit"], init_fit.dtype)
            summaries = lloyd.summarise(groups, fits["centres"], seed)
            yield batch.select([key, "block", "fit"]).append_column(
                "summary", _serialise_records(summaries)
            )

    def update_group_fit(group: pa.Table) -> pa.Table:
        summaries = _deserialise_records(
            group.sort_by("block")["summary"],
            lloyd.summary_dtype(*init_fit["centres"].shape[1:]),
        )
        fit = lloyd.update_fits(
            _deserialise_records(group["fit"][:1], init_fit.dtype),
            lloyd.merge(summaries),
        )
        return pa.table(
            {
                key: group[key][:1],
                "fit": _serialise_records(fit),
                "done": fit["done"].tolist(),
            }
        )

    active_fits = (
        blocks.select(key).distinct().withColumn("fit", lit(init_fit.tobytes()))
    )
    finished_fits = []
    key_ddl = blocks.select(key).schema.toNullable().toDDL()
    while not active_fits.isEmpty():
        active_blocks = blocks.join(broadcast_if_small(active_fits), key)
        summaries = active_blocks.mapInArrow(
            summarise_blocks, f"{key_ddl}, block long, fit binary, summary binary"
        )
        fits = checkpoint(
            summaries.groupBy(key).applyInArrow(
                update_group_fit, f"{key_ddl}, fit binary, done boolean"
            )
        )
        finished_fits.append(fits.filter("done").drop("done"))
        active_fits = fits.filter(~col("done")).drop("done")
    return reduce(DataFrame.unionByName, finished_fits)


def _assign_clusters(
    points: DataFrame,
    packed: DataFrame,
    key: str,
    space: Space,
    fit_fn: Callable[[lloyd.Groups, pa.RecordBatch], np.ndarray],
    names: Sequence[str] = REGIME_NAMES,
) -> DataFrame:
    cluster_ddl = ", ".join(
        [
            "cluster int",
            *[f"{name} double" for name in space.centre_names],
            "n_rounds int",
        ]
    )
    schema = StructType(
        [
            *packed.select(key, inline("members")).schema.toNullable(),
            *StructType.fromDDL(cluster_ddl),
        ]
    )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, inverse_idx = _batch_to_groups(batch, space)
            fits = fit_fn(groups, batch)
            group = groups.group[inverse_idx]
            labels = lloyd.nearest(groups, fits["centres"])[inverse_idx]
            cluster_ids = lloyd.rank_centres(fits["reported"])
            cluster_cols = [
                cluster_ids[group, labels],
                *fits["reported"][group, labels].T,
                fits["n_rounds"][group],
            ]
            member_cols = batch["members"].flatten().flatten()
            yield pa.record_batch(
                [batch[key].take(group), *member_cols, *cluster_cols],
                names=schema.names,
            )

    regime = regime_name("cluster", names).alias("regime")
    return packed.mapInArrow(label_batches, schema).select(
        *points.columns, "cluster", regime, *space.centre_names, "n_rounds"
    )


def _pack_groups(points: DataFrame, key: str, space: Space) -> DataFrame:
    return points.groupBy(key).agg(_collect_members(points, key, space))


def _collect_members(points: DataFrame, key: str, space: Space) -> Column:
    other_cols = [
        name for name in points.columns if name != key and name not in space.features
    ]
    return sort_array(collect_list(struct(*space.features, *other_cols))).alias(
        "members"
    )


def _batch_to_groups(
    batch: pa.RecordBatch, space: Space
) -> tuple[lloyd.Groups, np.ndarray]:
    members = batch["members"].flatten()
    group = np.repeat(np.arange(batch.num_rows), batch["members"].value_lengths())
    coordinates = np.column_stack(
        [members.field(name).to_numpy() for name in space.features]
    )
    return lloyd.deduplicate_points(
        coordinates, members.field("weight").to_numpy(), group
    )


def _serialise_records(records: np.ndarray) -> pa.Array:
    return pa.array([record.tobytes() for record in records], pa.binary())


def _deserialise_records(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
