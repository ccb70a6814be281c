"""Fit a single k-means model to any number of points with MLlib."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    get,
    lit,
    struct,
)

from cointide.functions.labels import regime_name
from cointide.models.training import training_layout, with_feature_vector
from cointide.operators.columns import drop_incomplete
from cointide.settings import MAX_ITERATIONS, REGIME_COUNT, REGIME_NAMES, SEED
from cointide.sources.sinks import save_table
from cointide.sources.storage import HadoopPath
from cointide.sources.tables import literal_table

MODEL_TABLE = "regime_model"
MODEL_SCHEMA = "cluster int, centre array<double>, n_rounds int"
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Space:
    """A feature space: the columns to cluster on and the output column names for the centre coordinates."""

    features: tuple[str, ...]
    centre_names: tuple[str, ...]

    def only(self, features: Sequence[str]) -> "Space":
        """Return the subspace containing only the given features."""
        if not features or not set(features) <= set(self.features):
            raise ValueError(
                f"Features must be among {', '.join(self.features)}, not {list(features)}."
            )
        return Space(
            *zip(
                *[
                    axis
                    for axis in zip(self.features, self.centre_names)
                    if axis[0] in features
                ]
            )
        )


# Features are unscaled: when prices are much larger than the 0-100 interest, regimes are effectively price bands.
PRICE_SPACE = Space(
    ("avg_close_price", "interest"), ("centre_price", "centre_interest")
)
LEVEL_SPACE = Space(("price_level", "interest"), ("centre_level", "centre_interest"))


def squared_distance(
    features: Sequence[str], position: Sequence[float | Column]
) -> Column:
    """Return the squared Euclidean distance from a row's features to ``position``."""
    diffs = [
        col(feature) - coordinate
        for feature, coordinate in zip(features, position, strict=True)
    ]
    return reduce(add, [diff * diff for diff in diffs])


@dataclass(frozen=True)
class RegimeModel:
    """Fitted cluster centres, sorted in ascending order so that cluster IDs are consistent across fits."""

    centres: tuple[tuple[float, ...], ...]
    n_rounds: int

    def nearest(self, features: Sequence[str]) -> Column:
        """Return the index of each row's nearest centre, breaking ties by lowest index."""
        distances = array(
            *[squared_distance(features, centre) for centre in self.centres]
        ).cast("array<double>")
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def assign(
        self, points: DataFrame, space: Space, names: Sequence[str] = REGIME_NAMES
    ) -> DataFrame:
        """Add ``cluster``, ``regime`` and centre columns, dropping points with null or non-finite features.

        Returns no rows if the model has no centres.
        """
        centre_cols = {
            name: get(
                lit([centre[axis] for centre in self.centres]).cast("array<double>"),
                "cluster",
            )
            for axis, name in enumerate(space.centre_names)
        }
        valid_points = drop_incomplete(points, space.features).filter(
            lit(bool(self.centres))
        )
        clustered = valid_points.withColumn("cluster", self.nearest(space.features))
        return clustered.withColumns(
            {"regime": regime_name("cluster", names), **centre_cols}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (cluster, list(centre), self.n_rounds)
            for cluster, centre in enumerate(self.centres)
        ]
        return literal_table(spark, rows, MODEL_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        save_table(self.to_table(spark), folder, MODEL_TABLE)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return HadoopPath(spark, f"{folder}/{MODEL_TABLE}/_SUCCESS").exists()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RegimeModel":
        rows = sorted(
            spark.read.schema(MODEL_SCHEMA).parquet(f"{folder}/{MODEL_TABLE}").collect()
        )
        return cls(
            tuple(tuple(row.centre) for row in rows), rows[0].n_rounds if rows else 0
        )


@contextmanager
def weighted_points(
    points: DataFrame, space: Space, identity: Sequence[str]
) -> Iterator[DataFrame]:
    """Prepare checkpointed ``points`` for fitting: drop incomplete rows and collapse duplicates into a ``weight``.

    ``identity`` lists the key columns of a point. They determine the row order, which makes fits reproducible.
    """
    group_cols = list(dict.fromkeys([*identity, *space.features]))
    weighted = (
        drop_incomplete(points, space.features)
        .groupBy(*group_cols)
        .agg(count("*").alias("weight"))
    )
    with training_layout(weighted, identity) as train_df:
        yield train_df


def fit_weighted(
    points: DataFrame,
    space: Space,
    k: int = REGIME_COUNT,
    seed: int = SEED,
    max_iter: int = MAX_ITERATIONS,
) -> RegimeModel:
    """Fit ``k`` clusters to the output of ``weighted_points``, or fewer if there are fewer distinct points.

    With at most ``k`` distinct points, each becomes its own cluster and no fit is needed. Otherwise MLlib fits the
    model, and any empty clusters are reseeded.
    """
    distinct_sample = points.select(*space.features).distinct().take(k + 1)
    if len(distinct_sample) <= k:
        return RegimeModel(
            tuple(sorted(map(tuple, distinct_sample))), min(len(distinct_sample), 1)
        )
    model = _fit(
        KMeans(k=k, seed=seed, maxIter=max_iter, tol=TOLERANCE, weightCol="weight"),
        points,
        space,
    )
    return (
        model
        if len(model.centres) == k
        else reseed_empty_clusters(model, points, space, k, max_iter)
    )


def reseed_empty_clusters(
    model: RegimeModel,
    points: DataFrame,
    space: Space,
    k: int,
    max_iter: int = MAX_ITERATIONS,
) -> RegimeModel:
    """Continue fitting, reseeding each empty cluster with the point farthest from its nearest centre.

    ``points`` must contain more than ``k`` distinct points.
    """
    weight = col("weight")
    means = array(
        *[F.sum(col(feature) * weight) / F.sum(weight) for feature in space.features]
    ).alias("mean")
    while True:
        sq_dist = array_min(
            array(
                *[squared_distance(space.features, centre) for centre in model.centres]
            )
        )
        farthest = F.max(struct(sq_dist, *space.features)).alias("worst")
        clusters = (
            points.groupBy(model.nearest(space.features).alias("cluster"))
            .agg(means, farthest)
            .collect()
        )
        centres = [model.centres[row.cluster] for row in clusters]
        max_sq_dist, *farthest_point = max(row.worst for row in clusters)
        has_converged = all(
            math.dist(row.mean, centre) <= TOLERANCE
            for row, centre in zip(clusters, centres)
        )
        if len(clusters) < k and max_sq_dist > 0:
            model = RegimeModel(
                tuple(sorted([*centres, tuple(farthest_point)])), model.n_rounds
            )
        elif has_converged or model.n_rounds >= max_iter:
            return model
        else:
            model = RegimeModel(
                tuple(sorted(tuple(row.mean) for row in clusters)), model.n_rounds + 1
            )


def fit_regimes(
    points: DataFrame,
    space: Space,
    identity: Sequence[str],
    k: int = REGIME_COUNT,
    seed: int = SEED,
) -> RegimeModel:
    """Fit one model to checkpointed ``points``. If no point has complete features, the model has no centres."""
    with weighted_points(points, space, identity) as weighted:
        return fit_weighted(weighted, space, k, seed)


def _fit(estimator: KMeans, points: DataFrame, space: Space) -> RegimeModel:
    model = estimator.fit(with_feature_vector(points, space.features))
    sizes = model.summary.clusterSizes
    centres = [
        tuple(centre.tolist())
        for centre, size in zip(model.clusterCenters(), sizes)
        if size
    ]
    return RegimeModel(tuple(sorted(centres)), model.summary.numIter)
