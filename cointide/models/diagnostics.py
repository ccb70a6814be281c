"""Diagnostics for the pooled regime model: silhouette-based selection of ``k`` and bootstrap label stability."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from cointide.functions.labels import regime_name
from cointide.models.batched_kmeans import (
    Clusters,
    Trial,
    extract_coordinates,
    fit_trials,
    squared_distances,
)
from cointide.models.kmeans import LEVEL_SPACE, fit_weighted, weighted_points
from cointide.models.regimes import STUDY_POINT_KEY
from cointide.models.training import aggregate_batches, training_layout
from cointide.session import checkpoint, run_concurrently
from cointide.settings import REGIME_COUNT, SEED
from cointide.sources.tables import literal_table

SCORES_SCHEMA = (
    "k int, cluster int, centre_level double, centre_interest double, "
    "n_months bigint, cost double, silhouette double, chosen boolean"
)
MAX_BOOTSTRAP_COUNT = 10
REFIT_ROWS_PER_PARTITION = 20_000


def score_regime_counts(
    levels: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Fit each ``k`` that has enough distinct points, and flag the one with the highest mean silhouette score."""
    with weighted_points(checkpoint(levels), LEVEL_SPACE, STUDY_POINT_KEY) as points:
        fits = list(
            fit_trials(
                points,
                LEVEL_SPACE,
                STUDY_POINT_KEY,
                [Trial(k, seed) for k in sorted(k_values)],
            ).values()
        )
        totals = (
            aggregate_batches(points, partial(_silhouette_sums, fits)) if fits else []
        )
    silhouettes = [float(total / fit.sizes.sum()) for fit, total in zip(fits, totals)]
    rows = [
        (
            len(fit.centres),
            cluster,
            *centre,
            int(size),
            cost,
            silhouettes[i],
            bool(i == np.argmax(silhouettes)),
        )
        for i, fit in enumerate(fits)
        for cluster, (centre, size, cost) in enumerate(
            zip(fit.centres, fit.sizes, fit.costs)
        )
    ]
    return literal_table(levels.sparkSession, rows, SCORES_SCHEMA)


def compute_label_stability(
    levels: DataFrame, n_refits: int = 16, k: int = REGIME_COUNT, seed: int = SEED
) -> DataFrame:
    """For each month, return the fraction of refits that agree with its pooled regime, and the most common alternative.

    Each refit uses a different seed and bootstrap sample. Whole studies are resampled, because months within a study
    are not independent; samples too small for ``k`` clusters are excluded. A refit's clusters are matched one-to-one
    with the pooled clusters by centre distance.
    """
    levels = checkpoint(levels)
    trials = [Trial(k, seed + i, f"weight_{i}") for i in range(1, n_refits + 1)]
    with weighted_points(levels, LEVEL_SPACE, STUDY_POINT_KEY) as points:
        pooled_model, refits = run_concurrently(
            levels.sparkSession,
            lambda: fit_weighted(points, LEVEL_SPACE, k, seed),
            lambda: _refit(points, trials),
        )
    matched = [
        _match_centres(refit.centres, np.array(pooled_model.centres))
        for refit in refits
    ]
    labelled = pooled_model.assign(levels, LEVEL_SPACE).drop(*LEVEL_SPACE.centre_names)
    with_votes = labelled.mapInArrow(
        partial(_count_votes, matched, k),
        f"{labelled.schema.toDDL()}, n_kept int, rival int",
    )
    return with_votes.select(
        *labelled.columns,
        lit(len(matched)).alias("n_refits"),
        "n_kept",
        try_divide("n_kept", lit(len(matched))).alias("stability"),
        regime_name("rival").alias("rival_regime"),
    )


def _silhouette_sums(
    fits: Sequence[Clusters], batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Return each fit's weighted sum of silhouette scores using squared distance. Singleton clusters score 0.

    Pairwise distances are not needed: the mean squared distance to a cluster's points equals the squared distance to
    their mean plus their variance.
    """
    coords = extract_coordinates(batch, LEVEL_SPACE)
    row_indices = np.arange(len(batch))
    sums = []
    for fit in fits:
        labels = squared_distances(coords, fit.centres).argmin(axis=0)
        variances = np.maximum(
            fit.costs / fit.sizes - ((fit.means - fit.centres) ** 2).sum(axis=1), 0
        )
        mean_distances = squared_distances(coords, fit.means) + variances[:, None]
        intra_dist = (
            mean_distances[labels, row_indices]
            * (fit.sizes / np.maximum(fit.sizes - 1, 1))[labels]
        )
        mean_distances[labels, row_indices] = np.inf
        inter_dist = mean_distances.min(axis=0)
        is_scored = (fit.sizes[labels] > 1) & (inter_dist != intra_dist)
        scores = (inter_dist - intra_dist)[is_scored] / np.maximum(
            inter_dist, intra_dist
        )[is_scored]
        sums.append((scores * batch["weight"].to_numpy()[is_scored]).sum())
    return sums


def _refit(points: DataFrame, trials: Sequence[Trial]) -> list[Clusters]:
    samples = points.withColumns(
        {trial.weight: col("weight") * _bootstrap_count(trial.seed) for trial in trials}
    )
    with training_layout(samples, STUDY_POINT_KEY, REFIT_ROWS_PER_PARTITION) as samples:
        return list(fit_trials(samples, LEVEL_SPACE, STUDY_POINT_KEY, trials).values())


def _bootstrap_count(seed: int) -> Column:
    """Return the Poisson(1) bootstrap count for a row's study, hash-based so that task retries are deterministic."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_BOOTSTRAP_COUNT)
    )
    uniform = f"xxhash64(study_id, {seed}) / pow(2, 64) + 0.5"
    when_clauses = " ".join(
        f"WHEN {uniform} < {probability}D THEN {count}"
        for count, probability in enumerate(cdf)
    )
    return expr(f"CASE {when_clauses} ELSE {MAX_BOOTSTRAP_COUNT} END")


def _match_centres(centres: np.ndarray, pooled_centres: np.ndarray) -> np.ndarray:
    """Reorder a refit's centres to align with the pooled centres, greedily matching the closest pair first."""
    distances = squared_distances(pooled_centres.T, centres)
    aligned = np.empty_like(pooled_centres)
    for _ in pooled_centres:
        refit_index, pooled_index = np.unravel_index(
            distances.argmin(), distances.shape
        )
        aligned[pooled_index] = centres[refit_index]
        distances[refit_index, :] = distances[:, pooled_index] = np.inf
    return aligned


def _count_votes(
    matched: Sequence[np.ndarray], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the number of refits that agree with each row's cluster, and the most common alternative (-1 if none)."""
    for batch in batches:
        coords = extract_coordinates(batch, LEVEL_SPACE)
        row_indices = np.arange(len(batch))
        labels = batch["cluster"].to_numpy()
        votes = np.zeros((k, len(batch)), dtype=np.int32)
        for centres in matched:
            votes[squared_distances(coords, centres).argmin(axis=0), row_indices] += 1
        n_agreeing = votes[labels, row_indices]
        votes[labels, row_indices] = 0
        top_alternative = np.where(votes.any(axis=0), votes.argmax(axis=0), -1).astype(
            np.int32
        )
        yield batch.append_column("n_kept", pa.array(n_agreeing)).append_column(
            "rival", pa.array(top_alternative)
        )
