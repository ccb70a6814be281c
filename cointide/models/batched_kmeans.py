"""Batched k-means: fit many models to the same points with one shared pass per iteration.

MLlib would scan the points once per model per iteration, so a sweep over ``k`` or seeds would take hundreds of passes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cointide.models import lloyd
from cointide.models.kmeans import TOLERANCE, Space
from cointide.models.training import aggregate_batches
from cointide.settings import MAX_ITERATIONS

N_INIT = 4


@dataclass(frozen=True)
class Trial:
    """The configuration of one model to fit. ``weight`` is the name of its sample weight column."""

    k: int
    seed: int
    weight: str = "weight"


# The centres sampled so far for each candidate initialisation, keyed by (trial, seed).
InitCandidates = dict[tuple[Trial, int], np.ndarray]


@dataclass(frozen=True)
class Clusters:
    """Centres in ascending order, with the total weight, mean and sum of squared distances of each cluster."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray


def fit_trials(
    points: DataFrame, space: Space, key_cols: Sequence[str], trials: Sequence[Trial]
) -> dict[Trial, Clusters]:
    """Fit every trial to cached ``points``, omitting trials with fewer than ``k`` distinct points.

    A trial stops on convergence, after ``MAX_ITERATIONS``, or just before a cluster would become empty.
    """
    active_trials = _init_centres(points, space, key_cols, trials)
    fitted: dict[Trial, Clusters] = {}
    for _ in range(MAX_ITERATIONS):
        if not active_trials:
            break
        projected = points.select(
            *space.features, *{trial.weight for trial in active_trials}
        )
        trial_stats = zip(
            active_trials.items(),
            aggregate_batches(projected, partial(_cluster_sums, space, active_trials)),
        )
        active_trials = {}
        for (trial, centres), (sizes, costs, *sums) in trial_stats:
            if sizes.all():
                means = np.column_stack(sums) / sizes[:, None]
                fitted[trial] = Clusters(centres, sizes, means, costs)
                if np.linalg.norm(means - centres, axis=1).max() > TOLERANCE:
                    active_trials[trial] = _sort_centres(means)
    return fitted


def extract_coordinates(batch: pa.RecordBatch | pa.Table, space: Space) -> np.ndarray:
    """Return a batch's features as an array of shape (n_features, n_points)."""
    return np.stack([batch[name].to_numpy() for name in space.features])


def squared_distances(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from ``extract_coordinates`` output to the centres, with shape (n_centres, n_points)."""
    return sum(
        (values - centre_values[:, None]) ** 2
        for values, centre_values in zip(coords, centres.T)
    )


def _init_centres(
    points: DataFrame, space: Space, key_cols: Sequence[str], trials: Sequence[Trial]
) -> dict[Trial, np.ndarray]:
    """Run k-means++ initialisation over all points, with one shared pass per centre.

    Each trial keeps the lowest-cost of ``N_INIT`` candidates, because a single bad initialisation would make a good
    ``k`` or a stable regime look poor.
    """
    point_hash = xxhash64(*key_cols, *space.features).alias("lot")
    points = points.select(
        *space.features, *{trial.weight for trial in trials}, point_hash
    )
    empty_centres = np.empty((0, len(space.features)))
    pending = {
        (trial, trial.seed * N_INIT + i): empty_centres
        for trial in trials
        for i in range(N_INIT)
    }
    completed: InitCandidates = {}
    while pending:
        sampled = zip(
            pending.items(),
            aggregate_batches(
                points,
                partial(_sample_next_centres, space, pending),
                partial(max, key=tuple),
            ),
        )
        extended = {
            candidate: np.vstack([centres, point])
            for (candidate, centres), (score, *point) in sampled
            if score > 0
        }
        completed |= {
            candidate: centres
            for candidate, centres in extended.items()
            if len(centres) == candidate[0].k
        }
        pending = {
            candidate: centres
            for candidate, centres in extended.items()
            if candidate not in completed
        }
    costs = dict(
        zip(
            completed,
            aggregate_batches(
                points,
                lambda batch: [
                    weights.sum()
                    for weights in _sampling_weights(space, completed, batch)
                ],
            ),
        )
    )
    best_centres = {
        candidate[0]: completed[candidate]
        for candidate in sorted(completed, key=costs.get, reverse=True)
    }
    return {
        trial: _sort_centres(best_centres[trial])
        for trial in trials
        if trial in best_centres
    }


def _sampling_weights(
    space: Space, draws: InitCandidates, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """For each candidate, yield the point weights scaled by squared distance to the nearest centre, if it has any."""
    coords = extract_coordinates(batch, space)
    for (trial, _), centres in draws.items():
        yield batch[trial.weight].to_numpy() * (
            squared_distances(coords, centres).min(axis=0) if len(centres) else 1.0
        )


def _sample_next_centres(
    space: Space, draws: InitCandidates, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Propose each candidate's next centre as the batch's top sampling score followed by that point's coordinates."""
    coords = extract_coordinates(batch, space)
    point_hashes = [batch["lot"].to_numpy().view(np.uint64)]
    proposals = []
    for ((trial, seed), centres), weights in zip(
        draws.items(), _sampling_weights(space, draws, batch)
    ):
        scores = lloyd.weighted_sampling_scores(
            weights, point_hashes, seed * trial.k + len(centres)
        )
        proposals.append(np.array([scores.max(), *coords[:, scores.argmax()]]))
    return proposals


def _cluster_sums(
    space: Space, centres_by_trial: dict[Trial, np.ndarray], batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the weighted count and weighted sums of squared distances and coordinates, per trial and cluster."""
    coords = extract_coordinates(batch, space)
    sums = []
    for trial, centres in centres_by_trial.items():
        distances, weights = (
            squared_distances(coords, centres),
            batch[trial.weight].to_numpy(),
        )
        labels = distances.argmin(axis=0)
        terms = (1.0, distances.min(axis=0), *coords)
        sums.append(
            np.stack(
                [np.bincount(labels, weights * term, len(centres)) for term in terms]
            )
        )
    return sums


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]
