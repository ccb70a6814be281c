"""Lloyd's algorithm for per-group k-means, vectorised across all groups in a task's batch.

Centres are indexed by (group, centre, axis). Uninitialised centres, as in groups with too few points, are set to
infinity. A seeded fit reads its points only through summaries, which can be computed on any split of a group and
then merged.
"""

from dataclasses import dataclass

import numpy as np

from cointide.settings import MAX_ITERATIONS


@dataclass(frozen=True)
class Groups:
    """The distinct points of several groups, stored contiguously by group."""

    points: np.ndarray
    weights: np.ndarray
    group: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_sizes(
        cls, points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> "Groups":
        return cls(
            points,
            weights,
            np.repeat(np.arange(len(sizes)), sizes),
            np.cumsum(sizes) - sizes,
            sizes,
        )

    def only(self, group_mask: np.ndarray) -> "Groups":
        row_mask = group_mask[self.group]
        return Groups.of_sizes(
            self.points[row_mask], self.weights[row_mask], self.sizes[group_mask]
        )


def deduplicate_points(
    points: np.ndarray, weights: np.ndarray, group: np.ndarray
) -> tuple[Groups, np.ndarray]:
    """Deduplicate points sorted within their groups, summing weights. Return the groups and the inverse indices."""
    is_new = np.r_[
        True, (group[1:] != group[:-1]) | (points[1:] != points[:-1]).any(axis=1)
    ]
    inverse_idx = np.cumsum(is_new) - 1
    return (
        Groups.of_sizes(
            points[is_new],
            np.bincount(inverse_idx, weights),
            np.bincount(group[is_new]),
        ),
        inverse_idx,
    )


def init_fits(n_groups: int, k: int, n_features: int) -> np.ndarray:
    """Create fits with uninitialised centres. ``centres`` is used to assign points, ``reported`` to number clusters."""
    centre_fields = [(name, float, (k, n_features)) for name in ("centres", "reported")]
    fits = np.zeros(n_groups, [*centre_fields, ("n_rounds", np.int32), ("done", bool)])
    fits["centres"] = np.inf
    return fits


def fit_from_quantiles(groups: Groups, k: int) -> np.ndarray:
    """Fit each group from the midpoints of ``k`` equal slices of its sorted points, and report non-empty centres."""
    n = groups.sizes[:, None]
    j = np.arange(k)
    fits = init_fits(len(groups.sizes), k, groups.points.shape[1])
    positions = np.minimum((2 * j + 1) * n // (2 * np.minimum(n, k)), n - 1)
    fits["centres"] = np.where(
        (j < n)[:, :, None], groups.points[groups.starts[:, None] + positions], np.inf
    )
    while (is_active := ~fits["done"]).any():
        active = groups.only(is_active)
        centres = fits["centres"][is_active]
        fits[is_active] = _update_centres(
            fits[is_active], *_cluster_sums(active, nearest(active, centres), k)
        )
    fits["reported"] = np.where(np.isfinite(fits["reported"]), fits["centres"], np.inf)
    return fits


def fit_from_seed(groups: Groups, k: int, seed: int) -> np.ndarray:
    """Fit each group with k-means++ initialisation, reseeding empty clusters, and report the cluster means."""
    fits = init_fits(len(groups.sizes), k, groups.points.shape[1])
    while (is_active := ~fits["done"]).any():
        fits[is_active] = update_fits(
            fits[is_active],
            summarise(groups.only(is_active), fits["centres"][is_active], seed),
        )
    return fits


def summary_dtype(k: int, n_features: int) -> np.dtype:
    shapes = {
        "mass": (k,),
        "sums": (2, k, n_features),
        "claim": (),
        "claimant": (n_features,),
    }
    return np.dtype([(name, float, shape) for name, shape in shapes.items()])


def summarise(groups: Groups, centres: np.ndarray, seed: int) -> np.ndarray:
    """Compute each cluster's total weight (``mass``) and ``sums``, and each group's best candidate for a new centre.

    The candidate (``claimant``) is the point with the highest score (``claim``). The score is a k-means++ sampling
    score until all centres are initialised, and the squared distance to the nearest centre after that.
    """
    k = centres.shape[1]
    distances = _squared_distances(groups, centres)
    n_centres = np.isfinite(centres[:, :, 0]).sum(axis=1)[groups.group]
    min_dists = distances.min(axis=1)
    hash_keys = [*(groups.points + 0.0).view(np.uint64).T, n_centres.astype(np.uint64)]
    scores = np.where(
        n_centres < k,
        weighted_sampling_scores(
            groups.weights * np.where(n_centres, min_dists, 1), hash_keys, seed
        ),
        min_dists,
    )
    best_idx = np.lexsort((-scores, groups.group))[groups.starts]
    summaries = np.empty(len(groups.sizes), summary_dtype(*centres.shape[1:]))
    summaries["mass"], summaries["sums"] = _cluster_sums(
        groups, distances.argmin(axis=1), k
    )
    summaries["claim"], summaries["claimant"] = (
        scores[best_idx],
        groups.points[best_idx],
    )
    return summaries


def merge(summaries: np.ndarray) -> np.ndarray:
    """Merge a group's partial summaries. As in ``summarise``, score ties go to the lexicographically smallest point."""
    merged = summaries[
        np.lexsort([*summaries["claimant"].T[::-1], -summaries["claim"]])[:1]
    ]
    merged["mass"], merged["sums"] = summaries["mass"].sum(axis=0), summaries[
        "sums"
    ].sum(axis=0)
    return merged


def update_fits(fits: np.ndarray, summaries: np.ndarray) -> np.ndarray:
    """Run one step per fit: seed an empty cluster with the candidate point, or otherwise update all centres."""
    is_empty = ~np.isfinite(fits["centres"][:, :, 0]) | (summaries["mass"] == 0)
    reseed_idx = np.flatnonzero(is_empty.any(axis=1) & (summaries["claim"] > 0))
    updated = _update_centres(fits, summaries["mass"], summaries["sums"])
    updated[reseed_idx] = fits[reseed_idx]
    updated["centres"][reseed_idx, is_empty[reseed_idx].argmax(axis=1)] = summaries[
        "claimant"
    ][reseed_idx]
    return updated


def weighted_sampling_scores(
    weights: np.ndarray, hash_keys: list[np.ndarray], seed: int
) -> np.ndarray:
    """Return scores such that each row's probability of scoring highest is proportional to its weight.

    Each weight is divided by an exponential variate derived from a hash of the row's 64-bit ``hash_keys``, so the same
    row is selected regardless of row order, batching or partitioning.
    """
    hashes = np.full(len(weights), seed % 2**64, np.uint64)
    for hash_key in hash_keys:
        hashes = hashes + hash_key + np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    return weights / -np.log(((hashes >> np.uint64(12)) + 0.5) / 2**52)


def nearest(groups: Groups, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    return _squared_distances(groups, centres).argmin(axis=1)


def rank_centres(centres: np.ndarray) -> np.ndarray:
    """Rank each group's centres from 0, in ascending order of their coordinates."""
    return np.lexsort(np.moveaxis(centres, 2, 0)[::-1]).argsort(axis=1).astype(np.int32)


def _update_centres(
    fits: np.ndarray, cluster_weights: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Move each non-empty cluster's centre to its mean, or mark the fit done on convergence or ``MAX_ITERATIONS``."""
    has_points = cluster_weights[:, :, None] > 0
    updated = fits.copy()
    means = np.where(
        has_points,
        (sums / np.maximum(cluster_weights, 1)[:, None, :, None]).sum(axis=1),
        fits["centres"],
    )
    has_converged = (means == fits["centres"]).all(axis=(1, 2)) & (fits["n_rounds"] > 0)
    updated["done"] = has_converged | (fits["n_rounds"] == MAX_ITERATIONS)
    updated["reported"] = np.where(has_points, means, np.inf)
    updated["centres"][~updated["done"]] = means[~updated["done"]]
    updated["n_rounds"] += ~updated["done"]
    return updated


def _cluster_sums(
    groups: Groups, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's total weight and the weighted sums of the high and low parts of its coordinates.

    The parts (a Veltkamp split) sum without rounding error, so the result is independent of order. Identical prices
    then have exactly the same mean in every cluster, and interest determines the cluster order.
    """

    def sum_by_cluster(values: np.ndarray | float) -> np.ndarray:
        return np.bincount(
            groups.group * k + labels, groups.weights * values, len(groups.sizes) * k
        ).reshape(-1, k)

    scaled = groups.points * (2.0**27 + 1)
    high = scaled - (scaled - groups.points)
    part_sums = [
        np.dstack([sum_by_cluster(axis) for axis in part.T])
        for part in (high, groups.points - high)
    ]
    return sum_by_cluster(1.0), np.stack(part_sums, axis=1)


def _squared_distances(groups: Groups, centres: np.ndarray) -> np.ndarray:
    axes = range(groups.points.shape[1])
    return sum(
        (np.repeat(centres[:, :, axis], groups.sizes, 0) - groups.points[:, [axis]])
        ** 2
        for axis in axes
    )
