"""Brute-force assertions for k-means invariants."""

import numpy as np

from cointide.settings import MAX_ITERATIONS, REGIME_NAMES


def to_matrix(rows, columns) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows], dtype=float)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def assert_nearest_centres(rows, space) -> np.ndarray:
    """Assert that centres are numbered in ascending order and each row is assigned the nearest. Return the centres."""
    points = to_matrix(rows, space.features)
    assigned_centres = to_matrix(rows, space.centre_names)
    centres = np.unique(assigned_centres, axis=0)
    assert np.array_equal(centres[[row.cluster for row in rows]], assigned_centres)
    assert np.allclose(
        squared_distances(points, centres).min(axis=1),
        ((points - assigned_centres) ** 2).sum(axis=1),
    )
    return centres


def assert_good_fit(rows, space, k=4) -> None:
    """Assert that ``k`` named clusters explain at least half the variance, with centres at their means if converged."""
    centres = assert_nearest_centres(rows, space)
    points = to_matrix(rows, space.features)
    labels = np.array([row.cluster for row in rows])
    assert len(centres) == min(k, len(np.unique(points, axis=0)))
    assert [row.regime for row in rows] == [REGIME_NAMES[label] for label in labels]
    assert ((points - centres[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    if rows[0].n_rounds < MAX_ITERATIONS:
        assert np.allclose(
            [points[labels == n].mean(axis=0) for n in range(len(centres))],
            centres,
            rtol=0,
            atol=0.01,
        )


def assert_valid_group_clusters(rows, key, features, k=4) -> None:
    """Assert per group: ``k`` clusters ordered by mean, equal labels for equal points, nearest mean if converged."""
    for value in {row[key] for row in rows}:
        group = [row for row in rows if row[key] == value]
        points, labels = to_matrix(group, features), np.array(
            [row.cluster for row in group]
        )
        n_distinct = len(np.unique(points, axis=0))
        assert sorted(set(labels)) == list(range(min(k, n_distinct)))
        assert len(np.unique(np.column_stack([points, labels]), axis=0)) == n_distinct
        means = np.array(
            [points[labels == n].mean(axis=0) for n in sorted(set(labels))]
        )
        assert (np.diff(means[:, 0]) >= -1e-12 * np.abs(means[1:, 0])).all()
        assert (
            len({row.n_rounds for row in group}) == 1
            and 1 <= group[0].n_rounds <= MAX_ITERATIONS
        )
        if group[0].n_rounds < MAX_ITERATIONS:
            distances = np.sqrt(squared_distances(points, means))
            assert (
                distances[np.arange(len(group)), labels]
                <= distances.min(axis=1) + 0.001
            ).all()
