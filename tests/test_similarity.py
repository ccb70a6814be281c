"""Test similarity searches against brute force, using tiny cells, blocks and lanes to produce many of each."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cointide.similarity.cells import Blocks, CellIndex, Pivots, PartitionSizing
from cointide.similarity.components import find_connected_components
from cointide.similarity.groups import find_correlated_groups
from cointide.similarity.neighbours import N_PROBES, find_nearest_neighbours, route
from cointide.similarity.profiles import correlation_to_distance, to_unit_matrix
from cointide.sources.tables import literal_table
from tests.support import assert_rows

SMALL_SIZING = PartitionSizing(cell_rows=25, block_rows=20, lane_blocks=16)


@pytest.fixture(scope="module")
def years():
    """Symbols and unit vectors per year: random points, duplicates, near-duplicates, a loose cluster and a chain."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 12))
    angles = np.linspace(0, 3, 25)[:, None]
    point_sets = [
        points,
        np.tile(points[0], (150, 1)),
        points[1] + rng.normal(size=(100, 12)) * 1e-3,
        points[2] + rng.normal(size=(150, 12)) * 0.2,
        np.cos(angles) * points[3] + np.sin(angles) * points[4],
    ]
    vectors = {
        2020: np.vstack(point_sets),
        2021: points[:60],
        2022: points[:3],
        2023: points[:1],
    }
    return {
        year: (
            [f"c{n}" for n in rng.permutation(len(rows))],
            rows / np.linalg.norm(rows, axis=1, keepdims=True),
        )
        for year, rows in vectors.items()
    }


@pytest.fixture(scope="module")
def profiles(spark, years):
    rows = [
        (year, *profile)
        for year, (symbols, vectors) in years.items()
        for profile in zip(symbols, vectors.tolist())
    ]
    return literal_table(spark, rows, "yr int, symbol string, unit array<double>")


def reference_components(nodes, edges):
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier.extend(neighbours[node])
    return component_ids


def test_unlimited_probes_return_exact_top_five_neighbours(profiles, years):
    neighbours = defaultdict(list)
    for row in sorted(
        find_nearest_neighbours(profiles, sizing=SMALL_SIZING, n_probes=None).collect()
    ):
        neighbours[row.yr, row.symbol].append(row)
    for year, (symbols, vectors) in years.items():
        for symbol, correlations in zip(symbols, vectors @ vectors.T):
            expected = {
                other: value
                for other, value in zip(symbols, correlations)
                if other != symbol
            }
            rows = neighbours[year, symbol]
            actual = [row.correlation for row in rows]
            assert actual == pytest.approx(
                sorted(expected.values(), reverse=True)[:5], rel=0, abs=1e-11
            )
            assert actual == pytest.approx(
                [expected[row.neighbour] for row in rows], rel=0, abs=1e-11
            )
            assert [row.place for row in rows] == list(
                range(1, len({row.neighbour for row in rows}) + 1)
            )
            assert rows == sorted(
                rows, key=lambda row: (-row.correlation, row.neighbour)
            )


def make_random_unit_vectors(n_profiles, n_clusters=0):
    rng = np.random.default_rng(n_profiles)
    vectors = rng.normal(size=(n_profiles, 12))
    if n_clusters:
        vectors += (
            4
            * rng.normal(size=(n_clusters, 12))[rng.integers(0, n_clusters, n_profiles)]
        )
    vectors -= vectors.mean(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("n_clusters", [0, 7])
def test_recall_exceeds_95_percent_with_default_probes(spark, n_clusters):
    vectors = make_random_unit_vectors(20_000, n_clusters)
    rows = [(2020, str(n), vector) for n, vector in enumerate(vectors.tolist())]
    neighbours_df = find_nearest_neighbours(
        literal_table(spark, rows, "yr int, symbol string, unit array<double>"),
        sizing=PartitionSizing(128),
    )
    sample_rows = neighbours_df.filter("int(symbol) < 400").collect()
    fifth_best = np.sort(vectors[:400] @ vectors.T)[:, -6]
    assert len(sample_rows) == 2000
    assert (
        np.mean(
            [
                row.correlation >= fifth_best[int(row.symbol)] - 1e-9
                for row in sample_rows
            ]
        )
        > 0.95
    )


def test_probes_per_profile_stay_bounded_at_10x_scale():
    def compute_mean_probes(n_profiles):
        vectors = make_random_unit_vectors(n_profiles)
        n_cells = n_profiles // PartitionSizing().cell_rows
        pivots = Pivots(np.zeros(n_cells), np.arange(n_cells), vectors[:n_cells])
        in_cell = vectors[pivots.nearest(np.zeros(n_profiles), vectors)[0] == 0]
        members = pa.table(
            {
                "symbol": range(len(in_cell)),
                "unit": in_cell.tolist(),
                "cell": [0] * len(in_cell),
                "block": [0] * len(in_cell),
            }
        )
        blocks = Blocks(np.arange(n_cells), np.arange(n_cells), np.zeros(n_cells, bool))
        return route(pivots, 5, N_PROBES, members, blocks)[1].sum(axis=1).mean()

    assert compute_mean_probes(300_000) <= min(
        N_PROBES, 1.2 * compute_mean_probes(30_000)
    )


@pytest.mark.parametrize("min_correlation", [0.98, 0.75])
def test_correlated_groups_match_brute_force(profiles, years, min_correlation):
    expected = []
    for year, (symbols, vectors) in years.items():
        edges = [
            (symbols[a], symbols[b])
            for a, b in np.argwhere(vectors @ vectors.T >= min_correlation)
        ]
        groups = reference_components(symbols, edges)
        sizes = Counter(groups.values())
        expected += [
            (year, symbol, group, sizes[group]) for symbol, group in groups.items()
        ]
    assert_rows(
        find_correlated_groups(profiles, min_correlation, SMALL_SIZING), expected
    )


def test_search_bounds_task_size_and_prunes_most_pairs(profiles, years):
    index = CellIndex.build(profiles, SMALL_SIZING)
    pivots = index.pivots

    def route_by_radius(members, blocks):
        probe_mask = pivots.within_reach(
            members["cell"][0].as_py(),
            to_unit_matrix(members),
            correlation_to_distance(0.98),
            blocks.cells,
        )
        return np.zeros(len(members)), probe_mask

    def count_rows(queries, members):
        return pa.table({"n_visitors": [len(queries)], "n_members": [len(members)]})

    task_sizes = (
        index.search(route_by_radius, count_rows, "n_visitors bigint, n_members bigint")
        .filter("yr = 2020")
        .collect()
    )
    assert max(row.n_members for row in task_sizes) <= 2 * SMALL_SIZING.block_rows
    assert (
        max(row.n_visitors for row in task_sizes)
        <= SMALL_SIZING.lane_blocks * SMALL_SIZING.block_rows
    )
    assert (
        sum(row.n_visitors * row.n_members for row in task_sizes)
        < len(years[2020][0]) ** 2 / 3
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(400, 600)]]
    rows = [(1, *edge) for edge in edges] + [(2, 7, 400), (2, 400, 7)]
    components_df = find_connected_components(
        literal_table(spark, rows, "yr int, node int, other int"), ["yr"]
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert_rows(
        components_df,
        [(1, node, root) for node, root in expected.items() if node != root]
        + [(2, 400, 7)],
    )
