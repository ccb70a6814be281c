import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from cointide.llm.jobs import nearest_embeddings
from cointide.llm.permutation_index import build_index, footrule_distances
from cointide.sources.tables import literal_table
from tests.llm.documents import get_executed_plan, with_clashing_columns
from tests.support import assert_rows


def vectors(spark, rows):
    return literal_table(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(points: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(vec_id), float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return neighbours


def recall(retrieved: list, exact: list) -> float:
    return len(
        {(row[0], row[2]) for row in retrieved} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_footrule_distances_from_posting_lists_match_reference():
    rng = np.random.default_rng(0)
    query, *prefixes = (rng.permutation(12)[:5].tolist() for _ in range(30))
    postings = [
        [
            (slot, prefix.index(pivot))
            for slot, prefix in enumerate(prefixes)
            if pivot in prefix
        ]
        for pivot in range(12)
    ]
    slots, positions = zip(*(np.array(posting_list).T for posting_list in postings))

    def get_position(prefix, pivot):
        return [*prefix, pivot].index(pivot)

    expected = [
        sum(
            abs(get_position(query, pivot) - get_position(prefix, pivot))
            for pivot in range(12)
        )
        for prefix in prefixes
    ]
    assert (
        footrule_distances(np.array(query), slots, positions, len(prefixes)).tolist()
        == expected
    )


@pytest.mark.parametrize("shape", ["sphere", "clusters", "flat"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 4 if shape == "flat" else 64))
    if shape == "sphere":
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "clusters":
        points += 100 + 3 * rng.normal(size=(12, 64))[rng.integers(0, 12, len(points))]
    vectors_df = vectors(spark, enumerate(points.tolist()))
    neighbours = (
        build_index(vectors_df).search(vectors_df.filter("vec_id % 50 = 0")).collect()
    )
    assert (
        recall(neighbours, brute_force_neighbours(points, range(0, 6000, 50))) >= 0.95
    )


def test_reported_recall_matches_reference(spark):
    points = np.random.default_rng(3).normal(size=(500, 32))
    vectors_df = vectors(spark, enumerate(points.tolist()))
    coarse_index = build_index(vectors_df, n_pivots=16, prefix_length=8)
    queries = vectors_df.filter("vec_id < 20")
    expected = recall(
        coarse_index.search(queries, wave=1).collect(),
        brute_force_neighbours(points, range(20)),
    )
    assert (
        coarse_index.recall(queries, wave=1) == pytest.approx(expected)
        and 0 < expected < 0.9
    )


def test_job_returns_nearest_neighbours_with_exact_distances(spark, sample_dir):
    points = np.array(
        [
            row.embedding
            for row in spark.read.parquet(f"{sample_dir}/embeddings.parquet")
            .orderBy("vec_id")
            .collect()
        ]
    )
    result = nearest_embeddings(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "Broadcast" not in get_executed_plan(result)
    neighbours = result.collect()
    assert (
        len(neighbours) == 50
        and recall(
            neighbours, brute_force_neighbours(points, range(0, len(points), 100))
        )
        >= 0.9
    )
    assert all(
        row.score
        == pytest.approx(math.dist(points[row.query_id], points[row.vec_id]), rel=1e-12)
        for row in neighbours
    )


def test_spreads_duplicates_across_shards_and_breaks_ties_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(900, 8))
    points[::3] = points[0]
    vectors_df = vectors(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, n_pivots=32, prefix_length=8, shard_rows=100)
    assert index.shards.agg(
        F.sum(size("vec_ids")), F.max(size("vec_ids")) < 150
    ).first() == (900, True)
    assert_rows(
        index.search(vectors_df.filter("vec_id in (0, 450)")),
        brute_force_neighbours(points, [0, 450]),
    )
    assert_rows(
        index.search(vectors_df.filter("vec_id < 9"), wave=200),
        brute_force_neighbours(points, range(9)),
    )


def test_many_duplicate_vectors_do_not_terminate_search_early(spark):
    points = np.random.default_rng(4).normal(size=(3000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[2000:] = points[2000]
    ids_close_to_duplicates = np.argsort(points[:2000] @ points[2000])[
        -120:-20
    ].tolist()
    vectors_df = vectors(spark, enumerate(points.tolist()))
    neighbours = (
        build_index(vectors_df)
        .search(vectors_df.filter(col("vec_id").isin(ids_close_to_duplicates)))
        .collect()
    )
    assert (
        recall(neighbours, brute_force_neighbours(points, ids_close_to_duplicates))
        >= 0.995
    )


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [1.0, 3.0]),
        (11, [1.0, 3.0]),
        (12, [5.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        vectors(spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])])
    )
    expected = [
        (10, 1, 11, 3.0),
        (10, 2, 12, 4.0),
        (11, 1, 10, 3.0),
        (11, 2, 12, 5.0),
        (12, 1, 10, 4.0),
        (12, 2, 11, 5.0),
    ]
    assert_rows(build_index(vectors_df).search(vectors_df), expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        build_index(vectors(spark, rows)).search(vectors(spark, rows)).collect() == []
    )
