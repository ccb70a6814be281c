import math
import random
from datetime import date

import numpy as np
import pytest

from cointide.models import lloyd
from cointide.models.batched_kmeans import Trial, fit_trials
from cointide.models.grouped_kmeans import cluster_from_quantiles, cluster_from_seed
from cointide.models.kmeans import (
    LEVEL_SPACE,
    PRICE_SPACE,
    RegimeModel,
    reseed_empty_clusters,
)
from cointide.models.regimes import label_pair_regimes
from cointide.plans import regimes, steps
from cointide.plans.inputs import Inputs
from cointide.settings import REGIME_NAMES
from cointide.sources.tables import literal_table
from tests.clustering import (
    assert_good_fit,
    assert_valid_group_clusters,
    assert_nearest_centres,
    to_matrix,
)
from tests.support import assert_rows


def make_monthly_points(spark, points):
    rows = [
        (date(2000 + n // 12, 1 + n % 12, 1), *point) for n, point in enumerate(points)
    ]
    return literal_table(
        spark, rows, "month_start date, avg_close_price double, interest double"
    )


def make_random_groups(n_groups):
    """Generate groups of 1 to 30 points on a coarse grid, so duplicates and distance ties are common."""
    rng = random.Random(3)
    return {
        group: [
            (float(rng.randint(0, 6)), float(rng.randint(0, 6) ** 2))
            for _ in range(rng.randint(1, 30))
        ]
        for group in range(n_groups)
    }


def test_recovers_synthetic_regimes_and_drops_invalid_rows(spark):
    points = [
        (price + n, 10.0 * n)
        for price in (60_000.0, 100.0, 30_000.0, 10_000.0)
        for n in range(3)
    ]
    rows = label_pair_regimes(
        make_monthly_points(
            spark, [*points, (5.0, None), (math.nan, 1.0), (math.inf, 1.0)]
        )
    ).collect()
    by_price = sorted(rows, key=lambda row: row.avg_close_price)
    assert [row.regime for row in by_price] == [
        name for name in REGIME_NAMES for _ in range(3)
    ]


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 1.0)] * 3,
        [(1.0, 1.0), (1.0, 1.0), (2.0, 1.0)],
        [
            (0.0, 0.0),
            (1e-3, 0.0),
            (1.0, 0.0),
            (1e4, 0.0),
            (1e9, 0.0),
            *[(1e14, 0.0)] * 50,
        ],
    ],
    ids=["one point", "two points", "very uneven distances"],
)
def test_fits_as_many_clusters_as_distinct_points_allow(spark, points):
    assert_good_fit(
        label_pair_regimes(make_monthly_points(spark, points)).collect(), PRICE_SPACE
    )


def test_no_valid_points_returns_empty_result_with_same_schema(spark):
    empty_df = label_pair_regimes(make_monthly_points(spark, [(1.0, None)]))
    assert (
        empty_df.isEmpty()
        and empty_df.dtypes
        == label_pair_regimes(make_monthly_points(spark, [(1.0, 1.0)])).dtypes
    )


def test_fit_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    points_df = make_monthly_points(
        spark, [(rng.uniform(0, 100), rng.uniform(0, 100)) for _ in range(200)]
    )
    assert sorted(label_pair_regimes(points_df.coalesce(1)).collect()) == sorted(
        label_pair_regimes(points_df.repartition(7)).collect()
    )


def test_model_save_load_round_trip(spark, tmp_path):
    model = RegimeModel(((0.1 + 0.2, 1e-9), (7.0, 3.0)), 5)
    assert not RegimeModel.is_saved(spark, tmp_path)
    model.save(spark, tmp_path)
    assert (
        RegimeModel.is_saved(spark, tmp_path)
        and RegimeModel.load(spark, tmp_path) == model
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_regimes_summary_and_chart_describe_the_same_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    months = regimes.market_regimes(spark, data_dir).collect()
    assert_good_fit(months, PRICE_SPACE)
    assert_rows(
        [row[:3] for row in months], Inputs(spark, data_dir).target_points().dropna()
    )

    cluster_points = [
        to_matrix([row for row in months if row.cluster == n], PRICE_SPACE.features)
        for n in range(4)
    ]
    profiles = [
        (n, REGIME_NAMES[n], len(points), *points.mean(axis=0), 4)
        for n, points in enumerate(cluster_points)
    ]
    summary = regimes.regime_summary(spark, data_dir).collect()
    assert_rows(summary, profiles)
    assert [row.cluster for row in summary] == [0, 1, 2, 3]

    markers = [
        ("month", r.month_start, r.cluster, r.regime, r.avg_close_price, r.interest)
        for r in months
    ]
    markers += [
        ("centroid", None, r.cluster, r.regime, r.mean_price, r.mean_interest)
        for r in summary
    ]
    assert_rows(
        regimes.report_regime_scatter(spark, data_dir),
        [(*m[:5], math.log10(m[4]), m[5]) for m in markers],
    )


def test_pooled_regimes_cover_all_studies(spark, odd_dir):
    rows = regimes.pooled_regimes(spark, odd_dir).collect()
    assert_good_fit(rows, LEVEL_SPACE)
    assert_rows([row[:4] for row in rows], Inputs(spark, odd_dir).price_levels())
    centres = {
        (row.cluster, row.centre_level, row.centre_interest, row.n_rounds)
        for row in rows
    }
    assert_rows(steps.pooled_centres(spark, odd_dir), centres)


def test_unscaled_clusters_assign_points_to_nearest_centre(spark, odd_dir):
    assert (
        len(
            assert_nearest_centres(
                steps.unscaled_clusters(spark, odd_dir).collect(), PRICE_SPACE
            )
        )
        == 4
    )


def test_quantile_initialised_kmeans_matches_python_reference(spark):
    def fit_reference(points):
        distinct = sorted(set(points))
        k = min(4, len(distinct))
        centres = [distinct[(2 * j + 1) * len(distinct) // (2 * k)] for j in range(k)]

        def predict(point):
            return min(
                range(k),
                key=lambda j: (point[0] - centres[j][0]) ** 2
                + (point[1] - centres[j][1]) ** 2,
            )

        for _ in range(20):
            clusters = [
                [point for point in points if predict(point) == j] for j in range(k)
            ]
            centres = [
                tuple(sum(coords) / len(cluster) for coords in zip(*cluster))
                or centres[j]
                for j, cluster in enumerate(clusters)
            ]
        used_centres = sorted({centres[predict(point)] for point in points})
        return [
            (
                *point,
                used_centres.index(centres[predict(point)]),
                *centres[predict(point)],
            )
            for point in points
        ]

    groups = make_random_groups(150)
    rows = [(group, *point) for group, points in groups.items() for point in points]
    df = literal_table(
        spark, rows, "study_id bigint, price_level double, interest double"
    )
    result_df = cluster_from_quantiles(df, "study_id", LEVEL_SPACE).drop(
        "regime", "n_rounds"
    )
    assert_rows(
        result_df,
        [
            (group, *row)
            for group, points in groups.items()
            for row in fit_reference(points)
        ],
    )


def test_seeded_kmeans_clusters_each_group_independently(spark):
    rows = [
        (group, *point, 1)
        for group, points in make_random_groups(150).items()
        for point in points
    ]
    df = literal_table(
        spark,
        rows,
        "run_id bigint, avg_close_price double, interest double, weight bigint",
    )
    full_result = cluster_from_seed(df, "run_id", PRICE_SPACE).collect()
    assert_valid_group_clusters(full_result, "run_id", PRICE_SPACE.features)
    subset_df = cluster_from_seed(df.filter("run_id IN (7, 99)"), "run_id", PRICE_SPACE)
    assert_rows(subset_df, [row for row in full_result if row.run_id in (7, 99)])


def test_distributed_fit_matches_single_task_labels_and_iterations(spark):
    rng = random.Random(5)
    rows = [
        (run, rng.gauss(9 * (n % 4), 2), rng.gauss(0, 2), 1 + n % 3)
        for run in (1, 2)
        for n in range(150)
    ]
    rows += [(3, float(n % 3), 0.0, 1) for n in range(60)] + [
        (4, float(n), 0.0, 1) for n in range(5)
    ]
    df = literal_table(
        spark,
        rows,
        "run_id bigint, avg_close_price double, interest double, weight bigint",
    )
    distributed_rows = cluster_from_seed(
        df, "run_id", PRICE_SPACE, points_per_row=40
    ).collect()
    assert_rows(distributed_rows, cluster_from_seed(df, "run_id", PRICE_SPACE))
    assert_valid_group_clusters(
        [row for row in distributed_rows for _ in range(row.weight)],
        "run_id",
        PRICE_SPACE.features,
    )


def test_empty_cluster_is_reseeded_with_farthest_point():
    groups, _ = lloyd.deduplicate_points(
        np.array([[0.0], [1.0], [10.0]]), np.ones(3), np.zeros(3, dtype=int)
    )
    fit = lloyd.init_fits(1, 3, 1)
    fit["centres"] = [[[0.0], [10.0], [99.0]]]
    assert lloyd.update_fits(fit, lloyd.summarise(groups, fit["centres"], 1))[
        "centres"
    ].ravel().tolist() == [0, 10, 1]


def test_model_with_too_few_clusters_is_reseeded(spark):
    rows = [
        (price, 0.0, weight)
        for price, weight in [(0.0, 3), (4.0, 1), (100.0, 1), (1000.0, 1)]
    ]
    points_df = literal_table(
        spark, rows, "avg_close_price double, interest double, weight bigint"
    )
    reseeded_model = reseed_empty_clusters(
        RegimeModel(((1.0, 0.0), (1e9, 0.0)), 1), points_df, PRICE_SPACE, 3
    )
    assert reseeded_model.centres == ((1.0, 0.0), (100.0, 0.0), (1000.0, 0.0))


def test_fit_is_robust_to_leading_duplicate_points(spark):
    points = [(1.0, 1.0)] * 300 + [(1000.0 * (1 + n % 3) + n, 5.0) for n in range(30)]
    assert_good_fit(
        label_pair_regimes(make_monthly_points(spark, points)).collect(), PRICE_SPACE
    )


def test_initial_centres_are_sampled_from_all_points_for_sparse_trials(spark):
    columns = [
        "id",
        "double(id) price_level",
        "0D interest",
        "IF(id IN (5, 7777, 39999), 1, 0) rare",
    ]
    points_df = spark.range(40_000).selectExpr(*columns)
    trials = [Trial(3, 1, "rare"), Trial(4, 1, "rare")]
    fitted = fit_trials(points_df, LEVEL_SPACE, ["id"], trials)
    assert list(fitted) == trials[:1] and fitted[trials[0]].centres[:, 0].tolist() == [
        5,
        7777,
        39999,
    ]
