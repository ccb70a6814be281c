import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from cointide.operators.interpolation import densify, fill_with_pandas, interpolate
from cointide.plans.shares import interpolate_shares, save_profile_chart
from cointide.sources.tables import literal_table
from tests.support import assert_rows


def make_grid(spark, series, span):
    rows = [(name, x, y) for name, points in enumerate(series) for x, y in points]
    return densify(
        literal_table(spark, rows, "name int, x int, y double"),
        ["name"],
        "x",
        "y",
        span,
    )


def interpolate_series(spark, series, span):
    return sorted(
        interpolate(make_grid(spark, series, span), ["name"], "x", "y").collect()
    )


def test_profile_chart_interpolates_shares_for_missing_year(spark, tmp_path):
    shares = [
        ("men", 2021, 94),
        ("men", 2023, 91),
        ("women", 2021, 6),
        ("women", 2023, 9),
    ]
    chart_df = save_profile_chart(
        spark, [(1, "gender", *share) for share in shares], tmp_path
    )
    assert_rows(
        chart_df.where("estimated").select("grp", "yr", "pct"),
        [("men", 2022, 92.5), ("women", 2022, 7.5)],
    )


def test_leading_inner_and_trailing_gaps(spark):
    rows = interpolate_series(spark, [[(1, 10.0), (4, 40.0)]], (0, 5))
    assert [row.y for row in rows] == [None, 10, 20, 30, 40, 40]
    expected_kinds = [
        "unknown",
        "observed",
        "interpolated",
        "interpolated",
        "observed",
        "carried",
    ]
    assert [row.fill_kind for row in rows] == expected_kinds


def test_ignores_points_outside_span(spark):
    rows = interpolate_series(
        spark, [[(1, 10.0), (9, 90.0)], [(0, 1.0), (9, 1.0), (9, 2.0)]], (1, 3)
    )
    assert [row.y for row in rows] == [10, 10, 10, None, None, None]


def test_duplicate_point_or_reversed_span_raises(spark):
    with pytest.raises(SparkRuntimeException, match="Repeated x 1 in series 0"):
        interpolate_series(spark, [[(1, 10.0), (1, 20.0)]], (1, 3))
    with pytest.raises(ValueError, match="ends before it starts"):
        interpolate_series(spark, [[(1, 10.0)]], (3, 1))


@settings(max_examples=5)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 12), st.none() | st.floats(-100, 100), min_size=1
        ),
        min_size=20,
    )
)
def test_interpolation_matches_pandas(spark, series):
    expected = [
        (name, x, None if math.isnan(y) else y)
        for name, points in enumerate(series)
        for x, y in pd.Series(points, dtype=float)
        .reindex(range(2, 11))
        .interpolate()
        .items()
    ]
    assert_rows(
        [
            row[:3]
            for row in interpolate_series(
                spark, [points.items() for points in series], (2, 10)
            )
        ],
        expected,
    )


def test_custom_fill_can_change_row_count(spark):
    grid_df = make_grid(spark, [[(2, 5.0)]], (1, 3))
    result_df = fill_with_pandas(
        grid_df, ["name"], "x", "y", lambda values: values.reindex(range(0, 4)).bfill()
    )
    assert_rows(result_df, [(0, 0, 5.0), (0, 1, 5.0), (0, 2, 5.0), (0, 3, None)])


def test_reports_rejected_series(spark, odd_dir, tmp_path):
    interpolate_shares(spark, odd_dir, tmp_path)
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_share_series").select(
        "panel_id", "grp", "first_repeated_yr"
    )
    assert_rows(
        rejected_df,
        [(2, "women", 2021), (3, "men", 2022), (3, "women", 2019), (4, "women", 2023)],
    )
