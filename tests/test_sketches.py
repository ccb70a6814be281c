import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from cointide.operators import sketches
from cointide.plans import prices
from cointide.plans.inputs_sql import INPUT_CTES
from tests.support import assert_rows, run_sql


def assert_ranks_are_close(estimate, closes):
    closes = np.sort(closes)
    assert estimate.n_prices == len(closes)
    for name, quantile in sketches.QUANTILES.items():
        ranks = np.flatnonzero(closes == estimate[name]) + 1
        assert np.abs(ranks - quantile * len(closes)).min() <= 0.01 * len(closes) + 1


def test_approx_quantiles_of_small_groups(spark, odd_dir):
    expected = run_sql(
        f"{INPUT_CTES} SELECT symbol, year(trade_date), list(close_price) FROM quotes GROUP BY ALL",
        odd_dir,
    )
    estimates = sorted(prices.approx_price_quantiles(spark, odd_dir).collect())
    for estimate, (symbol, year, closes) in zip(
        estimates, sorted(expected.fetchall()), strict=True
    ):
        assert (estimate.symbol, estimate.yr) == (symbol, year)
        assert_ranks_are_close(estimate, closes)


def test_approx_quantiles_of_large_group(spark):
    quotes_df = spark.range(200_000, numPartitions=7).selectExpr(
        "'A' AS symbol",
        "date'2020-01-01' AS trade_date",
        "double(id * id % 99991) AS close_price",
    )
    assert_ranks_are_close(
        sketches.compute_yearly_quantiles(quotes_df).first(),
        np.arange(200_000) ** 2 % 99991,
    )


def test_activity_estimates_are_accurate_and_reproducible_from_stored_sketches(
    spark, odd_dir, tmp_path
):
    exact_counts_sql = f"""{INPUT_CTES}
        SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, quoted_at::DATE))
        FROM (SELECT *, unnest([strftime(quoted_at, '%Y-%m'), strftime(quoted_at, '%Y'), 'all']) AS period
              FROM readable)
        GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(prices.approx_active_assets(spark, odd_dir, tmp_path).collect())
    for estimate, expected in zip(
        estimates, run_sql(exact_counts_sql, odd_dir).fetchall(), strict=True
    ):
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )
    assert_rows(
        sketches.estimate_activity_by_period(
            spark.read.parquet(f"{tmp_path}/activity_sketches")
        ),
        estimates,
    )


def test_symbol_active_in_multiple_months_is_counted_once(spark):
    quotes_df = spark.range(300_000).select(
        (col("id") % 50_000).cast("string").alias("symbol"),
        expr("make_timestamp_ntz(2020, 1 + id div 50000, 1, 0, 0, 0)").alias(
            "quoted_at"
        ),
    )
    overall_df = sketches.estimate_activity_by_period(
        sketches.build_monthly_activity_sketches(quotes_df)
    ).filter("period_label = 'all'")
    assert overall_df.first()[1:] == pytest.approx((300_000, 50_000, 300_000), rel=0.05)
