"""Tests of the physical plans and hot-key handling that keep jobs fast on large, skewed tables."""

import random
import re
import statistics

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id, xxhash64

from cointide.cli import JOBS
from cointide.operators.joins import (
    KEY_SLICES,
    broadcast_if_small,
    find_hot_keys,
    repeat_rows,
    salted_join,
)
from cointide.operators.prices import clean_quotes
from cointide.operators.quantiles import exact_median
from cointide.operators.sampling import sample_by_lowest_hash
from cointide.operators.studies import (
    join_prices_and_interest,
    join_prices_and_repeated_interest,
)
from cointide.plans.inputs import Inputs
from cointide.session import checkpoint
from cointide.sources.tables import literal_table
from tests.support import assert_rows

# Jobs that trigger no Spark actions, so the returned DataFrame's plan shows all of their work.
LAZY_JOBS = """
    annual_returns approx_price_quantiles avg_price_daily avg_price_monthly beta_to_target clean_history clean_interest
    clean_leaderboard clean_prices compare_assets fill_daily_prices interest_lead_lag interest_price_regression
    interest_rank_corr interest_spike_returns interpolation_backtest locate_run_files max_drawdown monthly_candles
    peak_alignment price_change price_gaps price_interest_corr price_interest_first_day price_interest_join
    price_outliers profile_share_shift rolling_interest_corr rolling_price_stats study_coverage top_monthly_movers
    validate_interest_exports validate_price_bars validate_share_totals window_filled_shares yearly_market_profile
""".split()


@pytest.fixture
def plan_of(capsys, spark_setting):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(Inputs(spark, sample_dir).target_points())
    assert "struct<symbol:string,date_text:string,close_text:string>" in plan
    assert "EqualTo(symbol,VRAXO)" in plan and "EqualTo(term,digital coins)" in plan
    assert "file_text" not in plan_of(JOBS["locate_run_files"](spark, sample_dir))


def test_each_text_column_is_parsed_once(spark, sample_dir, plan_of):
    assert plan_of(Inputs(spark, sample_dir).quotes()).count("RLIKE") == 2


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("clean_interest", 0),
        ("clean_prices", 1),
        ("avg_price_monthly", 2),
        ("window_filled_shares", 2),
        ("max_drawdown", 3),
    ],
)
def test_plan_has_no_redundant_shuffles(spark, sample_dir, plan_of, name, n_shuffles):
    assert plan_of(JOBS[name](spark, sample_dir)).count("Exchange") == n_shuffles


def test_top_movers_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit.*20, Partial",
        plan_of(JOBS["top_monthly_movers"](spark, sample_dir)),
    )


def test_broadcasts_only_small_tables(spark, plan_of):
    df = spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        df.join(broadcast_if_small(df, max_rows=10), "id")
    )
    assert "BroadcastHashJoin" not in plan_of(
        df.join(broadcast_if_small(df, max_rows=9), "id")
    )
    wide_df = df.withColumn("path", repeat(col("id").cast("string"), 100))
    assert "BroadcastHashJoin" not in plan_of(
        df.join(broadcast_if_small(wide_df, max_bytes=999), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id < 2500 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(80).selectExpr("id % 40 AS key", "id AS value")
    hot_keys_df = find_hot_keys(skewed_df, ["key"], min_rows=20)
    assert hot_keys_df.where("key = 0").first().n_salts > 50
    assert_rows(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how, hot_keys_df),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_key_count_does_not_grow_with_table_size(spark):
    uniform_df = spark.range(30 * KEY_SLICES).select(
        (col("id") % (3 * KEY_SLICES)).alias("key")
    )
    assert find_hot_keys(uniform_df, ["key"], min_rows=1).isEmpty()


def assert_balanced_partitions(df, n_rows):
    sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == n_rows and max(sizes) < 1.5 * n_rows / 8


@pytest.mark.parametrize(
    ("broadcast_threshold", "adaptive"), [("-1", "false"), ("100m", "true")]
)
def test_join_balances_partitions_for_skewed_symbol_and_term(
    spark, spark_setting, broadcast_threshold, adaptive
):
    spark_setting("spark.sql.adaptive.enabled", adaptive)
    spark_setting("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    key_expr = "IF(id < 100000, '0', string(id % 5000))"
    studies_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id AS study_id", f"{key_expr} AS symbol", f"{key_expr} AS term"
    )
    months_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "string(id div 4)", "make_date(2020, 1 + id % 4, 1)"
    )
    assert_balanced_partitions(
        join_prices_and_interest(
            studies_df,
            *[months_df.toDF(key, "month_start") for key in ("symbol", "term")],
        ),
        800_000,
    )


@pytest.mark.parametrize(
    ("broadcast_threshold", "value"),
    [("-1", "5D"), ("-1", "double(id)"), ("100m", "5D")],
)
def test_join_balances_partitions_for_skewed_interest_month(
    spark, spark_setting, broadcast_threshold, value
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    month_expr = "date'2020-01-01' AS month_start"
    studies_df = spark.range(50).selectExpr(
        "id AS study_id", "'A' AS symbol", "'t' AS term"
    )
    prices_df = spark.range(1).selectExpr("'A' AS symbol", month_expr)
    interest_df = spark.range(200_000).selectExpr(
        "'t' AS term", month_expr, f"{value} AS interest"
    )
    assert_balanced_partitions(
        join_prices_and_repeated_interest(
            *map(checkpoint, (studies_df, prices_df, interest_df))
        ),
        10_000_000,
    )


def test_clean_quotes_balances_skewed_symbol_and_deduplicates_before_shuffle(
    spark, spark_setting, plan_of
):
    spark_setting("spark.sql.adaptive.enabled", "false")
    seconds_expr = "IF(id % 3 = 0, 0, id)"
    time_expr = (
        f"string(timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, 0, {seconds_expr}))"
    )
    quotes_df = clean_quotes(
        spark.range(30_000).selectExpr(
            "'A' symbol", f"{time_expr} date_text", "'1' close_text"
        )
    )
    assert re.search(r"Exchange.*\n.*HashAggregate", plan_of(quotes_df))
    assert_balanced_partitions(quotes_df, 20_001)


def test_repeat_rows_balances_copies_across_partitions(spark):
    counts = [("a", 1), ("b", 100), ("c", 9999)]
    repeated_df = repeat_rows(
        literal_table(spark, counts, "name string, n bigint"), "n", step=100
    )
    assert_rows(repeated_df.groupBy("name").count(), counts)
    assert_balanced_partitions(repeated_df, 10_100)


@pytest.mark.parametrize("n_rows", [0, 3, 100_000])
def test_sample_returns_rows_with_lowest_hashes(spark, n_rows):
    df = spark.range(n_rows).withColumn("lot", xxhash64("id"))
    assert sample_by_lowest_hash(df, 50, n_rows).collect() == df.orderBy("lot").drop(
        "lot"
    ).take(50)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    groups = {
        f"size {n}": [rng.gauss(0, 9) for _ in range(n)]
        for n in (*range(1, 30), 5000, 5001)
    }
    groups["two levels"] = [0.0, 10.0] * 1000
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = literal_table(spark, rows, "name string, value double").repartition(5)
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_rows(exact_median(df, ["name"], "value", accuracy), expected)
