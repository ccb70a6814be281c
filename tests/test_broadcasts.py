"""Test that tables that grow with the input are never broadcast, regardless of Spark's size estimates."""

import re

import pytest

from cointide.cli import JOBS
from cointide.operators.joins import salted_join
from cointide.plans.files import recover_dates
from tests.support import interest_row, price_row, write_tables, write_tree

MONTHS = range(1, 7)


@pytest.fixture
def inner_joins_of(spark, spark_setting, capsys, monkeypatch):
    """Return a function that collects the inner join strategies used by a job's result, checkpoints and writes."""
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "1000t")
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def print_plan(df):
        df.explain()
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(print_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(print_plan(df))))

    def get_join_strategies(job, *args, **kwargs):
        print_plan(job(*args, **kwargs))
        return set(re.findall(r"(\w+Join) .*, Inner", capsys.readouterr().out))

    return get_join_strategies


@pytest.fixture
def study_dir(spark, tmp_path):
    """Create a data directory with one study and synthetic price and search interest data."""
    return write_tables(
        tmp_path,
        price_rows=[
            price_row("A", f"2020-0{month}-01", str(1 + month % 4)) for month in MONTHS
        ],
        search_interest=[
            interest_row("t", f"2020-0{month}", str(10 * month)) for month in MONTHS
        ],
        studies=[(1, "A", "t")],
    )


def test_salted_join_broadcasts_only_when_allowed(spark, inner_joins_of):
    facts = spark.range(20).selectExpr("id", "id % 4 AS key")
    lookup = spark.range(4).toDF("key")
    assert inner_joins_of(salted_join, facts, lookup, ["key"], ["id"]) == {
        "SortMergeJoin"
    }
    assert inner_joins_of(
        salted_join, facts, lookup, ["key"], ["id"], may_broadcast=True
    ) == {"BroadcastHashJoin"}


def test_price_file_lines_are_not_broadcast(spark, tmp_path, inner_joins_of):
    # The quotes are synthetic test data.
    root = write_tree(tmp_path, {"a.csv": "Date,Close\n13/02/2021,1\n01/02/2021,2\n"})
    assert inner_joins_of(recover_dates, spark, root) == {"SortMergeJoin"}


@pytest.mark.parametrize(
    "name",
    [
        "predict_price_direction",
        "rescale_interest_exports",
        "stage_row_counts",
        "feature_vectors",
        "choose_regime_count",
        "study_cluster_sizes",
        "study_cluster_profiles",
        "export_study_csv",
        "interest_rank_corr",
        "unscaled_clusters",
        "pooled_centres",
        "described_regimes",
        "ordered_cluster_sizes",
        "pooled_regimes",
        "study_months_preview",
        "regime_holdout",
        "regime_spells",
        "regime_stability",
        "regime_transitions",
        "regimes_per_study",
        "rolling_interest_corr",
        "sequential_regimes",
        "study_months",
    ],
)
def test_monthly_series_and_studies_are_not_broadcast(
    spark, study_dir, inner_joins_of, name
):
    assert inner_joins_of(JOBS[name], spark, study_dir) == {"SortMergeJoin"}
