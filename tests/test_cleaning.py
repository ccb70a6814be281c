"""Tests for cleaning and alignment against hand-computed results. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from cointide.models.regimes import build_pair_points
from cointide.operators import columns, reports
from cointide.operators.interest import parse_interest_rows
from cointide.operators.prices import clean_quotes
from cointide.plans.quality import quarantine_prices
from cointide.settings import FILE_STUDY
from cointide.sources.tables import literal_table, read_table
from tests.support import assert_rows, raw_interest, raw_prices

CLOSES = [
    ("2030-01-01", "10"),
    ("2030-01-01", "10.0"),
    ("2030-01-15", "20"),
    ("2030-01-15 23:59:59", "20"),
    ("2030-01-31", "50"),
    ("2030-02-10", "40"),
    ("2030-02-30", "1"),
    ("2030-02-11", "n/a"),
    ("2030-02-12", "NaN"),
    ("2031-01-02", "0"),
    ("2032-01-01", "0"),
]
INTEREST = [("2030-01", "<1"), ("2030-02", "100"), ("2030-03", "<10"), ("2030-13", "5")]


@pytest.fixture
def quotes(spark):
    return clean_quotes(raw_prices(spark, *[("A", *close) for close in CLOSES]))


@pytest.fixture
def interest(spark):
    return parse_interest_rows(raw_interest(spark, *[("t", *row) for row in INTEREST]))


def test_deduplicates_after_parsing_and_before_date_truncation(quotes):
    expected = [
        (datetime(2030, 1, 1), 10.0),
        (datetime(2030, 1, 15), 20.0),
        (datetime(2030, 1, 15, 23, 59, 59), 20.0),
        (datetime(2030, 1, 31), 50.0),
        (datetime(2030, 2, 10), 40.0),
        (datetime(2031, 1, 2), 0.0),
        (datetime(2032, 1, 1), 0.0),
    ]
    assert_rows(quotes.select("quoted_at", "close_price"), expected)


def test_clean_quotes_is_idempotent(spark, odd_dir):
    cleaned = clean_quotes(read_table(spark, odd_dir, "price_rows"))
    as_text = cleaned.selectExpr(
        "symbol", "string(quoted_at) AS date_text", "string(close_price) AS close_text"
    )
    assert_rows(clean_quotes(as_text), cleaned)


def test_annual_chart_uses_only_january_1_and_log_of_zero_is_null(quotes):
    assert_rows(
        reports.build_annual_price_chart(quotes).select("yr", "log10_price"),
        [(2030, 1.0), (2032, None)],
    )


def test_interest_keeps_unparseable_rows(interest):
    expected = [
        (date(2030, 1, 1), 0.0),
        (date(2030, 2, 1), 100.0),
        (date(2030, 3, 1), None),
        (None, 5.0),
    ]
    assert_rows(interest.select("month_start", "interest"), expected)


def test_monthly_price_uses_mean_or_first_day_close(quotes, interest):
    expected_means = [(date(2030, 1, 1), 25.0, 0.0), (date(2030, 2, 1), 40.0, 100.0)]
    assert_rows(build_pair_points(quotes, interest, "A", "t"), expected_means)
    assert_rows(
        build_pair_points(quotes, interest, "A", "t", FILE_STUDY),
        [(date(2030, 1, 1), 10.0, 0.0)],
    )
    assert_rows(build_pair_points(quotes, interest, "a", "t"), [])


def test_union_of_quarantined_and_valid_rows_equals_input(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "price_rows")
    quarantine_prices(spark, odd_dir, tmp_path)
    quarantined, valid = (
        spark.read.parquet(f"{tmp_path}/{name}_prices")
        for name in ("quarantined", "readable")
    )
    assert_rows(quarantined.select(*raw.columns).union(valid.select(*raw.columns)), raw)
    assert valid.filter(
        col("close_price").isNull() | col("quoted_at").isNull()
    ).isEmpty()


def test_columns_are_renamed_by_position(spark):
    export = literal_table(
        spark,
        [("2030-01", "5", "x")],
        "`Mês` string, `a.b: (Land)` string, note string",
    )
    assert columns.rename_by_position(export, ["period", "value"]).columns == [
        "period",
        "value",
        "note",
    ]
    with pytest.raises(ValueError, match="at least 4"):
        columns.rename_by_position(export, list("abcd"))
