"""Tests for column expressions. The malformed strings are synthetic."""

import csv
import io
import math
import random
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cointide.functions import csv_text, dates, parsing, paths, stats
from cointide.functions.labels import regime_name
from cointide.sources.tables import literal_table
from tests.odd_tables import BAD_NUMBERS, BAD_TIMES


def apply(spark, column_fn, values, dtype="string"):
    return [
        row[0]
        for row in literal_table(spark, zip(values), f"value {dtype}")
        .select(column_fn("value"))
        .collect()
    ]


def assert_parses(spark, column_fn, expected, dtype="string"):
    assert dict(zip(expected, apply(spark, column_fn, expected, dtype))) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_and_numbers_are_parsed_strictly(spark, spark_setting, ansi):
    spark_setting("spark.sql.ansi.enabled", ansi)
    timestamps = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2030-01-15 23:59:59": datetime(2030, 1, 15, 23, 59, 59),
        "2018-11-04T00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    numbers = {
        "7": 7.0,
        "7.": 7.0,
        " .5": 0.5,
        "+2.4E-06": 2.4e-6,
        "-3": -3.0,
        "1e-999": 0.0,
    }
    assert_parses(spark, parsing.parse_time, timestamps | dict.fromkeys(BAD_TIMES))
    assert_parses(spark, parsing.parse_number, numbers | dict.fromkeys(BAD_NUMBERS))


def test_parse_time_accepts_custom_format(spark):
    expected = {
        "03/17/2030": datetime(2030, 3, 17),
        "11/04/2018": datetime(2018, 11, 4),
        "17/03/2030": None,
        "": None,
    }
    assert_parses(spark, lambda text: parsing.parse_time(text, "MM/dd/yyyy"), expected)


def test_parse_number_normalises_negative_zero(spark):
    assert math.copysign(1, apply(spark, parsing.parse_number, ["-0"])[0]) == 1


@settings(max_examples=15)
@given(st.lists(st.text("0123456789+-.eE dx,", max_size=7), min_size=100, max_size=200))
def test_parse_number_matches_python_float(spark, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert apply(spark, parsing.parse_number, texts) == [
        parse_finite_float(text) for text in texts
    ]


def test_parse_number_does_not_truncate_long_input(spark):
    assert apply(
        spark, parsing.parse_number, ["0" * 100_000 + "1", "0" * 100_000 + "d"]
    ) == [1.0, None]


def test_parses_months_and_interest(spark):
    months = {
        " 2030-01": date(2030, 1, 1),
        "2030-13": None,
        "2030-1": None,
        "2030-01-01": None,
        "mar/23": None,
    }
    assert_parses(spark, parsing.parse_month, months)
    assert_parses(
        spark,
        parsing.parse_interest,
        {" <1": 0.0, "100": 100.0, "-1": -1.0, "<10": None, "12%": None},
    )


def test_parses_money_and_percentages(spark):
    amounts = {
        "$4.27M": 4_270_000.0,
        " $3B": 3e9,
        "$1.5K": 1500.0,
        "$12": 12.0,
        "$--": None,
        "$1m": None,
        "K": None,
    }
    assert_parses(spark, parsing.parse_money, amounts)
    assert_parses(
        spark,
        parsing.parse_percentage,
        {"+3.08%": 3.08, "-4.5% ": -4.5, "0%": 0.0, "5": None, "%": None},
    )


def test_date_keys_ignore_time_zone(spark):
    timestamp = datetime(2030, 12, 31, 23, 59, 59)
    assert_parses(spark, dates.day_of, {timestamp: date(2030, 12, 31)}, "timestamp_ntz")
    assert_parses(
        spark, dates.month_of, {timestamp: date(2030, 12, 1)}, "timestamp_ntz"
    )
    assert_parses(
        spark,
        dates.month_label,
        {timestamp: "2030-12", datetime(987, 3, 1): "0987-03"},
        "timestamp_ntz",
    )


def test_rounds_to_single_precision(spark):
    assert_parses(spark, parsing.single_precision, {54321.37: 54321.37109375}, "double")


def test_regime_name_is_null_for_unknown_clusters(spark):
    assert_parses(
        spark,
        regime_name,
        {0: "low", 3: "euphoria", 4: None, -1: None, None: None},
        "int",
    )


def test_extracts_parent_directories_and_file_stem(spark):
    assert_parses(
        spark, paths.enclosing_folders, {"a/b c/d.csv": ["a", "a/b c"], "d.csv": []}
    )
    assert_parses(
        spark, paths.file_stem, {"a.csv/Coin 2.0.csv": "Coin 2.0", "x.csv.csv": "x.csv"}
    )


@settings(max_examples=15)
@given(
    st.lists(
        st.lists(st.text('ab ,"é\\', max_size=5), min_size=2, max_size=6),
        min_size=30,
        max_size=60,
    )
)
def test_fields_round_trip_through_standard_csv_quoting(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply(spark, csv_text.header_names, re.findall("(.*)\r\n", buffer.getvalue()))
        == records
    )


def test_mean_is_order_independent_and_exact_for_constants(spark):
    rng = random.Random(1)
    prices = [rng.uniform(1, 100) for _ in range(31)]
    rows = [
        (f"shuffled {n}", price)
        for n in range(30)
        for price in rng.sample(prices, len(prices))
    ]
    rows += [(f"pegged {n}", 0.1) for n in range(1, 32) for _ in range(n)] + [
        ("huge", 1e305),
        ("none", None),
    ]
    df = literal_table(spark, rows, "series string, price double").repartition(5)
    means = {row[1] for row in df.groupBy("series").agg(stats.mean("price")).collect()}
    assert (
        list(means - {0.1, 1e305, None}) == [pytest.approx(sum(prices) / 31)]
        and len(means) == 4
    )


def test_undefined_statistics_are_null(spark):
    series = {
        "line": [(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (9.0, None)],
        "two pairs": [(1.0, 1.0), (2.0, 3.0), (3.0, None)],
        "constant y": [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (None, 5.0)],
        "constant x": [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)],
    }
    rows = [(name, *point) for name, points in series.items() for point in points]
    df = literal_table(spark, rows, "name string, x double, y double")
    actual = (
        df.groupBy("name")
        .agg(F.round(stats.pearson("x", "y"), 9), F.round(stats.slope("y", "x"), 9))
        .collect()
    )
    expected = {
        "line": (1.0, 2.0),
        "two pairs": (None, 2.0),
        "constant y": (None, 0.0),
        "constant x": (None, None),
    }
    assert {row[0]: row[1:] for row in actual} == expected
