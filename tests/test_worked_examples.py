"""Test each job against hand-calculated results, using small synthetic inputs with ties, gaps and nulls."""

import math
import statistics
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cointide.cli import JOBS
from cointide.settings import MARKET_TERM, TARGET_SYMBOL
from tests.support import assert_rows, interest_row, price_row, write_tables

LOAD = [datetime(2031, 1, day) for day in range(1, 5)]
NEW_YEAR = date(2030, 1, 1)


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function that runs a job on them."""

    def write_inputs(**rows_by_table):
        data_dir = write_tables(tmp_path, **rows_by_table)
        return lambda job_name, **settings: JOBS[job_name](spark, data_dir, **settings)

    return write_inputs


def day(n: int) -> date:
    """Return the date of day ``n``, where day 1 is 1 January 2030."""
    return NEW_YEAR + timedelta(n - 1)


def month(n: int) -> date:
    """Return the first day of month ``n``, where month 1 is January 2030."""
    return date(2030 + (n - 1) // 12, (n - 1) % 12 + 1, 1)


def daily(symbol: str, closes: dict[int, object]) -> list[tuple]:
    return [price_row(symbol, str(day(n)), str(close)) for n, close in closes.items()]


def monthly(symbol: str, closes: dict[int, object]) -> list[tuple]:
    return [price_row(symbol, str(month(n)), str(close)) for n, close in closes.items()]


def make_interest_rows(term: str, values: dict[int, object]) -> list[tuple]:
    return [
        interest_row(term, f"{month(n):%Y-%m}", str(value))
        for n, value in values.items()
    ]


def index_from_one(*values: object) -> dict[int, object]:
    return dict(enumerate(values, 1))


def make_price_bar(
    timestamp: str, ohlcv: str, currency: str | None = "USD", load: int = 0
) -> tuple:
    """Build a raw price row. ``ohlcv`` holds the space-separated open, high, low, close and volume."""
    return ("A", timestamp, *ohlcv.split(), currency, LOAD[load])


def history(
    symbol: str | None,
    n: int,
    close: float | None,
    market_cap: float = 0.0,
    sno: int = 1,
    volume: float = 1.0,
) -> tuple:
    return (
        sno,
        "Name",
        symbol,
        datetime.fromisoformat(f"{day(n)} 23:59:59"),
        0.0,
        0.0,
        0.0,
        close,
        volume,
        market_cap,
    )


def board(rank: int, symbol: str, *raw_metrics: str | None) -> tuple:
    return (rank, "Name", symbol, 1.5, *(raw_metrics or [None] * 5), True)


def test_daily_averages_gap_detection_and_interpolation(tables):
    first_day = [
        ("2030-01-30", "1"),
        ("2030-01-30T00:00:00", "1.0"),
        ("2030-01-30 12:00:00", "1"),
        ("2030-01-30", "-8"),
    ]
    run = tables(
        price_rows=[price_row("A", *row) for row in first_day]
        + daily("A", {31: "NaN", 33: 4, 34: 0})
    )
    assert_rows(
        run("avg_price_daily"),
        [("A", day(30), 3, -2.0), ("A", day(33), 1, 4.0), ("A", day(34), 1, 0.0)],
    )
    assert_rows(run("price_gaps"), [("A", day(31), day(32), 2, 1)])
    filled = [
        (30, -2.0, False),
        (31, 0.0, True),
        (32, 2.0, True),
        (33, 4.0, False),
        (34, 0.0, False),
    ]
    assert_rows(run("fill_daily_prices"), [("A", day(n), *rest) for n, *rest in filled])


def test_monthly_price_changes_and_top_movers(tables):
    other_prices = monthly("B", {1: 8, 2: 10}) + monthly("C", {1: 2, 2: 1})
    run = tables(price_rows=monthly("a", {1: 4, 2: 5, 3: 0, 4: 7, 6: 9}) + other_prices)
    changes = [
        (1, 4.0, None, None),
        (2, 5.0, 4.0, 0.25),
        (3, 0.0, 5.0, -1.0),
        (4, 7.0, 0.0, None),
        (6, 9.0, None, None),
    ]
    assert_rows(
        run("price_change").filter("symbol = 'a'"),
        [("a", month(n), *rest) for n, *rest in changes],
    )
    movers = [
        (month(2), 1, "B", 0.25),
        (month(2), 2, "a", 0.25),
        (month(3), 1, "a", -1.0),
    ]
    assert_rows(run("top_monthly_movers", n_places=2), movers)


def test_annual_returns_use_latest_positive_price_as_of_year_start(tables):
    closes = [
        ("2027-06-01", "4"),
        ("2028-12-31", "0"),
        ("2030-01-01", "10"),
        ("2030-12-31", "99"),
    ]
    run = tables(
        price_rows=[price_row("A", *close) for close in closes]
        + daily("B", {2: 1, 300: 2})
    )
    expected = [
        ("A", 2028, date(2027, 6, 1), 4.0, None),
        ("A", 2029, date(2027, 6, 1), 4.0, 1.0),
    ]
    assert_rows(run("annual_returns"), [*expected, ("A", 2030, NEW_YEAR, 10.0, 2.5)])


def test_monthly_candles_and_price_bar_validation(tables):
    run = tables(
        price_rows=[
            make_price_bar("2030-01-05", "50 99 1 60 1000"),
            make_price_bar("2030-01-05", "3 6 2 4 10", " usd ", load=1),
            make_price_bar("2030-01-05", "7 6 2 5 20", "EUR", load=1),
            *[make_price_bar("2030-01-20", "1 0 1 0 -5")] * 2,
            make_price_bar("2030-01-31", "1 9 1 9 x", None),
        ]
    )
    assert_rows(run("monthly_candles"), [("A", month(1), 7.0, 6.0, 1.0, 0.0, 15.0, 2)])
    assert_rows(run("validate_price_bars"), [("A", 6, 1, 2, 1, 2, 2, 2)])


def test_price_revisions_start_new_version_on_value_change(tables):
    loaded_closes = [("5", 0), ("5.0", 1), ("4", 2), ("6", 2), ("5", 3), ("?", 3)]
    run = tables(
        price_rows=[
            price_row("A", "2030-01-01", close, str(LOAD[load]))
            for close, load in loaded_closes
        ]
    )
    versions = [
        (1, 5.0, LOAD[0], LOAD[2]),
        (2, 6.0, LOAD[2], LOAD[3]),
        (3, 5.0, LOAD[3], None),
    ]
    assert_rows(
        run("price_revisions"),
        [("A", datetime(2030, 1, 1), *version) for version in versions],
    )


def test_price_outliers_use_two_week_rolling_median(tables):
    run = tables(
        price_rows=daily("A", index_from_one(9, 9, 9, 27, 28, 3, 2, 0, 9))
        + daily("B", {1: 1, 8: 9, 16: 1000})
    )
    expected = [
        ("A", day(5), 28.0, 9.0, "too_high"),
        ("A", day(7), 2.0, 9.0, "too_low"),
    ]
    assert_rows(
        run("price_outliers"),
        [
            *expected,
            ("A", day(8), 0.0, 9.0, "not_positive"),
            ("B", day(1), 1.0, 5.0, "too_low"),
        ],
    )


def test_rolling_stats_skip_missing_days_and_outliers(tables):
    run = tables(price_rows=daily("A", {1: 2, 2: 4, 3: 2, 4: 0, 5: 4, 32: 3}))
    ln2 = math.log(2)
    stddev = ln2 * math.sqrt(2)
    expected = [
        (1, 2.0, None, 2.0, None),
        (2, 4.0, ln2, 3.0, None),
        (3, 2.0, -ln2, 8 / 3, stddev),
        (5, 4.0, None, 3.0, stddev),
    ]
    assert_rows(
        run("rolling_price_stats"),
        [("A", day(n), *rest) for n, *rest in [*expected, (32, 3.0, None, 3.0, None)]],
    )


def test_max_drawdown_breaks_ties_by_earliest_date(tables):
    run = tables(
        price_rows=daily("A", index_from_one(8, 8, 4, 6, 8, 4))
        + daily("B", index_from_one(1, 1, 2))
        + daily("C", index_from_one(4, 3))
    )
    expected = [
        ("A", 0.5, day(1), day(3), day(5)),
        ("B", 0.0, None, None, None),
        ("C", 0.25, day(1), day(2), None),
    ]
    assert_rows(run("max_drawdown"), expected)


def test_betas_and_correlations_require_thirty_overlapping_days(tables):
    target_closes = {n: 1 + n % 2 / 2 for n in range(1, 32)}
    closes = {
        TARGET_SYMBOL: target_closes,
        "A": {n: close**-2 for n, close in target_closes.items()},
        "FLAT": dict.fromkeys(target_closes, 1),
        "SHORT": dict(list(target_closes.items())[1:]),
    }
    leaderboard = [board(rank, symbol) for rank, symbol in enumerate([*closes, "A"], 1)]
    run = tables(
        price_rows=[row for symbol in closes for row in daily(symbol, closes[symbol])],
        leaderboard=leaderboard,
    )
    assert_rows(run("beta_to_target"), [("A", 30, -2.0, -1.0), ("FLAT", 30, 0.0, None)])
    pairs = [
        ("A", "FLAT", 30, None),
        ("A", TARGET_SYMBOL, 30, -1.0),
        ("FLAT", TARGET_SYMBOL, 30, None),
    ]
    assert_rows(run("top_asset_correlations"), pairs)


@pytest.mark.parametrize(
    ("first_day", "unshared"), [(1, []), (270, []), (270, range(20, 50))]
)
def test_correlations_are_numerically_stable_for_near_constant_returns(
    tables, first_day, unshared
):
    a = {
        n: round(1.0002**n * (1 + n % 2 / 2 if n in unshared else 1), 8)
        for n in range(200)
    }
    b = {n: round(1.5 * 1.0003**n, 8) for n in range(200) if n not in unshared}
    rows = [
        row
        for symbol, closes in (("A", a), ("B", b))
        for row in daily(symbol, {first_day + n: closes[n] for n in closes})
    ]
    actual = tables(price_rows=rows, leaderboard=[board(1, "A"), board(2, "B")])(
        "top_asset_correlations"
    ).first()
    returns = [
        [math.log(closes[n] / closes[n - 1]) for n in b if n - 1 in b]
        for closes in (a, b)
    ]
    assert actual.n_days == len(returns[0]) and actual.correlation == pytest.approx(
        np.corrcoef(returns)[0, 1], abs=1e-10
    )


def test_coin_history_is_cleaned_merged_and_compared_with_feed(tables):
    valid_rows = [
        history("A", 1, 3.0, 7.0, sno=2),
        history("A", 32, 6.0, volume=math.nan),
        history("A", 33, 12.0, -1.0),
    ]
    dropped_rows = [
        history("A", 1, 9.0, 9.0),
        history("A", 1, 2.0, 9.0, sno=2),
        history("A", 1, 3.0, sno=2),
    ]
    dropped_rows += [
        history("A", 1, math.nan, sno=3),
        history(None, 1, 1.0),
        history("A", 5, None),
    ]
    run = tables(
        coin_history=valid_rows + dropped_rows,
        price_rows=daily("A", {1: 0, 32: 10, 60: 100}),
    )
    assert_rows(
        run("clean_history"),
        [
            ("A", day(1), 3.0, 1.0, 7.0),
            ("A", day(32), 6.0, None, None),
            ("A", day(33), 12.0, 1.0, None),
        ],
    )
    merged = [
        (1, "both", 0.0, None),
        (32, "both", 10.0, 0.6),
        (33, "history", 12.0, None),
        (60, "feed", 100.0, None),
    ]
    assert_rows(
        run("merge_price_sources"), [("A", day(n), *rest) for n, *rest in merged]
    )
    feed_rows = [
        ("feed", "A", month(1), 0.0, None, None),
        ("feed", "A", month(2), 10.0, 1.0, 100.0),
    ]
    history_rows = [
        ("history", "A", month(1), 3.0, math.log10(3), 100.0),
        ("history", "A", month(2), 9.0, math.log10(9), 300.0),
    ]
    assert_rows(
        run("compare_assets"),
        [*feed_rows, ("feed", "A", month(3), 100.0, 2.0, 1000.0), *history_rows],
    )


def test_market_index_weights_by_previous_day_market_cap_and_skips_empty_days(tables):
    rows = [
        history("A", 1, 1.0, 30.0),
        history("A", 2, 2.0),
        history("A", 3, 9.0),
        history("B", 1, 4.0, 10.0),
    ]
    rows += [
        history("B", 2, 4.0, 999.0),
        history("B", 3, 0.0),
        history("B", 365, 4.0, 5.0),
        history("B", 366, 2.0),
    ]
    assert_rows(
        tables(coin_history=rows)("market_index"),
        [(day(2), 2, 1.75, 175.0, 0.75), (day(366), 1, 0.5, 87.5, 1.0)],
    )


def test_clean_leaderboard_parses_amounts_and_percentages(tables):
    rows = [
        board(1, "A", " $4.27M", "$3", "0%", "+3.08%", "-4.5%"),
        board(2, "a", "$1.5b", "$--", "-", "3", None),
    ]
    run = tables(leaderboard=rows, price_rows=daily("A", {1: 0}) + daily("a", {1: "?"}))
    assert_rows(
        run("clean_leaderboard"),
        [
            (1, "A", 1.5, 4.27e6, 3.0, 0.0, 3.08, -4.5, True),
            (2, "a", 1.5, *[None] * 5, False),
        ],
    )


def test_interest_export_validation(tables):
    invalid_export = [
        ("2030-01", "<1"),
        ("2030-01", "101"),
        ("2030-04", "<10"),
        ("2030-13", "-1"),
    ]
    rows = (
        [interest_row("bad", *row) for row in invalid_export]
        + make_interest_rows("good", {1: "<1", 2: 100})
        + [interest_row("none", None, None)]
    )
    expected = [
        ("bad", LOAD[0], 4, 1, 1, 1, 2, 1, 2, 101.0, False),
        ("good", LOAD[0], 2, 0, 0, 1, 0, 0, 0, 100.0, True),
    ]
    assert_rows(
        tables(search_interest=rows)("validate_interest_exports"),
        [*expected, ("none", LOAD[0], 1, 1, 1, 0, 0, 0, 0, None, False)],
    )


def test_share_totals_report_first_failed_check(tables):
    cases = {
        ("ok", 2, 102.0): [("m", 60.0), ("m", 60.0), ("w", 42.0), (None, 5.0)],
        ("off_total", 1, 97.5): [("m", 97.5)],
        ("out_of_range", 2, 100.0): [("m", 101.0), ("w", -1.0)],
        ("incomplete", 1, None): [("m", math.nan), ("m", None)],
        ("conflict", 1, 101.0): [("m", 101.0), ("m", None)],
    }
    rows = [
        (panel, "gender", grp, 2021, pct)
        for panel, shares in enumerate(cases.values())
        for grp, pct in shares
    ]
    expected = [
        (panel, "gender", 2021, n_groups, total, status)
        for panel, (status, n_groups, total) in enumerate(cases)
    ]
    assert_rows(tables(investor_shares=rows)("validate_share_totals"), expected)


def test_share_shift_interpolation_backtest_and_yearly_profile(tables):
    shares_by_panel = {
        1: [(2021, 10.0), (2022, 13.0), (2023, 20.0), (2023, 20.0)],
        2: [(2020, 0.0), (2021, 30.0), (2023, 30.0)],
    }
    run = tables(
        investor_shares=[
            (panel, "t", "g", *row)
            for panel, shares in shares_by_panel.items()
            for row in shares
        ],
        price_rows=[
            price_row(TARGET_SYMBOL, *row)
            for row in [("2021-01-01", "1"), ("2021-01-02", "3"), ("2021-02-01", "8")]
        ],
        search_interest=[
            interest_row(MARKET_TERM, "2022-05", "40"),
            interest_row(MARKET_TERM, "2022-06", "<1"),
        ],
    )
    assert_rows(run("profile_share_shift"), [("t", "g", 2, 20.0, 25.0, 5.0, 1)])
    assert_rows(
        run("interpolation_backtest"), [("t", 2, 1, 2.0, 2.0), ("t", 3, 1, 20.0, 20.0)]
    )
    yearly_rows = [
        (2020, 1, 0.0, None, None),
        (2021, 2, 20.0, 5.0, None),
        (2022, 2, 21.5, None, 20.0),
    ]
    yearly_rows += [(year, 2, 25.0, None, None) for year in (2023, 2024)]
    assert_rows(run("yearly_market_profile"), [("t", "g", *row) for row in yearly_rows])


def test_price_interest_join_keeps_duplicates_and_null_interest_and_reports_dropped_rows(
    tables,
):
    run = tables(
        studies=[(1, "A", "t"), (2, "a", "t ")],
        price_rows=daily("A", {1: 0.1, 2: 3.9, 40: 5, 60: "?", 91: 7})
        + daily("A", {1: ".10"}),
        search_interest=make_interest_rows("t", {1: "<1", 2: 20, 3: 30, 4: "?"})
        + make_interest_rows("t", {1: 9})
        + [interest_row("t", "?", "1")],
    )
    joined = [(1, 2.0, 0.0), (1, 2.0, 9.0), (2, 5.0, 20.0), (4, 7.0, None)]
    assert_rows(
        run("price_interest_join"),
        [(1, "A", "t", month(n), *rest) for n, *rest in joined],
    )
    first_days = [
        (1, 0.10000000149011612, 0.0),
        (1, 0.10000000149011612, 9.0),
        (4, 7.0, None),
    ]
    assert_rows(
        run("price_interest_first_day"),
        [(1, month(n), *rest) for n, *rest in first_days],
    )
    assert_rows(
        run("study_coverage"),
        [(1, 3, 3, 2, month(1), month(2), 1), (2, 0, 0, 0, None, None, 0)],
    )
    counts = {
        "prices_read": 6,
        "prices_readable": 5,
        "prices_distinct": 4,
        "prices_annual": 1,
        "price_months": 3,
    }
    assert_rows(
        run("stage_row_counts"),
        (counts | {"interest_read": 6, "joined": 4, "joined_complete": 3}).items(),
    )


def test_study_correlations_peaks_and_regression(tables):
    run = tables(
        studies=[(1, "A", "t"), (2, "FLAT", "t")],
        price_rows=monthly("A", {1: 1, 2: 10, 3: 10, 4: 1, 14: 1})
        + monthly("FLAT", {1: 10, 2: 10, 3: 10}),
        search_interest=make_interest_rows(
            "t", {1: 3, 2: 2, 3: 3, 4: 1, 14: 1, 20: 99}
        ),
    )
    # Mean-centred interest is (1, 0, 1, -1, -1). Price, log price and price rank are all linear in (0, 1, 1, 0, 0).
    level_corr = 1 / math.sqrt(4 * 1.2)
    change_corr = statistics.correlation([2, 3, 1], [9, 0, -0.9])
    assert_rows(
        run("price_interest_corr"),
        [
            (1, "A", "t", 5, level_corr, 3, change_corr),
            (2, "FLAT", "t", 3, None, 2, None),
        ],
    )
    assert_rows(run("interest_rank_corr"), [(1, 5, level_corr), (2, 3, None)])
    assert_rows(
        run("interest_price_regression"),
        [(1, 5, 0.25, -0.1, level_corr**2), (2, 3, 0.0, 1.0, None)],
    )
    assert_rows(
        run("peak_alignment"),
        [(1, month(2), 10.0, month(1), 3.0, 1), (2, month(1), 10.0, month(1), 3.0, 0)],
    )
    windows = [
        (1, 1, None),
        (2, 2, None),
        (3, 3, -0.5),
        (4, 4, 1 / math.sqrt(11)),
        (14, 3, 1.0),
    ]
    assert_rows(
        run("rolling_interest_corr").filter("study_id = 1"),
        [(1, month(n), *rest) for n, *rest in windows],
    )


def test_lead_lag_detects_interest_leading_by_one_month(tables):
    run = tables(
        studies=[(1, "A", "t")],
        price_rows=monthly("A", index_from_one(1, 2, 6, 24)),
        search_interest=make_interest_rows("t", index_from_one(10, 20, 30, 10)),
    )
    assert_rows(run("interest_lead_lag"), [(1, 1, 3, 1.0), (1, 0, 3, -0.5)])


def test_interest_spikes_require_six_month_baseline_and_positive_price(tables):
    run = tables(
        studies=[(1, "A", "t"), (2, "A", "gap")],
        price_rows=monthly("A", {7: 4, 8: 2, 9: 0, 11: 5}),
        search_interest=make_interest_rows("t", index_from_one(*[5] * 6, 10, 12, 90))
        + make_interest_rows("gap", dict.fromkeys(range(2, 7), 1) | {7: 50}),
    )
    assert_rows(
        run("interest_spike_returns"),
        [(1, month(7), 10.0, 5.0, 0.5, None), (1, month(8), 12.0, 35 / 6, 0.0, 2.5)],
    )


def test_cluster_sizes_are_ordered_by_cluster(tables):
    run = tables(
        studies=[(study_id, "A", "t") for study_id in (3, 1, 2)],
        price_rows=monthly("A", index_from_one(9, 1, 1)),
        search_interest=make_interest_rows("t", index_from_one(5, 5, 5)),
    )
    assert run("ordered_cluster_sizes").collect() == [
        (1, 0, 2),
        (2, 0, 2),
        (3, 0, 2),
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
    ]


def test_older_exports_are_rescaled_on_overlapping_months_or_dropped(tables):
    exports = [{9: 50}, {2: "<1", 7: 9}, {1: 10, 2: 20, 3: 30}, {2: 50, 3: 50, 4: "?"}]
    rows = [
        interest_row("t", f"{month(n):%Y-%m}", str(value), str(exported_at))
        for exported_at, values in zip(LOAD, exports)
        for n, value in [*values.items(), (min(values), -1)]
    ]
    expected = [
        (1, 1, 20.0, 20.0, 20.0),
        (2, 2, 45.0, 40.0, 50.0),
        (3, 2, 55.0, 50.0, 60.0),
    ]
    rescaled_df = tables(search_interest=rows)("rescale_interest_exports")
    assert_rows(rescaled_df, [("t", month(n), *rest) for n, *rest in expected])


def test_significance_tests_deduplicate_studies_by_symbol_and_term(tables):
    run = tables(
        studies=[
            (1, "A", "line"),
            (2, "A", "line"),
            (3, "A", "loose"),
            (4, "A", "flat"),
        ],
        price_rows=monthly("A", index_from_one(1, 2, 6, 24)),
        search_interest=[
            *make_interest_rows("line", index_from_one(9, 1, 2, 3)),
            *make_interest_rows("loose", index_from_one(9, 2, 3, 1)),
            *make_interest_rows("flat", index_from_one(9, 5, 5, 5)),
        ],
    )
    linear_row, weak_row = sorted(run("significant_correlations").collect())
    assert linear_row == (
        "A",
        "line",
        3,
        pytest.approx(1),
        pytest.approx(0, abs=1e-7),
        pytest.approx(0, abs=1e-7),
        True,
    )
    assert_rows([weak_row], [("A", "loose", 3, -0.5, 2 / 3, 2 / 3, False)])
