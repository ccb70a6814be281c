"""Incremental table updates under replays, out-of-order loads and mid-write failures."""

import dataclasses
import shutil
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from cointide.operators.incremental import (
    CurrentCloses,
    CurrentInterest,
    MonthlyPrices,
    QuoteLog,
    split_into_time_batches,
)
from cointide.operators.prices import clean_quotes, monthly_means
from cointide.plans.upkeep import refresh_monthly_prices, upsert_prices
from cointide.sources.storage import HadoopPath
from cointide.sources.stored_tables import MergeTable, StoredTable
from cointide.sources.tables import read_table
from tests.support import (
    Stop,
    assert_rows,
    list_data_files,
    price_row,
    raw_interest,
    raw_prices,
    inject_failure,
    write_tables,
)

JANUARY = date(2030, 1, 1)
FEBRUARY = date(2030, 2, 1)
FIRST_LOAD = [
    ("A", "2030-01-01", "1", "2030-03-01"),
    ("A", "2030-02-01", "2", "2030-03-01"),
]
FIRST_LOAD += [("B", "2030-02-01", "9", "2030-03-01")]
SECOND_LOAD = [("A", "2030-02-01", close, "2030-03-02") for close in ("0", "1", "oops")]
SECOND_LOAD += [("C", "2030-02-05", "5", "2030-03-02")]
EXPECTED_MERGED_CLOSES = [
    ("A", datetime(2030, 1, 1), 1.0, datetime(2030, 3, 1), datetime(2030, 3, 1)),
    ("A", datetime(2030, 2, 1), 1.0, datetime(2030, 3, 2), datetime(2030, 3, 1)),
    ("B", datetime(2030, 2, 1), 9.0, datetime(2030, 3, 1), datetime(2030, 3, 1)),
    ("C", datetime(2030, 2, 5), 5.0, datetime(2030, 3, 2), datetime(2030, 3, 2)),
]


def test_time_batches_are_ordered_and_contain_each_row_once(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "price_rows")
    batches = [
        batch.collect() for batch in split_into_time_batches(raw_df, "loaded_at", 4)
    ]
    assert_rows([row for batch in batches for row in batch], raw_df)
    spans = [
        (min(row.loaded_at for row in batch), max(row.loaded_at for row in batch))
        for batch in batches
    ]
    assert len(spans) == 4 and all(
        earlier[1] < later[0] for earlier, later in zip(spans, spans[1:])
    )


def test_merge_appends_only_batch_rows_without_rewriting_files(spark, tmp_path):
    closes = CurrentCloses(spark, tmp_path)
    closes.apply(raw_prices(spark, *FIRST_LOAD))
    files_before = list_data_files(tmp_path)
    closes.apply(raw_prices(spark, *SECOND_LOAD))
    assert files_before < list_data_files(tmp_path)
    assert (
        spark.read.parquet(*map(str, list_data_files(tmp_path) - files_before)).count()
        == 2
    )
    assert_rows(closes.table.read(), EXPECTED_MERGED_CLOSES)


@pytest.mark.parametrize(("kind", "n_rows"), [(CurrentCloses, 4), (QuoteLog, 6)])
def test_compacts_only_partitions_that_reach_append_threshold(
    spark, tmp_path, kind, n_rows
):
    store = kind(spark, tmp_path)
    store.table = dataclasses.replace(store.table, compact_every=2)
    store.apply(raw_prices(spark, *FIRST_LOAD))
    january_files = list_data_files(Path(store.table.path, "part_month=203001"))
    store.apply(raw_prices(spark, *SECOND_LOAD))
    assert january_files == list_data_files(Path(store.table.path, "part_month=203001"))
    assert len(list_data_files(Path(store.table.path, "part_month=203002"))) == 1
    assert store.table.read().count() == n_rows
    assert_rows(
        spark.read.parquet(store.table.path).select(*store.table.read().columns),
        store.table.read(),
    )


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    closes = CurrentCloses(spark, tmp_path)
    for load in (SECOND_LOAD, FIRST_LOAD, [], SECOND_LOAD, FIRST_LOAD):
        closes.apply(raw_prices(spark, *load))
    assert_rows(closes.table.read(), EXPECTED_MERGED_CLOSES)


def test_incremental_upsert_merges_only_new_loads(spark, tmp_path):
    first_load_dir = write_tables(
        tmp_path / "first", price_rows=[price_row(*row) for row in FIRST_LOAD]
    )
    both_loads_dir = write_tables(
        tmp_path / "both",
        price_rows=[price_row(*row) for row in [*FIRST_LOAD, *SECOND_LOAD]],
    )
    upsert_prices(spark, first_load_dir, tmp_path)
    january_files = list_data_files(tmp_path / "current_closes/part_month=203001")
    assert_rows(
        upsert_prices(spark, both_loads_dir, tmp_path, since="2030-03-02"),
        EXPECTED_MERGED_CLOSES,
    )
    assert january_files == list_data_files(
        tmp_path / "current_closes/part_month=203001"
    )


def test_failure_during_partition_overwrite_loses_no_data(spark, tmp_path):
    for load in (FIRST_LOAD, SECOND_LOAD):
        CurrentCloses(spark, tmp_path).apply(raw_prices(spark, *load))
    with inject_failure(StoredTable, "_write"), pytest.raises(Stop):
        CurrentCloses(spark, tmp_path).table.compact()
    # Simulate a crash after the old partition is deleted but before its replacement is in place.
    shutil.rmtree(tmp_path / "current_closes/part_month=203002")

    resumed = CurrentCloses(spark, tmp_path)
    assert_rows(resumed.table.read(), EXPECTED_MERGED_CLOSES)
    resumed.apply(raw_prices(spark, *SECOND_LOAD))
    resumed.table.compact()
    assert_rows(
        spark.read.parquet(resumed.table.path).select(*resumed.table.read().columns),
        EXPECTED_MERGED_CLOSES,
    )


def test_stale_or_unparseable_export_does_not_overwrite_latest_valid_value(
    spark, tmp_path
):
    newer = [
        ("t", *line, "2030-06-01")
        for line in [("2030-01", "10"), ("2030-01", "<1"), ("2030-02", "?")]
    ]
    older = [("t", "2030-01", "99", "2030-05-01"), ("t", "2030-02", "7", "2030-05-01")]
    interest = CurrentInterest(spark, tmp_path)
    for export in (newer, older, older):
        interest.apply(raw_interest(spark, *export))
    expected = [
        ("t", JANUARY, 10.0, datetime(2030, 6, 1)),
        ("t", FEBRUARY, 7.0, datetime(2030, 5, 1)),
    ]
    assert_rows(interest.table.read(), expected)


def test_retry_completes_partial_append_without_duplicates(spark, tmp_path):
    log = QuoteLog(spark, tmp_path)
    log.apply(raw_prices(spark, *FIRST_LOAD))
    # Simulate a crash after only January's files were moved into place.
    shutil.rmtree(tmp_path / "quotes/part_month=203002")
    log.apply(raw_prices(spark, *FIRST_LOAD))
    assert_rows(
        log.table.read().select("symbol", "close_price"),
        [("A", 1.0), ("A", 2.0), ("B", 9.0)],
    )


@pytest.mark.parametrize("max_broadcast_hashes", [0, 1, 100])
def test_deduplicates_against_stored_keys_with_or_without_broadcast(
    spark, tmp_path, max_broadcast_hashes
):
    log = QuoteLog(spark, tmp_path)
    closes = CurrentCloses(spark, tmp_path)
    log.table = dataclasses.replace(
        log.table, max_broadcast_hashes=max_broadcast_hashes
    )
    for store in (log, closes):
        store.apply(raw_prices(spark, *FIRST_LOAD))
        store.apply(raw_prices(spark, *FIRST_LOAD[:2], *SECOND_LOAD))
    assert_rows(
        log.table.read(), clean_quotes(raw_prices(spark, *FIRST_LOAD, *SECOND_LOAD))
    )
    assert_rows(closes.table.read(), EXPECTED_MERGED_CLOSES)


def test_incremental_monthly_prices_exactly_match_full_rebuild(
    spark, odd_dir, tmp_path
):
    raw_df = read_table(spark, odd_dir, "price_rows")
    monthly = MonthlyPrices(spark, tmp_path)
    for batch in reversed(split_into_time_batches(raw_df, "loaded_at", 3)):
        monthly.apply(batch)
    rebuilt_df = monthly_means(clean_quotes(raw_df))
    assert sorted(monthly.read().select(*rebuilt_df.columns).collect()) == sorted(
        rebuilt_df.collect()
    )


def test_failure_before_monthly_merge_commit_does_not_double_count(spark, tmp_path):
    monthly = MonthlyPrices(spark, tmp_path)
    monthly.apply(raw_prices(spark, *FIRST_LOAD))
    second_load_df = raw_prices(spark, *SECOND_LOAD)
    logged_quotes = monthly.quotes.apply(second_load_df)
    # Fail after writing the monthly rows but before writing their commit marker.
    with mock.patch.object(
        QuoteLog, "apply", return_value=logged_quotes
    ), inject_failure(HadoopPath, "rename"), pytest.raises(Stop):
        monthly.apply(second_load_df)
    assert monthly.read().count() == len(FIRST_LOAD)
    assert monthly.apply(second_load_df).changes.count() == 2
    stored_df = monthly.read().select("symbol", "month_start", "n_prices")
    assert_rows(
        stored_df,
        [("A", JANUARY, 1), ("A", FEBRUARY, 3), ("B", FEBRUARY, 1), ("C", FEBRUARY, 1)],
    )


def test_refresh_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    monthly = MonthlyPrices(spark, tmp_path)
    second_load_df = raw_prices(spark, *SECOND_LOAD, ("B", "2030-02-01T00:00:00", "9."))
    monthly.apply(raw_prices(spark, *FIRST_LOAD))
    with inject_failure(MergeTable, "merge"), pytest.raises(Stop):
        monthly.apply(second_load_df)

    changes_df = monthly.apply(second_load_df).changes.select(
        "symbol", "change_kind", "old_n_prices", "n_prices"
    )
    assert_rows(changes_df, [("A", "updated", 1, 3), ("C", "inserted", None, 1)])
    expected = [("A", JANUARY, 1, 1.0, 1.0, 1.0), ("A", FEBRUARY, 3, 1.0, 0.0, 2.0)]
    expected += [("B", FEBRUARY, 1, 9.0, 9.0, 9.0), ("C", FEBRUARY, 1, 5.0, 5.0, 5.0)]
    assert_rows(monthly.read(), expected)

    files_before = list_data_files(tmp_path)
    assert monthly.apply(second_load_df).changes.isEmpty()
    assert list_data_files(tmp_path) == files_before


def test_refresh_applies_loads_before_cutoff_only_once(spark, tmp_path):
    def refresh_and_count_rows(cutoff):
        with mock.patch.object(
            MonthlyPrices, "apply", autospec=True, side_effect=MonthlyPrices.apply
        ) as apply_spy:
            n_changes = refresh_monthly_prices(
                spark, data_dir, tmp_path, cutoff
            ).count()
        return [call.args[1].count() for call in apply_spy.call_args_list], n_changes

    data_dir = write_tables(
        tmp_path / "tables",
        price_rows=[price_row(*row) for row in [*FIRST_LOAD, *SECOND_LOAD]],
    )
    assert refresh_and_count_rows("2030-03-02") == ([3, 4], 2)
    assert refresh_and_count_rows("2030-03-02") == ([4], 0)
    assert refresh_and_count_rows("2030-03-03 12:30:00") == ([4, 0], 0)
