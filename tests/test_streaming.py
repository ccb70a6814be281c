"""Test streaming jobs with late data, duplicates, failures and restarts. All rows and files are synthetic."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cointide.operators.interest import parse_interest_rows
from cointide.sources.tables import SCHEMAS, literal_table
from cointide.streaming import feed, scoring
from cointide.streaming.files import build_price_files_job
from cointide.streaming.job import StreamJob, read_landing_stream
from tests.support import (
    Stop,
    assert_rows,
    list_data_files,
    raw_interest,
    raw_prices,
    write_tree,
)

JANUARY = date(2030, 1, 1)
FEBRUARY = date(2030, 2, 1)
ON_TIME_ROWS = [
    ("A", "2030-01-02", "10", "2030-01-03"),
    ("A", "2030-02-02", "30", "2030-02-03"),
    ("B", "x", "1", "2030-02-03"),
]
LATE_ROWS = [
    ("A", "2030-01-02T00:00:00", "10.0", "2033-01-01"),
    ("A", "2030-01-01", "30", "2033-01-01"),
    ("A", "2030-02-02", "-2", "2033-01-01"),
]


class LandingZone:
    """A landing directory for one table and the stream that reads from it."""

    def __init__(self, spark, directory, table):
        directory.mkdir()
        self.path = str(directory)
        self.stream = read_landing_stream(spark, self.path, table)

    def deliver(self, df):
        df.coalesce(1).write.parquet(self.path, mode="append")


@pytest.fixture
def prices(spark, tmp_path):
    return LandingZone(spark, tmp_path / "prices", "price_rows")


def backdate(paths):
    """Set old modification times to simulate files that arrive years after they were written."""
    for path in paths:
        os.utime(path, (1e9, 1e9))


def fail_before_commit(job):
    """Process the job's next micro-batch, then fail before it is committed to the checkpoint."""

    def apply_and_fail(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise Stop

    with pytest.raises(StreamingQueryException, match="Stop"):
        StreamJob(job.stream, job.folder, apply_and_fail, job.result).catch_up()


def run_with_a_failure(spark, prices, build_job):
    """Return the results after the first batch and after the second, which is replayed following a failure."""
    prices.deliver(raw_prices(spark, *ON_TIME_ROWS))
    first = build_job().catch_up().collect()
    prices.deliver(raw_prices(spark, *LATE_ROWS))
    fail_before_commit(build_job())
    return first, build_job().catch_up().collect()


def test_each_quote_is_appended_exactly_once(spark, prices, tmp_path):
    first, final = run_with_a_failure(
        spark, prices, lambda: feed.quote_log_job(prices.stream, tmp_path / "out")
    )
    assert sorted(row.close_price for row in first) == [10, 30]
    assert sorted(row.close_price for row in final) == [-2, 10, 30, 30]


def test_monthly_prices_include_late_quotes_and_ignore_duplicates(
    spark, prices, tmp_path
):
    first, final = run_with_a_failure(
        spark, prices, lambda: feed.monthly_prices_job(prices.stream, tmp_path / "out")
    )
    assert_rows(
        first,
        [("A", JANUARY, 1, 10.0, 10.0, 10.0), ("A", FEBRUARY, 1, 30.0, 30.0, 30.0)],
    )
    assert_rows(
        final,
        [("A", JANUARY, 2, 20.0, 10.0, 30.0), ("A", FEBRUARY, 2, 14.0, -2.0, 30.0)],
    )


def test_price_board_applies_corrections_and_preserves_all_time_high(
    spark, prices, tmp_path
):
    first, final = run_with_a_failure(
        spark, prices, lambda: feed.price_board_job(prices.stream, tmp_path / "out")
    )
    assert_rows(first, [("A", datetime(2030, 2, 2), 30.0, 30.0, datetime(2030, 2, 2))])
    assert_rows(final, [("A", datetime(2030, 2, 2), -2.0, 30.0, datetime(2030, 1, 1))])


def test_monthly_join_waits_for_both_streams_and_updates_from_either(
    spark, prices, tmp_path
):
    exports = LandingZone(spark, tmp_path / "exports", "search_interest")
    studies_df = literal_table(
        spark, [(1, "A", "t"), (2, "A", "other")], SCHEMAS["studies"]
    )
    job = feed.build_aligned_studies_job(
        prices.stream, exports.stream, studies_df, tmp_path / "out"
    )

    exports.deliver(raw_interest(spark, ("t", "2030-01", "5", "2031-01-01")))
    assert_rows(job.catch_up(), [])
    prices.deliver(raw_prices(spark, *ON_TIME_ROWS))
    assert_rows(job.catch_up(), [(1, JANUARY, 10.0, 5.0)])
    exports.deliver(
        raw_interest(
            spark,
            ("t", "2030-01", "99", "2030-06-01"),
            ("t", "2030-02", "<1", "2030-06-01"),
        )
    )
    assert_rows(job.catch_up(), [(1, JANUARY, 10.0, 5.0), (1, FEBRUARY, 30.0, 0.0)])

    prices.deliver(raw_prices(spark, *LATE_ROWS))
    exports.deliver(raw_interest(spark, ("t", "2030-02", "8", "2032-01-01")))
    fail_before_commit(job)
    assert_rows(job.catch_up(), [(1, JANUARY, 20.0, 5.0), (1, FEBRUARY, 14.0, 8.0)])


def test_scoring_reuses_saved_model_after_restart(spark, prices, tmp_path):
    interest_df = parse_interest_rows(raw_interest(spark, ("t", "2030-01", "5")))
    training_prices = iter([(8.0, 25.0), (1.0, 2.0), (1.0, 2.0)])

    def build_job():
        training_rows = [
            (month, price, 5.0)
            for month, price in zip((JANUARY, FEBRUARY), next(training_prices))
        ]
        schema = "month_start date, avg_close_price double, interest double"
        scoring.ensure_model(
            literal_table(spark, training_rows, schema), tmp_path / "out"
        )
        return scoring.build_regime_scoring_job(
            prices.stream, interest_df, tmp_path / "out", "A", "t"
        )

    first, final = run_with_a_failure(spark, prices, build_job)
    assert_rows(first, [(datetime(2030, 1, 2), 10.0, 5.0, 0, "low", 8.0, 5.0)])
    assert_rows(
        final, [*first, (datetime(2030, 1, 1), 30.0, 5.0, 1, "growth", 25.0, 5.0)]
    )


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    initial_files = {
        "d/a b.csv": "Date,Close\n2030-01-01,1\n2030-01-01,1.0\nDate,Close\n\n2030-02-01,2\n",
        "d/notes.csv": "hi",
    }
    late_files = {
        "e/f/b.csv": "Close,Date\n?,2030-01-01\n3,2030-02-01",
        "e/header.csv": "Date,Close",
        "e/empty.csv": "",
    }
    landing_dir = tmp_path / "watched [1]"
    root = write_tree(landing_dir, initial_files)
    first = build_price_files_job(spark, root, tmp_path / "out").catch_up().collect()
    assert_rows(first, [("d/a b.csv", 4, 1, 2, JANUARY, FEBRUARY)])

    write_tree(landing_dir, late_files)
    backdate([landing_dir / path for path in late_files])
    fail_before_commit(build_price_files_job(spark, root, tmp_path / "out"))
    log_df = build_price_files_job(spark, root, tmp_path / "out").catch_up()
    assert_rows(
        log_df,
        [
            *first,
            ("e/f/b.csv", 2, 1, 1, FEBRUARY, FEBRUARY),
            ("e/header.csv", 0, 0, 0, None, None),
        ],
    )
    stored_df = spark.read.parquet(f"{tmp_path}/out/file_prices").select(
        "symbol", "close_price"
    )
    assert_rows(stored_df, [("a b", 1.0), ("a b", 2.0), ("b", 3.0)])


def test_file_with_old_modification_time_is_not_skipped(spark, prices, tmp_path):
    job = feed.quote_log_job(prices.stream, tmp_path / "out")
    prices.deliver(raw_prices(spark, *ON_TIME_ROWS))
    job.catch_up()
    processed_files = list_data_files(tmp_path / "prices")
    prices.deliver(raw_prices(spark, *LATE_ROWS))
    backdate(list_data_files(tmp_path / "prices") - processed_files)
    assert job.catch_up().count() == 4


def test_running_query_processes_new_files(spark, prices, tmp_path):
    job = feed.quote_log_job(prices.stream, tmp_path / "out")
    query = job.start(every="100 milliseconds")
    try:
        prices.deliver(raw_prices(spark, *ON_TIME_ROWS))
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 2
