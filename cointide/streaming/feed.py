"""Streaming jobs over the raw price feed and search-interest exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cointide.operators.incremental import (
    AlignedStudies,
    MonthlyPrices,
    PriceBoard,
    QuoteLog,
)
from cointide.streaming.job import StreamJob


def quote_log_job(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that cleans the feed and appends each distinct quote exactly once."""
    log = QuoteLog(feed.sparkSession, folder)
    return StreamJob(
        _select_closes(feed), folder, lambda df, _: log.apply(df), log.table.read
    )


def monthly_prices_job(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each coin's monthly mean, min and max close, handling late and duplicate quotes."""
    monthly = MonthlyPrices(feed.sparkSession, folder)
    return StreamJob(
        _select_closes(feed), folder, lambda df, _: monthly.apply(df), monthly.read
    )


def price_board_job(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each coin's latest close and all-time high."""
    board = PriceBoard(feed.sparkSession, folder)
    closes = _select_closes(feed, "loaded_at")
    return StreamJob(
        closes,
        folder,
        lambda df, _: board.apply(df),
        lambda: board.table.read().drop("loaded_at"),
    )


def build_aligned_studies_job(
    feed: DataFrame, exports: DataFrame, studies: DataFrame, folder: str
) -> StreamJob:
    """Build a job that aligns each study's monthly price and search interest, regardless of arrival order.

    Both streams run in one query, so the aligned table has a single writer and receives changes from both sources.
    """
    aligned = AlignedStudies(studies, folder)
    prices = _select_closes(feed).withColumn("is_price", lit(True))
    combined_stream = prices.unionByName(
        exports.withColumn("is_price", lit(False)), allowMissingColumns=True
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        aligned.apply(
            batch_df.filter(col("is_price")), batch_df.filter(~col("is_price"))
        )

    return StreamJob(combined_stream, folder, apply_batch, aligned.table.read)


def _select_closes(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the quote columns on the stream, since column pruning inside ``foreachBatch`` does not reach the scan."""
    return feed.select("symbol", "date_text", "close_text", *extra_cols)
