"""Jobs that incrementally update tables from new loads and exports.

Rerunning a job with the same output directory resumes from its saved state.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cointide.operators.incremental import (
    CurrentCloses,
    CurrentInterest,
    MonthlyPrices,
    split_into_time_batches,
)
from cointide.operators.prices import build_close_history
from cointide.sources.sinks import resolve_output_folder, save_table
from cointide.sources.storage import HadoopPath
from cointide.sources.tables import read_table


def upsert_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str = "",
    n_batches: int = 3,
) -> DataFrame:
    """Upsert price feed loads into the current closes table, so that corrections replace earlier values.

    Nightly runs pass ``since``, the timestamp of the earliest load that may be unprocessed. Setting it too early is
    safe and only causes redundant work.
    """
    current_closes = CurrentCloses(spark, resolve_output_folder(spark, out_dir))
    for batch_df in _split_backlog(
        read_table(spark, data_dir, "price_rows"), "loaded_at", since, n_batches
    ):
        current_closes.apply(batch_df)
    return current_closes.table.read()


def upsert_interest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str = "",
    n_batches: int = 3,
) -> DataFrame:
    """Upsert exports into the current search interest table, keeping the latest value per term and month.

    If ``since`` is set, only exports at or after that timestamp are applied.
    """
    current_interest = CurrentInterest(spark, resolve_output_folder(spark, out_dir))
    for batch_df in _split_backlog(
        read_table(spark, data_dir, "search_interest"), "exported_at", since, n_batches
    ):
        current_interest.apply(batch_df)
    return current_interest.table.read()


def refresh_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Update the monthly prices table with loads at or after ``cutoff``, and return the months that changed.

    Unprocessed loads before the cutoff are backfilled first, which creates the table if needed. A marker file records
    the backfill's high-water mark, so those loads are never reprocessed.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    cutoff_ts = datetime.fromisoformat(cutoff)
    raw_df = read_table(spark, data_dir, "price_rows")
    monthly_prices = MonthlyPrices(spark, out_dir)
    marker_dir = f"{monthly_prices.table.path}/_complete_before"
    high_water_mark = max(
        map(datetime.fromisoformat, HadoopPath(spark, marker_dir).entries()),
        default=datetime.min,
    )

    def is_loaded_before(timestamp: datetime) -> Column:
        return col("loaded_at") < lit(timestamp.isoformat()).cast("timestamp_ntz")

    if high_water_mark < cutoff_ts:
        monthly_prices.apply(
            raw_df.filter(
                is_loaded_before(cutoff_ts) & ~is_loaded_before(high_water_mark)
            )
        )
        HadoopPath(
            spark, f"{marker_dir}/{cutoff_ts.isoformat().replace(':', '')}"
        ).touch()
    return monthly_prices.apply(
        raw_df.filter(~is_loaded_before(cutoff_ts))
    ).changes.select(
        "symbol",
        "month_start",
        "change_kind",
        "old_n_prices",
        "old_avg_close_price",
        "n_prices",
        "avg_close_price",
    )


def price_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each close price version with its validity period (SCD Type 2), so that past studies can be reproduced."""
    return save_table(
        build_close_history(read_table(spark, data_dir, "price_rows")),
        out_dir,
        "price_revisions",
    )


def _split_backlog(
    df: DataFrame, time_col: str, since: str, n_batches: int
) -> list[DataFrame]:
    backlog_df = (
        df.filter(col(time_col) >= lit(since).cast("timestamp_ntz")) if since else df
    )
    return split_into_time_batches(backlog_df, time_col, n_batches)
