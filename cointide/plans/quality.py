"""Data-quality jobs for the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cointide.operators import quality, reports
from cointide.plans.inputs import Inputs
from cointide.session import run_concurrently
from cointide.sources.sinks import resolve_output_folder, save_table
from cointide.sources.tables import read_table


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each pipeline stage, from raw prices and interest to the clustering input."""
    inputs = Inputs(spark, data_dir)
    return reports.count_rows_by_stage(
        inputs.table("price_rows"), inputs.interest(), inputs.table("studies")
    )


def quarantine_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid and quarantine tables, and return the rejected rows with their rejection reason.

    Rejected rows are saved with all raw columns unchanged so that they can be fixed and reprocessed.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw_df = read_table(spark, data_dir, "price_rows")
    checked_df = quality.with_rejection_reason(raw_df)
    reason = col("reason")
    rejected_df = checked_df.filter(reason.isNotNull()).select(*raw_df.columns, reason)
    quarantined_df, _ = run_concurrently(
        spark,
        lambda: save_table(rejected_df, out_dir, "quarantined_prices"),
        lambda: save_table(
            checked_df.filter(reason.isNull()).drop("reason"),
            out_dir,
            "readable_prices",
        ),
    )
    return quarantined_df.select(
        "symbol", "date_text", "close_text", "loaded_at", "reason"
    )


def validate_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw price bars that violate each validation rule, per coin."""
    return quality.count_bar_violations(read_table(spark, data_dir, "price_rows"))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each coin's daily series and count the month starts within each gap."""
    return quality.find_price_gaps(Inputs(spark, data_dir).quotes())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers among the parsed daily prices, such as zeros and misplaced decimal points."""
    return quality.find_outlier_days(Inputs(spark, data_dir).daily())


def validate_interest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each search-interest export is a complete monthly index on a 0 to 100 scale."""
    return quality.validate_exports(read_table(spark, data_dir, "search_interest"))


def validate_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each survey wave's group shares have no conflicting values and sum to approximately 100."""
    return quality.validate_wave_totals(read_table(spark, data_dir, "investor_shares"))
