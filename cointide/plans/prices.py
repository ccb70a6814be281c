"""Jobs that clean the price sources and aggregate them by day, month and year."""

from pyspark.sql import DataFrame, SparkSession

from cointide.operators import interpolation, prices, reports, sketches, vendors
from cointide.plans.inputs import Inputs
from cointide.sources.sinks import save_table
from cointide.sources.tables import read_table


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed, validated and deduplicated closing prices for every coin."""
    return Inputs(spark, data_dir).quotes()


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second vendor's close, volume and market cap, deduplicated by coin and day."""
    return Inputs(spark, data_dir).history()


def clean_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the leaderboard's numeric columns and flag the coins that have valid prices."""
    inputs = Inputs(spark, data_dir)
    return vendors.parse_leaderboard(
        inputs.table("leaderboard"),
        prices.filter_valid_closes(inputs.table("price_rows")),
    )


def avg_price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average closing price per coin and day."""
    return Inputs(spark, data_dir).daily()


def avg_price_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average closing price and first-day price per coin and month."""
    return prices.monthly_prices(Inputs(spark, data_dir).quotes())


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's relative price change from the previous calendar month."""
    return Inputs(spark, data_dir).monthly_changes()


def monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly OHLCV candles for long-range charts."""
    return prices.build_monthly_candles(read_table(spark, data_dir, "price_rows"))


def annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price as of every 1 January and its year-over-year change."""
    return prices.new_year_values(Inputs(spark, data_dir).daily())


def fill_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps in each coin's daily prices so that no month start or year start is missing."""
    return interpolation.fill_missing_days(Inputs(spark, data_dir).daily())


def merge_price_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge and save both vendors' daily prices, giving the feed precedence and reporting discrepancies."""
    inputs = Inputs(spark, data_dir)
    return save_table(
        vendors.merge_sources(inputs.daily(), inputs.history()),
        out_dir,
        "merged_prices",
    )


def report_annual_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the annual price chart data: 1 January closing prices on a log scale."""
    chart = reports.build_annual_price_chart(
        Inputs(spark, data_dir).month_start_quotes()
    )
    return save_table(chart, out_dir, "annual_prices")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of closing prices per coin and year."""
    return sketches.compute_yearly_quantiles(Inputs(spark, data_dir).quotes())


def approx_active_assets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and estimate the feed's distinct coins and coin-days per month, per year and overall."""
    monthly = sketches.build_monthly_activity_sketches(
        prices.filter_valid_closes(read_table(spark, data_dir, "price_rows"))
    )
    return sketches.estimate_activity_by_period(
        save_table(monthly, out_dir, "activity_sketches")
    )
