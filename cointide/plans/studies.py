"""Jobs that join each study's prices with its search interest and measure the relationship between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from cointide.functions.parsing import single_precision
from cointide.operators import correlation, studies
from cointide.operators.interest import find_interest_spikes
from cointide.operators.prices import first_day_means, monthly_prices
from cointide.operators.significance import (
    FALSE_DISCOVERY_RATE,
    correlation_p_value,
    with_false_discovery_rate,
)
from cointide.plans.inputs import Inputs
from cointide.sources.sinks import save_csv, save_table


def price_interest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each study's mean monthly price with every interest row for that month."""
    inputs = Inputs(spark, data_dir)
    joined_df = studies.join_prices_and_repeated_interest(
        inputs.table("studies"), inputs.monthly(), inputs.interest()
    )
    return joined_df.select(
        "study_id", "symbol", "term", "month_start", "avg_close_price", "interest"
    )


def price_interest_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each study's interest rows with the price on the first day of the month, using 32-bit float inputs."""
    inputs = Inputs(spark, data_dir)
    prices_df = first_day_means(
        inputs.month_start_quotes().withColumn(
            "close_price", single_precision("close_price")
        )
    )
    interest_df = inputs.interest().withColumn("interest", single_precision("interest"))
    joined_df = studies.join_prices_and_repeated_interest(
        inputs.table("studies"), prices_df, interest_df
    )
    return joined_df.select("study_id", "month_start", "avg_close_price", "interest")


def study_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the analysis table, containing the mean price, price change and current interest per study and month."""
    return save_table(Inputs(spark, data_dir).study_months(), out_dir, "study_months")


def export_study_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the joined series for charting tools as CSV files partitioned by year, and read them back."""
    months_df = Inputs(spark, data_dir).study_months()
    export_df = months_df.select(
        "study_id",
        "month_start",
        year("month_start").alias("yr"),
        "symbol",
        "term",
        "avg_close_price",
        "interest",
    )
    return save_csv(export_df, out_dir, "study_series", partition_by=["yr"]).fillna(
        "", ["symbol", "term"]
    )


def study_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's months with a price, an interest value or both, to show what the join drops."""
    inputs = Inputs(spark, data_dir)
    return studies.compute_coverage(
        inputs.table("studies"),
        monthly_prices(inputs.quotes()),
        inputs.current_interest(),
    )


def price_interest_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each study's search interest with its price and with its monthly price change."""
    return correlation.level_and_change_correlation(
        Inputs(spark, data_dir).study_months()
    )


def significant_correlations(
    spark: SparkSession, data_dir: str, rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Test the correlation of price change and interest per coin and term, controlling the false discovery rate."""
    inputs = Inputs(spark, data_dir)
    pairs_df = (
        inputs.table("studies")
        .groupBy("symbol", "term")
        .agg(F.min("study_id").alias("study_id"))
    )
    months_df = studies.build_analysis_table(
        pairs_df, inputs.monthly(), inputs.current_interest()
    )
    corr_df = correlation.level_and_change_correlation(months_df).dropna(
        subset=["corr_change"]
    )
    p_value = correlation_p_value(col("corr_change"), col("n_changes")).alias("p_value")
    return with_false_discovery_rate(
        corr_df.select("symbol", "term", "n_changes", "corr_change", p_value), rate
    )


def interest_rank_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between price and interest for each study."""
    return correlation.rank_correlation(Inputs(spark, data_dir).study_months())


def interest_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each study's interest and price changes at leads and lags of up to three months."""
    inputs = Inputs(spark, data_dir)
    return correlation.lagged_correlation(
        inputs.table("studies"), inputs.monthly_changes(), inputs.current_interest()
    )


def rolling_interest_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and interest over a rolling 12-month window."""
    return correlation.rolling_correlation(Inputs(spark, data_dir).study_months())


def interest_spike_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months with a search interest spike and compute their forward price returns."""
    inputs = Inputs(spark, data_dir)
    spikes_df = find_interest_spikes(inputs.current_interest())
    return studies.compute_returns_after_spikes(
        inputs.table("studies"), inputs.monthly(), spikes_df
    )


def peak_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each study's search interest and price peaks, and the lead or lag between them in months."""
    return correlation.find_peaks(Inputs(spark, data_dir).study_months())


def interest_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log price on search interest for each study."""
    return correlation.log_price_regression(Inputs(spark, data_dir).study_months())
