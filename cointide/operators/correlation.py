"""Correlation and regression statistics between search interest and price for each study.

``study_months`` is the analysis table from ``cointide.operators.studies``: one row per study and month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    lit,
    log10,
    rank,
    sequence,
    struct,
)

from cointide.functions.dates import month_index
from cointide.functions.stats import MIN_PAIRS, mean, pearson, slope
from cointide.operators.studies import join_prices_and_interest


def level_and_change_correlation(study_months: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of interest with the price and with its monthly change."""
    return study_months.groupBy("study_id", "symbol", "term").agg(
        count("*").alias("n_months"),
        pearson("interest", "avg_close_price").alias("corr_price"),
        count("pct_change").alias("n_changes"),
        pearson("interest", "pct_change").alias("corr_change"),
    )


def rank_correlation(study_months: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of price and interest, which is robust to outlier months."""

    def average_rank(col_name: str) -> Column:
        rank_window = Window.partitionBy("study_id").orderBy(col_name)
        return (rank().over(rank_window) + count("*").over(rank_window)) / 2

    ranks = study_months.select(
        "study_id",
        average_rank("avg_close_price").alias("price_rank"),
        average_rank("interest").alias("interest_rank"),
    )
    return ranks.groupBy("study_id").agg(
        count("*").alias("n_months"),
        pearson("price_rank", "interest_rank").alias("rank_corr"),
    )


def lagged_correlation(
    studies: DataFrame,
    price_changes: DataFrame,
    current_interest: DataFrame,
    max_lag: int = 3,
) -> DataFrame:
    """Correlate price changes with the interest ``lag_months`` earlier; a positive lag means interest leads."""
    lagged = (
        price_changes.dropna(subset=["pct_change"])
        .withColumn("lag_months", explode(sequence(lit(-max_lag), lit(max_lag))))
        .withColumn("month_start", add_months("month_start", -col("lag_months")))
    )
    return (
        join_prices_and_interest(studies, lagged, current_interest)
        .groupBy("study_id", "lag_months")
        .agg(
            count("*").alias("n_pairs"),
            pearson("interest", "pct_change").alias("correlation"),
        )
        .filter(col("n_pairs") >= MIN_PAIRS)
    )


def rolling_correlation(study_months: DataFrame, window_months: int = 12) -> DataFrame:
    """Correlate price and interest over a trailing window of calendar months, including the current month."""
    window = (
        Window.partitionBy("study_id")
        .orderBy("month_no")
        .rangeBetween(1 - window_months, 0)
    )
    return study_months.withColumn("month_no", month_index("month_start")).select(
        "study_id",
        "month_start",
        count("*").over(window).alias("n_months"),
        pearson("avg_close_price", "interest", over=window).alias("correlation"),
    )


def find_peaks(study_months: DataFrame) -> DataFrame:
    """Find when price and interest first reached their maximum, and by how many months interest led."""

    def first_peak(col_name: str) -> Column:
        return F.min(
            struct(
                (-col(col_name)).alias("descending"),
                "month_start",
                col(col_name).alias("value"),
            )
        )

    peaks = study_months.groupBy("study_id").agg(
        first_peak("avg_close_price").alias("price"),
        first_peak("interest").alias("interest"),
    )
    return peaks.select(
        "study_id",
        col("price.month_start").alias("price_peak_month"),
        col("price.value").alias("peak_price"),
        col("interest.month_start").alias("interest_peak_month"),
        col("interest.value").alias("peak_interest"),
        (month_index("price.month_start") - month_index("interest.month_start")).alias(
            "lead_months"
        ),
    )


def log_price_regression(study_months: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log10(price) on interest, for studies with non-constant interest."""
    log_prices = study_months.filter(col("avg_close_price") > 0).withColumn(
        "log_price", log10("avg_close_price")
    )
    fitted = log_prices.groupBy("study_id").agg(
        count("*").alias("n_months"),
        slope("log_price", "interest").alias("slope"),
        (mean("log_price") - slope("log_price", "interest") * avg("interest")).alias(
            "intercept"
        ),
        (pearson("interest", "log_price") ** 2).alias("r_squared"),
    )
    return fitted.filter((col("n_months") >= MIN_PAIRS) & col("slope").isNotNull())
