"""Jobs that compare coins with each other."""

from pyspark.sql import DataFrame, SparkSession

from cointide.operators import prices, reports, returns, vendors
from cointide.operators.correlation_matrix import correlation_matrix, filter_top_ranked
from cointide.operators.quality import plausible_days
from cointide.plans.inputs import Inputs
from cointide.settings import TARGET_SYMBOL
from cointide.similarity.groups import find_correlated_groups
from cointide.similarity.neighbours import find_nearest_neighbours
from cointide.similarity.profiles import build_yearly_profiles


def compare_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's monthly prices from both vendors, log-scaled and rebased to a common starting value."""
    inputs = Inputs(spark, data_dir)
    return reports.build_asset_comparison(
        {"feed": inputs.monthly(), "history": prices.monthly_means(inputs.history())}
    )


def top_monthly_movers(
    spark: SparkSession, data_dir: str, n_places: int = 20
) -> DataFrame:
    """Return the coins with the largest percentage price gain in each month."""
    return reports.get_top_movers(Inputs(spark, data_dir).monthly_changes(), n_places)


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily return, 30-day moving average and 30-day volatility, excluding outliers."""
    return returns.with_rolling_stats(Inputs(spark, data_dir).plausible_days())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and its recovery date, if any."""
    return returns.compute_max_drawdowns(Inputs(spark, data_dir).plausible_days())


def beta_to_target(
    spark: SparkSession, data_dir: str, target: str = TARGET_SYMBOL
) -> DataFrame:
    """Compute the beta of each coin's daily returns against the target coin."""
    return returns.compute_betas(
        returns.compute_log_returns(Inputs(spark, data_dir).plausible_days()), target
    )


def top_asset_correlations(
    spark: SparkSession, data_dir: str, n_ranks: int = 100
) -> DataFrame:
    """Compute the correlation matrix of daily returns for the top-ranked coins."""
    inputs = Inputs(spark, data_dir)
    raw_df = filter_top_ranked(
        inputs.table("price_rows"), inputs.table("leaderboard"), n_ranks
    )
    return correlation_matrix(
        returns.compute_log_returns(
            plausible_days(prices.daily_prices(prices.clean_quotes(raw_df)))
        )
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted index from the daily returns of all coins."""
    return vendors.compute_value_weighted_index(Inputs(spark, data_dir).history())


def similar_assets(
    spark: SparkSession, data_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Find each coin's nearest neighbours per year by correlation of monthly price changes."""
    return find_nearest_neighbours(
        build_yearly_profiles(Inputs(spark, data_dir).monthly_changes()), n_neighbours
    )


def comoving_groups(
    spark: SparkSession, data_dir: str, min_correlation: float = 0.98
) -> DataFrame:
    """Group highly correlated coins per year so that comparisons count each asset once."""
    return find_correlated_groups(
        build_yearly_profiles(Inputs(spark, data_dir).monthly_changes()),
        min_correlation,
    )
