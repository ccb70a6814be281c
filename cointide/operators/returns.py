"""Daily returns and risk. ``prices`` has one positive ``close_price`` per symbol and day, with outliers removed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    lag,
    log,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from cointide.functions.stats import pearson, slope
from cointide.operators.prices import filter_by_symbol

MIN_SHARED_DAYS = 30


def with_log_return(prices: DataFrame) -> DataFrame:
    """Add the daily log return, which is null if the previous calendar day is missing."""
    window = Window.partitionBy("symbol").orderBy("trade_date")
    is_consecutive = datediff("trade_date", lag("trade_date").over(window)) == 1
    log_return = log(col("close_price") / lag("close_price").over(window))
    return prices.withColumn("log_return", when(is_consecutive, log_return))


def compute_log_returns(prices: DataFrame) -> DataFrame:
    """Return the non-null daily log returns for each symbol."""
    return (
        with_log_return(prices)
        .select("symbol", "trade_date", "log_return")
        .dropna(subset=["log_return"])
    )


def with_rolling_stats(prices: DataFrame, window_days: int = 30) -> DataFrame:
    """Add the log return, plus the mean price and volatility over the trailing ``window_days`` calendar days."""
    trailing_window = (
        Window.partitionBy("symbol").orderBy("day_no").rangeBetween(1 - window_days, 0)
    )
    stats = {
        f"mean_{window_days}d": avg("close_price").over(trailing_window),
        f"volatility_{window_days}d": stddev_samp("log_return").over(trailing_window),
    }
    return (
        with_log_return(prices)
        .withColumn("day_no", unix_date("trade_date"))
        .withColumns(stats)
        .drop("day_no")
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    by_symbol = Window.partitionBy("symbol")
    price = col("close_price")
    day = col("trade_date")
    tiebreaker = (-unix_date(day)).alias("earliest")
    peaks = prices.withColumn(
        "peak", F.max(struct(price, tiebreaker, day)).over(by_symbol.orderBy(day))
    )
    depth = (1 - price / col("peak.close_price")).alias("depth")
    drawdowns = peaks.withColumn(
        "fall", F.max(struct(depth, tiebreaker, day, "peak")).over(by_symbol)
    )
    has_drawdown = col("fall.depth") > 0
    is_recovered = (day > col("fall.trade_date")) & (
        price >= col("fall.peak.close_price")
    )
    return drawdowns.groupBy("symbol").agg(
        F.max("fall.depth").alias("max_drawdown"),
        F.max(when(has_drawdown, col("fall.peak.trade_date"))).alias("peak_date"),
        F.max(when(has_drawdown, col("fall.trade_date"))).alias("trough_date"),
        F.min(when(has_drawdown & is_recovered, day)).alias("recovery_date"),
    )


def compute_betas(
    returns: DataFrame, target: str, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute the beta and correlation of every other symbol's returns against ``target``.

    The target has at most one return per calendar day, which bounds the broadcast size.
    """
    target_returns = filter_by_symbol(returns, target).select(
        "trade_date", col("log_return").alias("target_return")
    )
    return (
        returns.filter(col("symbol") != target)
        .join(broadcast(target_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            slope("log_return", "target_return").alias("beta"),
            pearson("target_return", "log_return").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )
