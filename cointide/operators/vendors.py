"""Clean the second vendor's daily history and coin leaderboard, and combine them with the price feed."""

from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    product,
    struct,
    try_divide,
    when,
    year,
)

from cointide.functions.dates import day_of
from cointide.functions.parsing import finite_or_null, parse_money, parse_percentage
from cointide.operators.columns import keep_max_per_key
from cointide.operators.joins import salted_join
from cointide.session import checkpoint
from cointide.sources.tables import literal_table


def clean_daily_history(raw_df: DataFrame) -> DataFrame:
    """Deduplicate to the last valid row in the vendor's file per symbol and day. A market cap of 0 means unknown."""
    valid_df = raw_df.select(
        "symbol",
        day_of("closed_at").alias("trade_date"),
        "sno",
        finite_or_null("close_price").alias("close_price"),
        when(col("market_cap") > 0, finite_or_null("market_cap")).alias("market_cap"),
        finite_or_null("volume").alias("volume"),
    ).dropna(subset=["symbol", "trade_date", "close_price"])
    latest_df = keep_max_per_key(
        valid_df,
        ["symbol", "trade_date"],
        ["sno", "close_price", "market_cap", "volume"],
    )
    return latest_df.select(
        "symbol", "trade_date", "close_price", "volume", "market_cap"
    )


def parse_leaderboard(raw_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Parse the leaderboard's text columns as numbers and set ``has_prices`` for symbols present in ``prices``."""
    symbols = prices.select("symbol").distinct().withColumn("has_prices", lit(True))
    return salted_join(raw_df, symbols, ["symbol"], ["board_rank"], "left").select(
        "board_rank",
        "symbol",
        "price_usd",
        *[
            parse_money(f"{name}_text").alias(name)
            for name in ("market_cap", "volume_24h")
        ],
        *[
            parse_percentage(f"{name}_text").alias(name)
            for name in ("volume_share", "change_24h", "change_7d")
        ],
        col("has_prices").isNotNull().alias("has_prices"),
    )


def merge_sources(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Merge both vendors' daily prices, preferring the feed. ``history_ratio`` is history price over feed price."""
    feed_price = col("avg_close_price")
    history_price = col("close_price")
    found_in = (
        when(history_price.isNull(), "feed")
        .when(feed_price.isNull(), "history")
        .otherwise("both")
    )
    return feed.join(history, ["symbol", "trade_date"], "full").select(
        "symbol",
        "trade_date",
        found_in.alias("found_in"),
        coalesce(feed_price, history_price).alias("close_price"),
        try_divide(history_price, feed_price).alias("history_ratio"),
    )


def compute_value_weighted_index(
    history: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a chain-linked index from daily returns weighted by the previous day's market cap."""
    previous_row = lag(struct("trade_date", "close_price", "market_cap"))
    valid_df = history.filter(col("close_price") > 0)
    lagged_df = valid_df.withColumn(
        "before", previous_row.over(Window.partitionBy("symbol").orderBy("trade_date"))
    )
    weight = col("before.market_cap")
    constituents = lagged_df.filter(
        (datediff("trade_date", "before.trade_date") == 1) & weight.isNotNull()
    )
    daily_growth = constituents.groupBy("trade_date").agg(
        count("*").alias("n_members"),
        (
            F.sum(weight * (col("close_price") / col("before.close_price")))
            / F.sum(weight)
        ).alias("growth"),
        (F.max(weight) / F.sum(weight)).alias("top_weight"),
    )
    index_df = _with_index_level(checkpoint(daily_growth), base_level)
    return index_df.select(
        "trade_date", "n_members", "growth", "index_level", "top_weight"
    )


def _with_index_level(df: DataFrame, base_level: float) -> DataFrame:
    """Add ``index_level``. Opening levels are precomputed from yearly growth so each year compounds independently."""
    df = df.withColumn("yr", year("trade_date"))
    growth_by_year = dict(sorted(df.groupBy("yr").agg(product("growth")).collect()))
    opening_levels = zip(
        growth_by_year, accumulate(growth_by_year.values(), mul, initial=base_level)
    )
    joined = df.join(
        broadcast(
            literal_table(df.sparkSession, opening_levels, "yr int, opening double")
        ),
        "yr",
    )
    ytd_growth = product("growth").over(Window.partitionBy("yr").orderBy("trade_date"))
    return joined.withColumn("index_level", col("opening") * ytd_growth)
