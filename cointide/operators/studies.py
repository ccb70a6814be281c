"""Joins between prices and search interest. A study is a (symbol, term) pair identified by ``study_id``.

Many studies share the most popular symbol or the market-wide term, so every join to ``studies`` is salted for skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from cointide.operators.joins import (
    MIN_ROWS_PER_SALT,
    explode_repeat_counts,
    find_hot_keys,
    split_repeat_counts,
    salted_join,
)
from cointide.operators.prices import with_month_price, with_monthly_change


def join_prices_and_interest(
    studies: DataFrame,
    prices: DataFrame,
    interest: DataFrame,
    interest_first: bool = False,
) -> DataFrame:
    """Inner-join each study to its ``prices`` (by symbol) and ``interest`` (by term) on the same ``month_start``.

    Both inputs must have one row per key and month; for raw interest rows use ``join_prices_and_repeated_interest``.
    The input with fewer months, usually the prices, should be joined first.
    """
    sides = [(prices, "symbol"), (interest, "term")]
    (first_df, first_key), (second_df, second_key) = (
        reversed(sides) if interest_first else sides
    )
    study_months = salted_join(
        studies, first_df, [first_key], ["study_id"], fans_out=True
    )
    hot_keys = find_hot_keys(studies, [second_key])
    return salted_join(
        study_months,
        second_df,
        [second_key, "month_start"],
        ["study_id"],
        hot=hot_keys,
        fans_out=True,
    )


def join_prices_and_repeated_interest(
    studies: DataFrame, prices: DataFrame, interest: DataFrame
) -> DataFrame:
    """Join like ``join_prices_and_interest``, but allow multiple interest rows per month and emit a row for each.

    Either side can be skewed. In addition to salting terms with many studies, a hot month's interest rows are hashed
    into buckets (``lane``) and its studies are replicated to each bucket. Duplicate rows are shuffled as counts and
    exploded only after the join.
    """
    keys = ["term", "month_start"]
    hot_months = broadcast(find_hot_keys(interest, keys))
    n_buckets = coalesce("n_salts", lit(1))
    counts = split_repeat_counts(
        interest.groupBy(*keys, "interest").count(), "count", MIN_ROWS_PER_SALT
    )
    bucketed = counts.join(hot_months, keys, "left").withColumn(
        "lane", pmod(F.hash("interest", "portion"), n_buckets)
    )
    study_prices = salted_join(studies, prices, ["symbol"], ["study_id"], fans_out=True)
    replicated = study_prices.join(hot_months, keys, "left").withColumn(
        "lane", explode(sequence(lit(0), n_buckets - 1))
    )
    sides = (replicated.drop("n_salts"), bucketed.drop("n_salts"))
    hot_terms = find_hot_keys(studies, ["term"])
    return explode_repeat_counts(
        salted_join(
            *sides, [*keys, "lane"], ["study_id"], hot=hot_terms, fans_out=True
        ),
        "count",
    )


def join_single_pair(prices: DataFrame, interest: DataFrame) -> DataFrame:
    """Join one symbol's monthly prices to one term's interest rows on ``month_start``."""
    return prices.join(interest, "month_start").select(
        "month_start", "avg_close_price", "interest"
    )


def build_analysis_table(
    studies: DataFrame, monthly_prices: DataFrame, current_interest: DataFrame
) -> DataFrame:
    """Build one row per study and month with its price, price change and interest."""
    return join_prices_and_interest(
        studies, with_monthly_change(monthly_prices), current_interest
    ).select(
        "study_id",
        "month_start",
        "symbol",
        "term",
        "avg_close_price",
        "pct_change",
        "interest",
    )


def price_levels(study_months: DataFrame, is_base: Column | None = None) -> DataFrame:
    """Normalize positive prices to the interest scale, so ``price_level`` is 100 at each study's maximum price.

    If ``is_base`` is given, only matching months determine the maximum, and studies with no such month are dropped.
    """
    price = col("avg_close_price")
    max_price = F.max(price if is_base is None else when(is_base, price)).over(
        Window.partitionBy("study_id")
    )
    normalized = study_months.filter(price > 0).withColumn(
        "price_level", 100 * price / max_price
    )
    return normalized.select(
        "study_id", "month_start", "price_level", "interest"
    ).dropna(subset=["price_level"])


def compute_coverage(
    studies: DataFrame, monthly_prices: DataFrame, current_interest: DataFrame
) -> DataFrame:
    """Count the months with a price, an interest value or both for each study."""
    price_months = monthly_prices.groupBy("symbol").agg(
        collect_list("month_start").alias("priced"),
        collect_list(when(col("first_day_price").isNull(), col("month_start"))).alias(
            "without_first_day"
        ),
    )
    interest_months = current_interest.groupBy("term").agg(
        collect_list("month_start").alias("searched")
    )
    with_prices = salted_join(studies, price_months, ["symbol"], ["study_id"], "left")
    joined = salted_join(
        with_prices,
        interest_months,
        ["term"],
        ["study_id"],
        "left",
        find_hot_keys(studies, ["term"]),
    )

    def count_months(months: Column | str) -> Column:
        return coalesce(array_size(months), lit(0)).cast("bigint")

    return joined.withColumn("shared", array_intersect("priced", "searched")).select(
        "study_id",
        count_months("priced").alias("n_price_months"),
        count_months("searched").alias("n_interest_months"),
        count_months("shared").alias("n_shared"),
        array_min("shared").alias("first_shared"),
        array_max("shared").alias("last_shared"),
        count_months(array_intersect("shared", "without_first_day")).alias(
            "n_without_first_day"
        ),
    )


def compute_returns_after_spikes(
    studies: DataFrame, monthly_prices: DataFrame, spikes: DataFrame
) -> DataFrame:
    """Compute each study's price one and three months after a search spike, as a ratio to the spike month's price."""
    forward_prices = monthly_prices.transform(
        with_month_price, "price_1m", 1
    ).transform(with_month_price, "price_3m", 3)
    return join_prices_and_interest(
        studies, forward_prices.filter(col("avg_close_price") > 0), spikes
    ).select(
        "study_id",
        "month_start",
        "interest",
        "baseline",
        (col("price_1m") / col("avg_close_price")).alias("ratio_1m"),
        (col("price_3m") / col("avg_close_price")).alias("ratio_3m"),
    )
