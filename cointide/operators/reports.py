"""Reporting tables for the study's charts and printed summaries."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    log10,
    row_number,
    spark_partition_id,
    when,
    year,
)

from cointide.functions.dates import is_new_year, month_label, month_of
from cointide.functions.stats import mean
from cointide.operators.prices import QUOTE_KEY, filter_new_year_quotes, parse_closes
from cointide.operators.shares import SERIES_KEYS, YearRange, fill_share_gaps
from cointide.operators.studies import join_prices_and_interest
from cointide.session import checkpoint
from cointide.settings import PROFILE_YEARS, REGIME_COUNT

PREVIEW_ROWS = 20


def build_annual_price_chart(quotes: DataFrame) -> DataFrame:
    """Return the 1 January closes with their year and log10 price, which is null for non-positive closes."""
    columns = {"yr": year("trade_date"), "log10_price": log10("close_price")}
    return filter_new_year_quotes(quotes).withColumns(columns).drop("trade_date")


def build_interest_chart(
    parsed_interest: DataFrame, keys: Sequence[str] = ("term", "exported_at")
) -> DataFrame:
    """Return interest rows with a valid month, sorted for plotting. Null values are kept as gaps in the line.

    The input partition ID breaks ties, so the sort can split a skewed month across partitions.
    """
    valid_df = parsed_interest.dropna(subset=["month_start"])
    chart = valid_df.select(
        *keys,
        "month_start",
        month_label("month_start").alias("month_label"),
        "interest"
    )
    return (
        chart.withColumn("task", spark_partition_id())
        .orderBy(*keys, "month_start", "task")
        .drop("task")
    )


def build_profile_chart(
    shares: DataFrame, years: YearRange = PROFILE_YEARS
) -> DataFrame:
    """Return each investor group's share for every year in ``years``, flagging estimated values."""
    is_estimated = col("fill_kind").isin("interpolated", "carried")
    return fill_share_gaps(shares, years).select(
        *SERIES_KEYS, "yr", "pct", is_estimated.alias("estimated")
    )


def summarize_regimes(
    labelled_df: DataFrame,
    k: int = REGIME_COUNT,
    keys: Sequence[str] = (),
    price: str = "avg_close_price",
) -> DataFrame:
    """Compute the month count, mean ``price`` and mean interest for each regime."""
    return labelled_df.groupBy(*keys, "cluster", "regime").agg(
        count("*").alias("n_months"),
        mean(price).alias("mean_price"),
        mean("interest").alias("mean_interest"),
        lit(k).alias("k"),
    )


def regime_chart(labelled_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union the labelled months with one centroid per regime and add log10 prices."""
    months = labelled_df.withColumnRenamed("avg_close_price", "price").withColumn(
        "kind", lit("month")
    )
    centroids = (
        summarize_regimes(labelled_df, keys=keys)
        .withColumnsRenamed({"mean_price": "price", "mean_interest": "interest"})
        .withColumn("kind", lit("centroid"))
    )
    return months.unionByName(centroids, allowMissingColumns=True).select(
        *keys,
        "kind",
        "month_start",
        "cluster",
        "regime",
        "price",
        log10("price").alias("log10_price"),
        "interest"
    )


def build_asset_comparison(monthly_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union monthly prices across sources, add log10 prices and rebase each series' first positive price to 100."""
    source_dfs = [
        df.withColumn("price_source", lit(source))
        for source, df in monthly_by_source.items()
    ]
    price = col("avg_close_price")
    positive_price = when(price > 0, price)
    base_price = first(positive_price, True).over(
        Window.partitionBy("price_source", "symbol").orderBy("month_start")
    )
    return reduce(DataFrame.unionByName, source_dfs).select(
        "price_source",
        "symbol",
        "month_start",
        price.alias("price"),
        log10(price).alias("log10_price"),
        (100 * positive_price / base_price).alias("rebased"),
    )


def get_top_movers(changes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` symbols by price change per month. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("pct_change"), "symbol"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = changes.dropna(subset=["pct_change"]).select(
        "month_start", rank, "symbol", "pct_change"
    )
    return ranked.filter(col("place") <= top_n)


def build_yearly_overview(
    filled_shares: DataFrame, monthly_prices: DataFrame, monthly_interest: DataFrame
) -> DataFrame:
    """Join yearly mean group shares with one symbol's mean price and one term's mean interest.

    The broadcast sides have one row per calendar year.
    """

    def compute_yearly_mean(
        df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        return broadcast(
            df.groupBy(year("month_start").alias("yr")).agg(
                avg(value_col).alias(output_col)
            )
        )

    return (
        filled_shares.dropna(subset=["pct"])
        .groupBy("trait", "grp", "yr")
        .agg(count("*").alias("n_panels"), avg("pct").alias("mean_pct"))
        .join(
            compute_yearly_mean(monthly_prices, "avg_close_price", "mean_price"),
            "yr",
            "left",
        )
        .join(
            compute_yearly_mean(monthly_interest, "interest", "mean_interest"),
            "yr",
            "left",
        )
        .select(
            "trait", "grp", "yr", "n_panels", "mean_pct", "mean_price", "mean_interest"
        )
    )


def count_rows_by_stage(
    raw_prices: DataFrame, parsed_interest: DataFrame, studies: DataFrame
) -> DataFrame:
    """Count the rows remaining after each pipeline stage, from the raw inputs to the clustering input.

    Prices are read once and counted per month. The join size is derived from the counts without materializing its rows.
    """
    is_valid_quote = col("quoted_at").isNotNull() & col("close_price").isNotNull()
    price_counts = checkpoint(
        parse_closes(raw_prices)
        .groupBy(*QUOTE_KEY)
        .count()
        .groupBy(
            "symbol", when(is_valid_quote, month_of("quoted_at")).alias("month_start")
        )
        .agg(
            F.sum("count").alias("n_raw"),
            count_if(is_valid_quote).alias("n_quotes"),
            count_if(is_valid_quote & is_new_year("quoted_at")).alias("n_annual"),
        )
    )
    interest_counts = parsed_interest.groupBy("term", "month_start").agg(
        count("*").alias("n_lines"), count("interest").alias("n_values")
    )
    price_stages = _aggregate_stage_counts(
        price_counts,
        prices_read=F.sum("n_raw"),
        prices_readable=F.sum(when(col("month_start").isNotNull(), col("n_raw"))),
        prices_distinct=F.sum("n_quotes"),
        prices_annual=F.sum("n_annual"),
        price_months=count("month_start"),
    )
    interest_stages = _aggregate_stage_counts(parsed_interest, interest_read=count("*"))
    joined = join_prices_and_interest(studies, price_counts, interest_counts)
    join_stages = _aggregate_stage_counts(
        joined, joined=F.sum("n_lines"), joined_complete=F.sum("n_values")
    )
    return price_stages.unionByName(interest_stages).unionByName(join_stages)


def preview(
    df: DataFrame, sort_cols: Sequence[str], n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` ordered by ``sort_cols``. Spark keeps that many per task, avoiding a full sort."""
    return df.orderBy(*sort_cols).limit(n_rows)


def _aggregate_stage_counts(df: DataFrame, **agg_exprs: Column) -> DataFrame:
    counts = df.agg(
        *[coalesce(expr, lit(0)).alias(stage) for stage, expr in agg_exprs.items()]
    )
    return counts.unpivot([], list(agg_exprs), "stage", "n_rows")
