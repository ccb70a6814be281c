"""Data quality checks for rejected rows, missing data and values that parse but are invalid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    lag,
    lit,
    lower,
    shiftright,
    sort_array,
    trim,
    unix_date,
    when,
)

from cointide.functions.dates import month_index
from cointide.functions.parsing import is_blank, is_censored
from cointide.operators.columns import compute_once
from cointide.operators.interest import parse_interest_rows
from cointide.operators.prices import parse_bars, parse_closes
from cointide.operators.shares import clean_shares

FULL_SCALE = 100


def with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    """Add the parsed timestamp, the parsed close and a rejection ``reason``, which is null for valid rows."""
    is_time_null = col("quoted_at").isNull()
    is_close_null = col("close_price").isNull()
    reason = (
        when(is_time_null & is_blank("date_text"), "missing_date")
        .when(is_time_null, "bad_date")
        .when(is_close_null & is_blank("close_text"), "missing_close")
        .when(is_close_null, "bad_close")
    )
    return parse_closes(raw_df).withColumn("reason", reason)


def count_bar_violations(raw_df: DataFrame, currency: str = "USD") -> DataFrame:
    """Count the raw OHLCV bars that violate each validation rule, per symbol."""
    is_readable = col("is_readable")
    low = col("low_price")
    high = col("high_price")
    within_range = col("open_price").between(low, high) & col("close_price").between(
        low, high
    )
    violations = {
        "n_unreadable": ~is_readable,
        "n_inverted": is_readable & (high < low),
        "n_outside": is_readable & (high >= low) & ~within_range,
        "n_nonpositive": is_readable & (col("close_price") <= 0),
        "n_negative_volume": is_readable & (col("volume") < 0),
        "n_other_currency": ~lower(trim("currency")).eqNullSafe(currency.lower()),
    }
    return (
        parse_bars(raw_df)
        .groupBy("symbol")
        .agg(count("*").alias("n_rows"), *_count_conditions(violations))
    )


def find_price_gaps(quotes: DataFrame) -> DataFrame:
    """Return each gap in a symbol's daily prices, with the number of days and month starts it covers."""
    previous_date = lag("trade_date").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    trade_dates = (
        quotes.select("symbol", "trade_date")
        .distinct()
        .withColumn("previous", previous_date)
    )
    gap_end = date_sub("trade_date", 1)
    return trade_dates.select(
        "symbol",
        date_add("previous", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "previous").alias("n_days"),
        (month_index(gap_end) - month_index("previous")).alias("n_month_starts"),
    ).filter(col("n_days") > 0)


def with_outlier_reason(
    daily_prices: DataFrame, radius_days: int = 7, factor: float = 3.0
) -> DataFrame:
    """Add the centred rolling median price and an outlier ``reason``, which is null for non-outliers."""
    window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(-radius_days, radius_days)
    )
    n_prices = array_size("nearby")
    median_expr = (
        get("nearby", shiftright(n_prices - 1, 1))
        + get("nearby", shiftright(n_prices, 1))
    ) / 2
    price = col("avg_close_price")
    median = col("local_median")
    reason = (
        when(price <= 0, "not_positive")
        .when((median > 0) & (price > factor * median), "too_high")
        .when(factor * price < median, "too_low")
    )
    return (
        daily_prices.select(
            "symbol",
            "trade_date",
            "avg_close_price",
            collect_list(price).over(window).alias("unsorted"),
        )
        .transform(compute_once, nearby=sort_array("unsorted"))
        .select(
            "symbol", "trade_date", "avg_close_price", median_expr.alias("local_median")
        )
        .withColumn("reason", reason)
    )


def find_outlier_days(daily_prices: DataFrame) -> DataFrame:
    """Return the days whose price is non-positive or far from the rolling median."""
    return with_outlier_reason(daily_prices).filter(col("reason").isNotNull())


def plausible_days(daily_prices: DataFrame) -> DataFrame:
    """Return the days not flagged by ``find_outlier_days``, with the price renamed to ``close_price``."""
    valid_df = with_outlier_reason(daily_prices).filter(col("reason").isNull())
    return valid_df.select(
        "symbol", "trade_date", col("avg_close_price").alias("close_price")
    )


def validate_exports(raw_df: DataFrame) -> DataFrame:
    """Check that each search-interest export is a complete monthly index that peaks at 100."""
    export_keys = ["term", "exported_at"]
    has_month = col("month_start").isNotNull()
    conditions = {
        "n_rows": lit(True),
        "n_bad_periods": ~has_month,
        "n_bad_values": col("interest").isNull(),
        "n_censored": col("is_censored"),
        "n_out_of_range": ~col("interest").between(0, FULL_SCALE),
    }
    parsed = parse_interest_rows(
        raw_df.withColumn("is_censored", is_censored("interest_text"))
    )
    monthly_stats = parsed.groupBy(*export_keys, "month_start").agg(
        *_count_conditions(conditions), F.max("interest").alias("peak")
    )
    n_expected_months = (
        month_index(F.max("month_start")) - month_index(F.min("month_start")) + 1
    )
    export_stats = monthly_stats.groupBy(*export_keys).agg(
        *[F.sum(name).alias(name) for name in conditions],
        count_if(has_month & (col("n_rows") > 1)).alias("n_repeated_months"),
        coalesce(n_expected_months - count("month_start"), lit(0)).alias(
            "n_missing_months"
        ),
        F.max("peak").alias("peak"),
    )
    max_errors = greatest(
        "n_bad_periods",
        "n_bad_values",
        "n_out_of_range",
        "n_repeated_months",
        "n_missing_months",
    )
    return export_stats.withColumn(
        "is_sound", col("peak").eqNullSafe(FULL_SCALE) & (max_errors == 0)
    )


def validate_wave_totals(raw_df: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Check that each panel, trait and year has non-conflicting group shares summing to 100 within ``tolerance``."""
    wave_keys = ["panel_id", "trait", "yr"]
    wave_stats = (
        clean_shares(raw_df)
        .distinct()
        .groupBy(*wave_keys)
        .agg(
            count_distinct("grp").alias("n_groups"),
            F.round(F.sum("pct"), 6).alias("total_pct"),
            count("*").alias("n_rows"),
            count("pct").alias("n_shares"),
            bool_or(~col("pct").between(0, FULL_SCALE)).alias("out_of_range"),
        )
    )
    status = (
        when(col("n_rows") > col("n_groups"), "conflict")
        .when(col("n_shares") < col("n_rows"), "incomplete")
        .when(col("out_of_range"), "out_of_range")
        .when(
            ~col("total_pct").between(FULL_SCALE - tolerance, FULL_SCALE + tolerance),
            "off_total",
        )
        .otherwise("ok")
    )
    return wave_stats.select(
        *wave_keys, "n_groups", "total_pct", status.alias("status")
    )


def _count_conditions(conditions: dict[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]
