"""Parse raw price rows into quotes and aggregate them into daily, monthly and yearly prices.

A quote is a distinct (symbol, quoted_at, close_price). Zero and negative closes are retained; they are validated
in ``cointide.operators.quality``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    first,
    lag,
    lead,
    ltrim,
    max_by,
    min_by,
    row_number,
    sequence,
    substring,
    try_divide,
    when,
    year,
)

from cointide.functions.dates import (
    day_of,
    is_month_start,
    is_new_year,
    month_index,
    month_of,
)
from cointide.functions.parsing import parse_number, parse_time
from cointide.functions.stats import mean
from cointide.operators.columns import compute_once, keep_max_per_key

QUOTE_KEY = ["symbol", "quoted_at", "close_price"]

# Maps each OHLCV column of a price bar to the raw text column it is parsed from.
BAR_NUMERIC_COLUMNS = {
    "close_price": "close_text",
    "open_price": "open_text",
    "high_price": "high_text",
    "low_price": "low_text",
    "volume": "volume_text",
}


def parse_closes(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Add ``quoted_at`` and ``close_price``, null if unparseable. Any ``time_format`` is tried before the default."""
    quoted_at = coalesce(
        *[
            parse_time("date_text", fmt)
            for fmt in dict.fromkeys([time_format or None, None])
        ]
    )
    return compute_once(
        raw, quoted_at=quoted_at, close_price=parse_number("close_text")
    )


def parse_bars(raw: DataFrame) -> DataFrame:
    """Add ``quoted_at``, the five OHLCV columns, and an ``is_readable`` flag that is true when all six parse."""
    ohlcv_cols = {
        name: parse_number(text_col) for name, text_col in BAR_NUMERIC_COLUMNS.items()
    }
    is_readable = col("quoted_at").isNotNull()
    for name in ohlcv_cols:
        is_readable &= col(name).isNotNull()
    return compute_once(
        raw, quoted_at=parse_time("date_text"), **ohlcv_cols
    ).withColumn("is_readable", is_readable)


def filter_valid_closes(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Return the raw rows with a parseable timestamp and close, including duplicates."""
    return parse_closes(raw, time_format).dropna(subset=["quoted_at", "close_price"])


def clean_quotes(
    raw: DataFrame, series: Sequence[str] = ("symbol",), time_format: str | None = None
) -> DataFrame:
    """Parse and deduplicate raw rows into quotes, and add ``trade_date``.

    Deduplication runs after parsing, so formatting differences are ignored, and before the timestamp is truncated to a
    date, so equal closes at different times of the same day are both kept.
    """
    quotes = (
        filter_valid_closes(raw, time_format)
        .select(*series, "quoted_at", "close_price")
        .distinct()
    )
    return quotes.withColumn("trade_date", day_of("quoted_at"))


def filter_by_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Filter to one coin. The predicate is pushed down to the scan."""
    return df.filter(col("symbol") == symbol)


def filter_month_start_rows(raw: DataFrame) -> DataFrame:
    """Pre-filter on the raw date text to rows that may fall on the first of a month, to avoid parsing the rest."""
    return raw.filter(substring(ltrim("date_text"), len("yyyy-MM-"), 3) == "-01")


def daily_prices(quotes: DataFrame) -> DataFrame:
    """Compute the quote count and mean close per coin and day."""
    return quotes.groupBy("symbol", "trade_date").agg(
        count("*").alias("n_prices"), mean("close_price").alias("avg_close_price")
    )


def monthly_prices(quotes: DataFrame) -> DataFrame:
    """Compute the quote count, distinct day count, mean close and first-day mean close per coin and calendar month.

    Days are counted with a bitmask, which avoids the extra shuffle of a distinct count.
    """
    day_bit = expr("shiftleft(1L, dayofmonth(trade_date))")
    return quotes.groupBy("symbol", month_of("trade_date").alias("month_start")).agg(
        count("*").alias("n_prices"),
        bit_count(bit_or(day_bit)).cast("bigint").alias("n_days"),
        mean("close_price").alias("avg_close_price"),
        mean(when(is_month_start("trade_date"), col("close_price"))).alias(
            "first_day_price"
        ),
    )


def monthly_means(quotes: DataFrame, series: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compute each month's price as the unweighted mean of its quotes."""
    by_month = quotes.groupBy(*series, month_of("trade_date").alias("month_start"))
    return by_month.agg(mean("close_price").alias("avg_close_price"))


def first_day_means(
    quotes: DataFrame, series: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute each month's price as the mean of its first-day quotes, omitting months that have none."""
    return monthly_means(quotes.filter(is_month_start("trade_date")), series)


MONTHLY_PRICING_METHODS = {"monthly_mean": monthly_means, "first_day": first_day_means}


def filter_new_year_quotes(quotes: DataFrame) -> DataFrame:
    """Filter to quotes dated 1 January, with no fallback to a nearby date."""
    return quotes.filter(is_new_year("trade_date"))


def with_month_price(monthly: DataFrame, name: str, offset: int) -> DataFrame:
    """Add the coin's price ``offset`` calendar months later (earlier if negative); null if that month has none."""
    offset_window = (
        Window.partitionBy("symbol").orderBy("month_no").rangeBetween(offset, offset)
    )
    indexed = monthly.withColumn("month_no", month_index("month_start"))
    return indexed.withColumn(name, first("avg_close_price").over(offset_window)).drop(
        "month_no"
    )


def with_monthly_change(monthly: DataFrame) -> DataFrame:
    """Add the previous calendar month's price and ``pct_change``, the relative month-over-month change."""
    return with_month_price(monthly, "prev_close_price", -1).withColumn(
        "pct_change", try_divide("avg_close_price", "prev_close_price") - 1
    )


def new_year_values(daily: DataFrame) -> DataFrame:
    """Return each coin's latest positive price as of every 1 January in its date range, with the year-over-year ratio.

    This as-of lookup avoids a join by exploding each price into one row per 1 January in its validity interval, which
    ends the day before the next price.
    """
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    valid_until = coalesce(date_sub(lead("trade_date").over(by_day), 1), "trade_date")
    intervals = daily.filter(col("avg_close_price") > 0).withColumns(
        {"first_yr": year(date_sub("trade_date", 1)) + 1, "last_yr": year(valid_until)}
    )
    yearly_prices = intervals.filter(col("first_yr") <= col("last_yr")).select(
        "symbol",
        explode(sequence("first_yr", "last_yr")).alias("yr"),
        col("trade_date").alias("price_date"),
        col("avg_close_price").alias("close_price"),
    )
    prev_year_price = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("yr")
    )
    return yearly_prices.withColumn("year_ratio", col("close_price") / prev_year_price)


def build_monthly_candles(raw: DataFrame) -> DataFrame:
    """Build monthly OHLCV candles from the latest version of each valid bar."""
    valid_bars = parse_bars(raw).filter("is_readable")
    latest_bars = keep_max_per_key(
        valid_bars, ["symbol", "quoted_at"], ["loaded_at", *BAR_NUMERIC_COLUMNS]
    )
    return latest_bars.groupBy(
        "symbol", month_of("quoted_at").alias("month_start")
    ).agg(
        min_by("open_price", "quoted_at").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "quoted_at").alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("n_bars"),
    )


def build_close_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each close, with validity intervals based on load time.

    Rows are first deduplicated to one per key and load, so the number of loads bounds each window partition's size.
    """
    by_load = Window.partitionBy("symbol", "quoted_at").orderBy("loaded_at")
    loads = (
        filter_valid_closes(raw)
        .groupBy("symbol", "quoted_at", "loaded_at")
        .agg(F.max("close_price").alias("close"))
    )
    is_change = ~col("close").eqNullSafe(lag("close").over(by_load))
    changes = loads.withColumn("is_change", is_change).filter("is_change")
    return changes.select(
        "symbol",
        "quoted_at",
        row_number().over(by_load).alias("version_no"),
        col("close").alias("close_price"),
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(by_load).alias("valid_to"),
    )
