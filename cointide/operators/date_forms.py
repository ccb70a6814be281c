"""Detect the date formats of each price file to recover the quotes that strict parsing rejects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    regexp_extract,
    regexp_replace,
    rpad,
    trim,
    when,
)

from cointide.functions.parsing import parse_number, parse_time
from cointide.operators.joins import salted_join
from cointide.session import checkpoint

LOOSE_ISO_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d)(:\d\d)?(?:Z|[+-]\d\d:\d\d)?\z"
)
SLASH_DATE_PATTERN = r"^(\d\d)/(\d\d)/(\d{4})\z"


def classify_date_formats(lines: DataFrame) -> DataFrame:
    """Classify each line's date format and count ``n_lines`` per file, ``date_form``, ``quoted_at`` and close price.

    The format is ``strict``, ``iso_other`` (without seconds or with a time zone, which is ignored), ``month_first``,
    ``day_first`` or ``unreadable``. An ambiguous date such as 01/02/2021 is parsed as month-first, unless its file has
    more unambiguous day-first lines than unambiguous month-first lines.
    """
    date_text = trim("date_text")
    iso_prefix, seconds = (
        regexp_extract(date_text, LOOSE_ISO_TIME_PATTERN, group) for group in (1, 2)
    )
    candidates = {
        "strict": parse_time(date_text),
        "iso_other": parse_time(concat(iso_prefix, rpad(seconds, 3, ":00"))),
        "month_first": _parse_slash_date(date_text, "$3-$1-$2"),
        "day_first": _parse_slash_date(date_text, "$3-$2-$1"),
    }
    parsed = lines.withColumns(
        {**candidates, "close_price": parse_number("close_text")}
    )
    line_counts = checkpoint(
        parsed.groupBy("file_path", *candidates, "close_price").count()
    )

    is_valid = {name: col(name).isNotNull() for name in candidates}
    day_first_margin = F.sum(
        col("count")
        * (is_valid["day_first"].cast("int") - is_valid["month_first"].cast("int"))
    )
    file_date_order = line_counts.groupBy("file_path").agg(
        (day_first_margin > 0).alias("prefers_day")
    )
    date_format = (
        when(is_valid["strict"], "strict")
        .when(is_valid["iso_other"], "iso_other")
        .when(
            is_valid["day_first"] & (col("prefers_day") | ~is_valid["month_first"]),
            "day_first",
        )
        .when(is_valid["month_first"], "month_first")
        .otherwise("unreadable")
    )
    quoted_at = when(date_format == "day_first", col("day_first")).otherwise(
        coalesce(*candidates)
    )
    return (
        salted_join(
            line_counts, file_date_order, ["file_path"], [*candidates, "close_price"]
        )
        .groupBy(
            "file_path",
            date_format.alias("date_form"),
            quoted_at.alias("quoted_at"),
            "close_price",
        )
        .agg(F.sum("count").alias("n_lines"))
    )


def recover_quotes(classified: DataFrame) -> DataFrame:
    """Return the distinct quotes with a non-strict date format from a ``classify_date_formats`` result."""
    return classified.filter(col("date_form") != "strict").drop("n_lines").dropna()


def summarise_date_formats(classified: DataFrame) -> DataFrame:
    """Summarise a ``classify_date_formats`` result per file and format: line count, distinct quotes and time range."""
    quoted_at = when(col("close_price").isNotNull(), col("quoted_at"))
    return classified.groupBy("file_path", "date_form").agg(
        F.sum("n_lines").alias("n_lines"),
        count(quoted_at).alias("n_prices"),
        F.min(quoted_at).alias("first_at"),
        F.max(quoted_at).alias("last_at"),
    )


def _parse_slash_date(text: Column, iso_template: str) -> Column:
    return when(
        text.rlike(SLASH_DATE_PATTERN),
        parse_time(regexp_replace(text, SLASH_DATE_PATTERN, iso_template)),
    )
