"""Strict parsers for raw input strings. Each trims spaces and returns null for invalid input.

Spark's casts alone are too permissive (they accept ``2021-3``, ``NaN`` or ``12d``), so a regex validates the format
and the cast then validates the value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    to_timestamp_ntz,
    trim,
    try_to_timestamp,
    when,
    year,
)

from cointide.functions import ColumnOrName, as_column

TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
MONTH_PATTERN = r"^(?!0000)\d\d\d\d-\d\d\z"
NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
MONEY_PATTERN = r"^\$(\d++(?:\.\d++)?)[KMB]?\z"
PERCENTAGE_PATTERN = r"^([+-]?\d++(?:\.\d++)?)%\z"

# Sentinel that search-interest exports use for values below the reporting threshold.
BELOW_THRESHOLD = "<1"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, as_column(number))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def parse_time(text: ColumnOrName, time_format: str | None = None) -> Column:
    """Parse a ``timestamp_ntz`` using the given Spark format, or ``yyyy-MM-dd`` with an optional ``HH:mm:ss``."""
    text = trim(text)
    if time_format:
        format_col = lit(time_format)
        return when(
            year(try_to_timestamp(text, format_col)).between(1, 9999),
            to_timestamp_ntz(text, format_col),
        )
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal with optional sign and exponent as a finite double. Adding zero normalizes ``-0`` to ``0``."""
    text = trim(text)
    number = text.try_cast("double")
    return when((F.abs(number) < math.inf) & text.rlike(NUMBER_PATTERN), number + 0.0)


def parse_month(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM`` as the first day of that month."""
    text = trim(text)
    return when(text.rlike(MONTH_PATTERN), text.try_cast("date"))


def is_censored(text: ColumnOrName) -> Column:
    """Check whether a search-interest string is the below-threshold sentinel."""
    return trim(text).eqNullSafe(BELOW_THRESHOLD)


def parse_interest(text: ColumnOrName) -> Column:
    """Parse a search-interest value, mapping the below-threshold sentinel to 0."""
    return when(is_censored(text), 0.0).otherwise(parse_number(text))


def parse_money(text: ColumnOrName) -> Column:
    """Parse a dollar amount such as ``$4.27M``. The suffix becomes an exponent to avoid extra rounding error."""
    text = trim(text)
    exponent = (
        when(text.endswith("K"), "e3")
        .when(text.endswith("M"), "e6")
        .when(text.endswith("B"), "e9")
        .otherwise("")
    )
    return concat(regexp_extract(text, MONEY_PATTERN, 1), exponent).try_cast("double")


def parse_percentage(text: ColumnOrName) -> Column:
    """Parse a percentage, e.g. ``-4.5%`` as -4.5."""
    return regexp_extract(trim(text), PERCENTAGE_PATTERN, 1).try_cast("double") + 0.0


def single_precision(number: ColumnOrName) -> Column:
    """Cast to the nearest 32-bit float, to match tools that store prices in single precision."""
    return as_column(number).try_cast("float")
