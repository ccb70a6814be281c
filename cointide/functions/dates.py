"""Calendar keys. All timestamps are timezone-naive, so 23:59:59 never shifts to another date."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, month, substring_index, trunc, year

from cointide.functions import ColumnOrName, as_column


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(day_of(day).cast("string"), "-", 2)


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index for month differences and range windows."""
    return year(day) * 12 + month(day)


def is_month_start(day: ColumnOrName) -> Column:
    """Check whether the date is the first of its month."""
    return dayofmonth(day) == 1


def is_new_year(day: ColumnOrName) -> Column:
    """Check whether the date is 1 January."""
    return (month(day) == 1) & is_month_start(day)
