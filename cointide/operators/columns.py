"""Helpers for renaming, selecting and computing columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from cointide.functions.parsing import finite_or_null, single_precision


def rename_by_position(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns by position. Useful when headers contain data, such as the search term."""
    if len(names) > len(rows.columns):
        raise ValueError(
            f"Expected at least {len(names)} columns, found {rows.columns}."
        )
    return rows.toDF(*names, *rows.columns[len(names) :])


def tag_symbol(rows: DataFrame, symbol: str) -> DataFrame:
    """Set the ``symbol`` column to a constant, overwriting any existing values."""
    return rows.withColumn("symbol", lit(symbol))


def drop_incomplete(rows: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or non-finite value in any of ``numeric_cols``."""
    return rows.filter(
        reduce(and_, [finite_or_null(name).isNotNull() for name in numeric_cols])
    )


def round_to_float32(rows: DataFrame, col_name: str) -> DataFrame:
    """Round a column to the nearest float32 value, or null on overflow.

    The column remains a double so that averaging loses no further precision.
    """
    return rows.withColumn(
        col_name, finite_or_null(single_precision(col_name).cast("double"))
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into every filter that uses it, which would parse each string
    twice. Generator output is evaluated only once.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(struct_col)))


def keep_max_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest ``order_cols`` values, compared in order with nulls lowest.

    Uses an aggregate rather than a window, so duplicates are reduced map-side before the shuffle.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("greatest"))
        .select(*keys, "greatest.*")
    )
