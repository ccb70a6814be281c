"""Statistical functions that return null for undefined results instead of returning NaN or raising an error."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from cointide.functions import ColumnOrName, as_column

MIN_PAIRS = 3


def veltkamp_split(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a double into high and low 26-bit parts using Veltkamp's method.

    Each part sums exactly over millions of values of similar magnitude, so the sums are order-independent.
    """
    value = as_column(value).cast("double")
    scaled = value * (2.0**27 + 1)
    high = nanvl(scaled - (scaled - value), value)
    return high, nanvl(value - high, lit(0.0))


def mean(value: ColumnOrName) -> Column:
    """Aggregate function: compute a mean that is independent of row order.

    A plain average rounds after every addition. Two coins with identical prices could then fail to tie, and a coin
    pegged at 0.1 would show tiny spurious price changes.
    """
    high, low = veltkamp_split(value)
    return mean_from_sums(F.sum(high), F.sum(low), F.count(value))


def mean_from_sums(high_sum: Column, low_sum: Column, count: Column) -> Column:
    """Compute ``mean`` from pre-aggregated sums of the ``veltkamp_split`` parts."""
    return try_divide(high_sum, count) + try_divide(low_sum, count)


def varies(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Aggregate function: check for multiple distinct values. Exact, unlike comparing a rounded variance to zero."""
    return _apply_window(F.min(value), over) < _apply_window(F.max(value), over)


def pearson(x: ColumnOrName, y: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Aggregate function: correlate complete pairs; null for fewer than three pairs or a constant column."""
    x, y = _mask_incomplete_pairs(x, y)
    is_defined = (
        (_apply_window(F.count(x), over) >= MIN_PAIRS)
        & varies(x, over)
        & varies(y, over)
    )
    stddev_product = _apply_window(stddev_pop(x), over) * _apply_window(
        stddev_pop(y), over
    )
    return when(
        is_defined,
        nanvl(
            try_divide(_apply_window(covar_pop(x, y), over), stddev_product), lit(None)
        ),
    )


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate function: fit the OLS slope of ``y`` on ``x``; 0 for constant ``y``, null for constant ``x``."""
    x, y = _mask_incomplete_pairs(x, y)
    return when(
        varies(x),
        when(varies(y), try_divide(covar_pop(x, y), var_pop(x))).otherwise(0.0),
    )


def linear_interpolate(
    x: Column, x0: Column, y0: Column, x1: Column, y1: Column
) -> Column:
    """Linearly interpolate the value at ``x`` from (x0, y0) and (x1, y1)."""
    return y0 + (y1 - y0) * (x - x0) / (x1 - x0)


def _mask_incomplete_pairs(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    x, y = as_column(x), as_column(y)
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def _apply_window(aggregate: Column, over: WindowSpec | None) -> Column:
    return aggregate if over is None else aggregate.over(over)
