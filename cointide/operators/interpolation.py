"""Fill gaps in keyed series by linear interpolation."""

from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    datediff,
    desc,
    explode,
    last,
    lead,
    lit,
    map_from_entries,
    raise_error,
    sequence,
    struct,
    try_element_at,
    when,
)

from cointide.functions.stats import linear_interpolate
from cointide.operators.joins import repartition_rows


def densify(
    df: DataFrame, keys: Sequence[str], x: str, y: str, span: tuple[int, int]
) -> DataFrame:
    """Expand each series to one row per integer ``x`` in ``span``, with a null ``y`` for missing points.

    Rows outside the span are dropped, but their series still gets a full grid. A duplicate ``x`` fails the job.
    """
    start, end = span
    if start > end:
        raise ValueError(f"The span {span} ends before it starts.")
    x_in_span = when(col(x).between(start, end), col(x))
    points = df.groupBy(*keys, x_in_span.alias(x)).agg(
        count("*").alias("n_rows"), F.max(y).alias(y)
    )
    error_message = concat_ws(" ", lit(f"Repeated {x}"), x, lit("in series"), *keys)
    value = when(col("n_rows") > 1, raise_error(error_message)).otherwise(col(y))
    entry = when(col(x).isNotNull(), struct(x, value))
    series = points.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("known")
    )
    grid = series.withColumn(x, explode(sequence(lit(start), lit(end))))
    return grid.select(*keys, x, try_element_at("known", col(x)).alias(y))


def interpolate(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fill each null ``y`` from the nearest known points in its series and record the method in ``fill_kind``.

    Values between two known points are linearly ``interpolated`` on ``x``, values after the last are forward-filled
    (``carried``), and values before the first stay null (``unknown``). The next known point comes from a descending
    running window, because Spark recomputes an unbounded-following frame for every row.
    """
    known_point = when(col(y).isNotNull(), struct(col(x).alias("x"), col(y).alias("y")))
    running_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_neighbours = df.withColumns(
        {
            "known_before": last(known_point, ignorenulls=True).over(
                running_window.orderBy(x)
            ),
            "known_after": last(known_point, ignorenulls=True).over(
                running_window.orderBy(desc(x))
            ),
        }
    )
    before = col("known_before")
    after = col("known_after")
    fill_kind = (
        when(col(y).isNotNull(), "observed")
        .when(before.isNull(), "unknown")
        .when(after.isNull(), "carried")
        .otherwise("interpolated")
    )
    estimate = when(
        col(y).isNull(),
        linear_interpolate(col(x), before["x"], before["y"], after["x"], after["y"]),
    )
    filled = with_neighbours.withColumns(
        {y: coalesce(estimate, before["y"]), "fill_kind": fill_kind}
    )
    return filled.drop("known_before", "known_after")


def fill_with_pandas(
    grid: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    fill_func: Callable[[pd.Series], pd.Series],
) -> DataFrame:
    """Apply a pandas function to each series of a ``densify`` grid, for fill methods that ``interpolate`` lacks.

    ``fill_func`` receives the values indexed by ascending ``x`` and may return a series of a different length. The
    grid's span bounds the input size of each call.
    """

    def fill_series(series: pa.Table) -> pa.Table:
        filled = fill_func(
            pd.Series(series[y].to_numpy(), index=series[x].to_numpy()).sort_index()
        )
        key_arrays = {name: pa.repeat(series[name][0], len(filled)) for name in keys}
        return pa.table(
            {
                **key_arrays,
                x: pa.array(filled.index, series[x].type),
                y: pa.array(filled, pa.float64()),
            }
        )

    points = grid.select(*keys, x, col(y).cast("double"))
    return (
        repartition_rows(points, *keys)
        .groupBy(*keys)
        .applyInArrow(fill_series, points.schema.toNullable())
    )


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Interpolate a gap-free daily series per coin, from its first to its last day with a price.

    Each row is exploded into the days up to the next observed price, which avoids building and joining a date spine.
    """
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    segments = daily.withColumns(
        {
            "n_days": coalesce(
                datediff(lead("trade_date").over(by_day), "trade_date"), lit(1)
            ),
            "next_price": lead("avg_close_price").over(by_day),
        }
    )
    day_offset = col("step")
    price = col("avg_close_price")
    estimate = linear_interpolate(
        day_offset, lit(0), price, col("n_days"), col("next_price")
    )
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("n_days") - 1))
    ).select(
        "symbol",
        date_add("trade_date", day_offset).alias("trade_date"),
        when(day_offset > 0, estimate).otherwise(price).alias("close_price"),
        (day_offset > 0).alias("estimated"),
    )
