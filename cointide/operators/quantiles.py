"""Exact medians for groups too large to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, percentile, percentile_approx

from cointide.operators.joins import salted_join


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values when the count is even.

    Spark's built-in median collects all of a group's distinct values in one task. This function first uses a mergeable
    quantile sketch to find narrow bounds guaranteed to contain the middle values. Clamping every value to those bounds
    preserves the median and leaves only about 4/``accuracy`` of the values distinct.
    """
    margin = 2 / accuracy
    non_null_df = df.select(*keys, value_col).dropna(subset=[value_col])
    quantiles = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds = non_null_df.groupBy(*keys).agg(
        quantiles[0].alias("low"), quantiles[1].alias("high")
    )
    value_counts = non_null_df.groupBy(*keys, value_col).count()
    clamped = least(greatest(value_col, "low"), "high")
    median = percentile(clamped, 0.5, col("count"))
    return (
        salted_join(value_counts, bounds, keys, [value_col])
        .groupBy(*keys)
        .agg(median.alias("median"))
    )
