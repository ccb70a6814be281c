"""Build profiles: unit vectors of a coin's twelve monthly price changes in one year.

Changes are mean-centred and L2-normalized, so the dot product of two profiles is their Pearson correlation, and a
correlation of ``c`` corresponds to a Euclidean distance of ``sqrt(2 - 2c)``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, sqrt, when, year

from cointide.functions.parsing import finite_or_null
from cointide.functions.stats import varies
from cointide.operators.columns import compute_once

N_MONTHS = 12


def build_yearly_profiles(changes: DataFrame) -> DataFrame:
    """Return ``yr``, ``symbol`` and ``unit`` for each coin and year with a complete, non-constant monthly series."""
    months = {f"month_{month}": month for month in range(1, N_MONTHS + 1)}
    change = finite_or_null("pct_change")
    month_columns = [
        F.max(when(F.month("month_start") == month, change)).alias(name)
        for name, month in months.items()
    ]
    is_profile = (count(change) == N_MONTHS) & varies(change)
    pivoted = changes.groupBy(year("month_start").alias("yr"), "symbol").agg(
        *month_columns, is_profile.alias("is_profile")
    )
    centred = [col(name) - col("mean") for name in months]
    return (
        pivoted.filter("is_profile")
        .transform(compute_once, mean=sum(map(col, months)) / N_MONTHS)
        .transform(compute_once, length=sqrt(sum(value * value for value in centred)))
        .select(
            "yr",
            "symbol",
            array(*[value / col("length") for value in centred]).alias("unit"),
        )
    )


def to_unit_matrix(profiles: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``unit`` column to a matrix with one row per profile."""
    return np.asarray(pc.list_flatten(profiles["unit"])).reshape(-1, N_MONTHS)


def correlation_to_distance(correlation: np.ndarray | float) -> np.ndarray:
    """Convert the correlation between two profiles to their Euclidean distance."""
    return np.sqrt(np.maximum(2 - 2 * correlation, 0))
