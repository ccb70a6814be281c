"""Significance tests for correlations, with multiple-testing correction."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    when,
)

from cointide.session import checkpoint

FALSE_DISCOVERY_RATE = 0.05


def correlation_p_value(correlation: Column, n_pairs: Column) -> Column:
    """Compute the two-sided p-value of the t-test for zero correlation. Requires at least three pairs.

    For integer degrees of freedom the t distribution's CDF is a finite series (Abramowitz and Stegun, 26.7.3 and
    26.7.4), evaluated here from the last term to the first.
    """
    r = least(F.abs(correlation), lit(1.0))
    dof = n_pairs - 2
    one_minus_r2 = (1 - r) * (1 + r)
    factors = F.filter(
        sequence(dof, lit(1), lit(-2)), lambda factor: (factor < dof) & (factor > 1)
    )
    series = aggregate(
        factors,
        lit(1.0),
        lambda acc, factor: 1 + acc * one_minus_r2 * (factor - 1) / factor,
    )
    odd_dof_prob = (
        2
        / math.pi
        * (asin(r) + when(dof > 1, r * sqrt(one_minus_r2) * series).otherwise(0.0))
    )
    return greatest(
        1 - when(dof % 2 == 0, r * series).otherwise(odd_dof_prob), lit(0.0)
    )


def with_false_discovery_rate(
    tests: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` and a ``significant`` flag for each distinct row's ``p_value``.

    Tests are range-partitioned by p-value to avoid a single-task sort. One summary row per partition gives each
    partition its rank offset and the minimum adjusted p-value of all later partitions.
    """
    sort_cols = ["p_value", *[name for name in tests.columns if name != "p_value"]]
    partitioned = checkpoint(
        checkpoint(tests)
        .repartitionByRange(*sort_cols)
        .withColumn("part", spark_partition_id())
    )
    across_partitions = Window.orderBy("part")
    within_partition = Window.partitionBy("part").orderBy(*sort_cols)
    sum_counts_over = F.sum("count").over
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select(
            "part",
            (sum_counts_over(across_partitions) - col("count")).alias("n_before"),
            sum_counts_over(
                across_partitions.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ).alias("n_tests"),
        )
    )
    adjusted_p = (
        col("p_value")
        * col("n_tests")
        / (col("n_before") + row_number().over(within_partition))
    )
    ranked = partitioned.join(broadcast(offsets), "part").withColumn(
        "adjusted", adjusted_p
    )

    later_partitions = Window.orderBy(desc("part")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_mins = ranked.groupBy("part").agg(F.min("adjusted").alias("lowest"))
    suffix_mins = partition_mins.select(
        "part", F.min("lowest").over(later_partitions).alias("following")
    )
    running_min = F.min("adjusted").over(
        Window.partitionBy("part").orderBy(desc("p_value"))
    )
    q_value = least(running_min, "following").alias("q_value")
    adjusted_tests = ranked.join(broadcast(suffix_mins), "part").select(
        *tests.columns, q_value
    )
    return adjusted_tests.withColumn("significant", col("q_value") <= rate)
