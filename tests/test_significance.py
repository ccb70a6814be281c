import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cointide.operators.significance import (
    correlation_p_value,
    with_false_discovery_rate,
)
from cointide.sources.tables import literal_table
from tests.support import assert_rows


def test_p_values_match_numerical_integration(spark):
    def integrate_tail(correlation, n_pairs):
        angles = np.linspace(np.arcsin(abs(correlation)), np.pi / 2, 200_001)
        return np.trapezoid(np.cos(angles) ** (n_pairs - 3), angles)

    cases = [
        (r, n)
        for r in (-1.0, -0.6, 0.0, 0.05, 0.3, 0.99)
        for n in (3, 4, 5, 6, 7, 12, 77, 600)
    ]
    result_df = literal_table(spark, cases, "r double, n bigint").select(
        correlation_p_value(col("r"), col("n"))
    )
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        [integrate_tail(r, n) / integrate_tail(0, n) for r, n in cases], abs=1e-8
    )


def test_adjusted_p_values_match_benjamini_hochberg_with_ties_across_partitions(
    spark, spark_setting
):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    p_values = sorted([rng.random() ** 3 for _ in range(200)] + [0.02] * 100)
    adjusted = [p * len(p_values) / rank for rank, p in enumerate(p_values, 1)]
    result_df = with_false_discovery_rate(
        literal_table(spark, enumerate(p_values), "test int, p_value double")
    )
    assert_rows(
        result_df,
        [
            (n, p, min(adjusted[n:]), min(adjusted[n:]) <= 0.05)
            for n, p in enumerate(p_values)
        ],
    )
