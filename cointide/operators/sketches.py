"""Approximate aggregations using fixed-size sketches, so high-volume symbols need no more memory than others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    xxhash64,
    year,
)

from cointide.functions.dates import day_of, month_label, month_of

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_yearly_quantiles(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate close price quantiles per symbol and year, with a relative rank error of at most 1/``accuracy``."""
    estimates = percentile_approx("close_price", list(QUANTILES.values()), accuracy)
    return quotes.groupBy("symbol", year("trade_date").alias("yr")).agg(
        count("*").alias("n_prices"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    )


def build_monthly_activity_sketches(
    valid_quotes: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Build monthly row counts and HyperLogLog sketches of symbols and symbol-days (0.8% standard error by default)."""
    return valid_quotes.groupBy(month_of("quoted_at").alias("month_start")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("symbol"), log2_buckets).alias("symbols"),
        hll_sketch_agg(xxhash64("symbol", day_of("quoted_at")), log2_buckets).alias(
            "symbol_days"
        ),
    )


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct-count estimates per month, per year and overall (``all``)."""
    month = month_label("month_start")
    periods = sketches.withColumn(
        "period_label", explode(array(month, substring_index(month, "-", 1)))
    )
    agg_exprs = [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("symbols")).alias("n_symbols"),
        hll_sketch_estimate(hll_union_agg("symbol_days")).alias("n_symbol_days"),
    ]
    overall = sketches.agg(lit("all").alias("period_label"), *agg_exprs)
    return periods.groupBy("period_label").agg(*agg_exprs).unionByName(overall)
