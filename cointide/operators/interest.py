"""Monthly search interest: an index from 0 to 100 per search term."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from cointide.functions.dates import month_index
from cointide.functions.parsing import parse_interest, parse_month
from cointide.functions.stats import mean
from cointide.operators.columns import compute_once, keep_max_per_key
from cointide.operators.joins import salted_join, sort_merge_join

EXPORT_KEY = ["term", "exported_at"]


def parse_interest_rows(raw: DataFrame) -> DataFrame:
    """Replace the two text columns with parsed ``month_start`` and ``interest``, null if invalid. No row is dropped."""
    parsed = compute_once(
        raw,
        month_start=parse_month("period_text"),
        interest=parse_interest("interest_text"),
    )
    return parsed.drop("period_text", "interest_text")


def filter_by_term(df: DataFrame, term: str) -> DataFrame:
    """Filter to one search term. The predicate is pushed down to the scan."""
    return df.filter(col("term") == term)


def newest_interest(typed: DataFrame) -> DataFrame:
    """Return the latest exported non-null value per term and month, breaking ties by the highest value."""
    valid = typed.dropna(subset=["month_start", "interest"])
    latest = keep_max_per_key(
        valid, ["term", "month_start"], ["exported_at", "interest"]
    )
    return latest.select("term", "month_start", "interest", "exported_at")


def export_values(typed: DataFrame) -> DataFrame:
    """Return the maximum non-null interest per export and month."""
    valid = typed.dropna(subset=["month_start", "interest"])
    return valid.groupBy(*EXPORT_KEY, "month_start").agg(
        F.max("interest").alias("interest")
    )


def export_factors(values: DataFrame) -> DataFrame:
    """Compute the ``factor`` that rescales each export in an ``export_values`` result to its term's latest export.

    The factor is the ratio of their sums over overlapping months, and is null unless both sums are positive.
    """
    by_month = map_from_entries(collect_list(struct("month_start", "interest"))).alias(
        "by_month"
    )
    latest_exports = values.groupBy("term").agg(
        F.max("exported_at").alias("exported_at")
    )
    latest_values = sort_merge_join(values, latest_exports, EXPORT_KEY)
    latest = latest_values.groupBy("term", col("exported_at").alias("latest_at")).agg(
        by_month
    )
    latest_interest = try_element_at("by_month", "month_start")
    export_mean = mean(when(latest_interest.isNotNull(), col("interest")))
    latest_mean = mean(latest_interest)
    factor = when(col("exported_at") == F.max("latest_at"), 1.0).when(
        (export_mean > 0) & (latest_mean > 0), latest_mean / export_mean
    )
    return (
        salted_join(values, latest, ["term"], ["exported_at"])
        .groupBy(*EXPORT_KEY)
        .agg(factor.alias("factor"))
    )


def combine_exports(values: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum rescaled interest per term and month, skipping exports with no factor."""
    rescaled = col("interest") * col("factor")
    return (
        sort_merge_join(values, factors.dropna(subset=["factor"]), EXPORT_KEY)
        .groupBy("term", "month_start")
        .agg(
            count("*").alias("n_exports"),
            mean(rescaled).alias("interest"),
            F.min(rescaled).alias("lowest"),
            F.max(rescaled).alias("highest"),
        )
    )


def find_interest_spikes(
    current_interest: DataFrame,
    baseline_months: int = 6,
    factor: float = 2.0,
    min_interest: float = 10.0,
) -> DataFrame:
    """Find months where a term's interest is at least ``factor`` times its mean over a gap-free preceding window."""
    window = (
        Window.partitionBy("term")
        .orderBy("month_no")
        .rangeBetween(-baseline_months, -1)
    )
    baseline = when(
        count("interest").over(window) == baseline_months, avg("interest").over(window)
    )
    return (
        current_interest.withColumn("month_no", month_index("month_start"))
        .select("term", "month_start", "interest", baseline.alias("baseline"))
        .filter(
            (col("interest") >= min_interest)
            & (col("interest") >= factor * col("baseline"))
        )
    )
