"""Survey results: each group's share of a panel's investors, by year."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cointide.functions.parsing import finite_or_null
from cointide.functions.stats import linear_interpolate, varies
from cointide.operators.interpolation import densify, interpolate
from cointide.operators.quantiles import exact_median
from cointide.settings import PROFILE_YEARS, SURVEY_YEARS
from cointide.sources.tables import SCHEMAS, literal_table

SERIES_KEYS = ["panel_id", "trait", "grp"]

YearRange = tuple[int, int]
SharesInput = DataFrame | Iterable[Sequence]


def as_share_table(spark: SparkSession, shares: SharesInput) -> DataFrame:
    """Accept shares as a table or as literal (panel_id, trait, grp, yr, pct) rows."""
    return (
        shares
        if isinstance(shares, DataFrame)
        else literal_table(spark, shares, SCHEMAS["investor_shares"])
    )


def clean_shares(raw_df: DataFrame) -> DataFrame:
    """Drop rows missing a group or year, and replace non-finite shares with null."""
    return raw_df.dropna(subset=["grp", "yr"]).select(
        *SERIES_KEYS, "yr", finite_or_null("pct").alias("pct")
    )


def find_conflicting_series(raw_df: DataFrame, years: YearRange) -> DataFrame:
    """Return the series that cannot be gap-filled because they have conflicting values for a year in ``years``."""
    conflicts = _aggregate_series_years(raw_df, years).filter("is_repeated")
    return conflicts.groupBy(*SERIES_KEYS).agg(
        F.min("yr").alias("first_repeated_yr"), count("*").alias("n_repeated_years")
    )


def build_share_grid(raw_df: DataFrame, years: YearRange) -> DataFrame:
    """Build one row per conflict-free series and year in ``years``, with a null share for years without a survey."""
    is_rejected = bool_or("is_repeated").over(Window.partitionBy(*SERIES_KEYS))
    valid_df = (
        _aggregate_series_years(raw_df, years)
        .withColumn("is_rejected", is_rejected)
        .filter(~col("is_rejected"))
    )
    return densify(valid_df, SERIES_KEYS, "yr", "pct", years)


def fill_share_gaps(raw_df: DataFrame, years: YearRange = SURVEY_YEARS) -> DataFrame:
    """Interpolate the missing shares in the output of ``build_share_grid``, ignoring surveys outside ``years``."""
    return interpolate(build_share_grid(raw_df, years), SERIES_KEYS, "yr", "pct")


def compute_interpolation_errors(
    raw_df: DataFrame, years: YearRange = SURVEY_YEARS
) -> DataFrame:
    """Interpolate each surveyed year from its two neighbours and aggregate absolute errors by trait and gap width."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("yr")
    point = struct("yr", "pct")
    observed = _filter_unambiguous_years(
        clean_shares(raw_df).filter(col("yr").between(*years))
    )
    with_neighbours = observed.withColumns(
        {"before": lag(point).over(window), "after": lead(point).over(window)}
    )
    before, after = col("before"), col("after")
    error = F.abs(
        linear_interpolate(
            col("yr"), before["yr"], before["pct"], after["yr"], after["pct"]
        )
        - col("pct")
    )
    return (
        with_neighbours.filter(before.isNotNull() & after.isNotNull())
        .groupBy("trait", (after["yr"] - before["yr"]).alias("span_years"))
        .agg(
            count("*").alias("n_tests"),
            avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
        )
    )


def compute_share_shifts(
    raw_df: DataFrame, years: YearRange = PROFILE_YEARS
) -> DataFrame:
    """Summarize the change in each group's share between two years, using only panels surveyed in both."""
    start_year, end_year = years
    keys = ["trait", "grp"]
    panel_shifts = (
        _filter_unambiguous_years(
            clean_shares(raw_df).filter(col("yr").isin(start_year, end_year))
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            min_by("pct", "yr").alias("before"),
            max_by("pct", "yr").alias("after"),
            count("*").alias("n_years"),
        )
        .filter(col("n_years") == 2)
        .withColumn("shift", col("after") - col("before"))
    )
    group_stats = panel_shifts.groupBy(*keys).agg(
        count("*").alias("n_panels"),
        avg("before").alias(f"mean_{start_year}"),
        avg("after").alias(f"mean_{end_year}"),
        count_if(col("shift") > 0).alias("n_rising"),
    )
    return group_stats.join(exact_median(panel_shifts, keys, "shift"), keys).select(
        *keys,
        "n_panels",
        f"mean_{start_year}",
        f"mean_{end_year}",
        col("median").alias("median_shift"),
        "n_rising",
    )


def _aggregate_series_years(raw_df: DataFrame, years: YearRange) -> DataFrame:
    """Aggregate to one row per series and year, flagging conflicts. Out-of-range years are grouped as a null ``yr``."""
    year_or_null = when(col("yr").between(*years), col("yr"))
    has_conflict = coalesce(varies("pct"), lit(False)) | varies(col("pct").isNull())
    grouped = clean_shares(raw_df).groupBy(*SERIES_KEYS, year_or_null.alias("yr"))
    return grouped.agg(
        F.max("pct").alias("pct"), has_conflict.alias("disagree")
    ).select(
        *SERIES_KEYS,
        "yr",
        "pct",
        (col("disagree") & col("yr").isNotNull()).alias("is_repeated"),
    )


def _filter_unambiguous_years(shares: DataFrame) -> DataFrame:
    """Keep the years for which a series has exactly one distinct non-null share."""
    grouped = shares.dropna(subset=["pct"]).groupBy(*SERIES_KEYS, "yr")
    return (
        grouped.agg(F.max("pct").alias("pct"), varies("pct").alias("varies"))
        .filter(~col("varies"))
        .drop("varies")
    )
