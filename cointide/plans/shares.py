"""Jobs that process investor demographic surveys."""

from pyspark.sql import DataFrame, SparkSession

from cointide.operators import reports, shares
from cointide.operators.interest import filter_by_term
from cointide.operators.prices import filter_by_symbol
from cointide.plans.inputs import Inputs
from cointide.session import run_concurrently
from cointide.settings import MARKET_TERM, PROFILE_YEARS, SURVEY_YEARS, TARGET_SYMBOL
from cointide.sources.sinks import resolve_output_folder, save_table
from cointide.sources.tables import read_table


def save_profile_chart(
    spark: SparkSession,
    surveyed: shares.SharesInput,
    out_dir: str | None,
    years: shares.YearRange = PROFILE_YEARS,
) -> DataFrame:
    """Write the gap-filled shares for ``years`` and the rejected series. Accepts a DataFrame or literal rows."""
    raw_df, out_dir = shares.as_share_table(spark, surveyed), resolve_output_folder(
        spark, out_dir
    )
    chart_df, _ = run_concurrently(
        spark,
        lambda: save_table(
            reports.build_profile_chart(raw_df, years), out_dir, "profile_series"
        ),
        lambda: save_table(
            shares.find_conflicting_series(raw_df, years),
            out_dir,
            "rejected_profile_series",
        ),
    )
    return chart_df


def report_profile_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: shares.YearRange = PROFILE_YEARS,
) -> DataFrame:
    """Write the investor profile chart table, containing each group's yearly share with missing values imputed."""
    return save_profile_chart(
        spark, read_table(spark, data_dir, "investor_shares"), out_dir, years
    )


def interpolate_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each group's gap-filled share for all survey years.

    Series with conflicting values for a year are written to ``rejected_share_series``.
    """
    raw_df = read_table(spark, data_dir, "investor_shares")
    save_table(
        shares.find_conflicting_series(raw_df, SURVEY_YEARS),
        out_dir,
        "rejected_share_series",
    )
    return shares.fill_share_gaps(raw_df, SURVEY_YEARS)


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure interpolation error by backtesting against the observed survey years."""
    return shares.compute_interpolation_errors(
        read_table(spark, data_dir, "investor_shares")
    )


def profile_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each gender and education group's share from 2021 to 2023, across all panels."""
    return shares.compute_share_shifts(read_table(spark, data_dir, "investor_shares"))


def yearly_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join group shares, the target coin's price and market-wide search interest by year."""
    inputs = Inputs(spark, data_dir)
    return reports.build_yearly_overview(
        shares.fill_share_gaps(inputs.table("investor_shares")),
        filter_by_symbol(inputs.monthly(), TARGET_SYMBOL),
        filter_by_term(inputs.current_interest(), MARKET_TERM),
    )
