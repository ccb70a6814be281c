"""Jobs that use only search-interest data."""

from pyspark.sql import DataFrame, SparkSession

from cointide.operators.interest import combine_exports, export_factors, export_values
from cointide.operators.reports import build_interest_chart
from cointide.plans.inputs import Inputs
from cointide.session import checkpoint
from cointide.sources.sinks import save_table


def clean_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month and value of every search-interest row, mapping the below-threshold token to 0."""
    return Inputs(spark, data_dir).interest()


def report_interest_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the search-interest chart data: each term's full series, with or without matching prices."""
    return save_table(
        build_interest_chart(Inputs(spark, data_dir).interest()),
        out_dir,
        "interest_series",
    )


def rescale_interest_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescale each term's peak-normalised exports to a common scale to show how much they differ.

    Also saves each export's scale factor, which is null if the export had to be excluded.
    """
    values = checkpoint(export_values(Inputs(spark, data_dir).interest()))
    return combine_exports(
        values, save_table(export_factors(values), out_dir, "export_factors")
    )
