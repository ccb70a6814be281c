"""Individual pipeline steps exposed as jobs, for inspecting intermediate results when debugging."""

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, dayofmonth, lit, month, year

from cointide.functions import dates, parsing
from cointide.functions.labels import regime_name
from cointide.models import regimes
from cointide.models.kmeans import LEVEL_SPACE, PRICE_SPACE, fit_regimes
from cointide.models.training import with_feature_vector
from cointide.operators import columns, interpolation, prices, reports, shares
from cointide.plans.inputs import Inputs
from cointide.plans.regimes import regimes_per_study
from cointide.plans.studies import price_interest_join
from cointide.session import checkpoint
from cointide.settings import REGIME_DESCRIPTIONS, SURVEY_YEARS, TARGET_SYMBOL
from cointide.sources.sinks import save_table
from cointide.sources.tables import read_table

HISTORY_AS_QUOTES = {"closed_at": "quoted_at", "coin_name": "name", "sno": "line_no"}


def renamed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the second vendor's history columns to match the quote schema."""
    return read_table(spark, data_dir, "coin_history").withColumnsRenamed(
        HISTORY_AS_QUOTES
    )


def history_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three quote key columns from the second vendor's history."""
    return renamed_history(spark, data_dir).select(*prices.QUOTE_KEY)


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search interest export rows with the first two columns renamed by position."""
    raw_df = read_table(spark, data_dir, "search_interest").select(
        "period_text", "interest_text", "term"
    )
    return columns.rename_by_position(raw_df, ["month", "value"])


def closes_as_target(
    spark: SparkSession, data_dir: str, symbol: str = TARGET_SYMBOL
) -> DataFrame:
    """Tag all raw closes in the price feed with ``symbol``, as is done for files that have no symbol."""
    raw_df = read_table(spark, data_dir, "price_rows").select(
        "symbol", "date_text", "close_text"
    )
    return columns.tag_symbol(raw_df.withColumn("stated_symbol", col("symbol")), symbol)


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string in the price feed with its parsed value."""
    raw_df = read_table(spark, data_dir, "price_rows")
    return raw_df.select(
        "symbol", "date_text", parsing.parse_time("date_text").alias("quoted_at")
    )


def parsed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw close price string in the price feed with its parsed value."""
    raw_df = read_table(spark, data_dir, "price_rows")
    return raw_df.select(
        "symbol", "close_text", parsing.parse_number("close_text").alias("close_price")
    )


def parsed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw period string in the search interest exports with its parsed month."""
    raw_df = read_table(spark, data_dir, "search_interest")
    return raw_df.select(
        "term", "period_text", parsing.parse_month("period_text").alias("month_start")
    )


def parsed_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw interest string with its parsed value, flagging values below the reporting threshold."""
    return read_table(spark, data_dir, "search_interest").select(
        "term",
        "interest_text",
        parsing.parse_interest("interest_text").alias("interest"),
        parsing.is_censored("interest_text").alias("is_censored"),
    )


def readable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price feed rows with a parseable timestamp and close price, before deduplication."""
    return prices.filter_valid_closes(read_table(spark, data_dir, "price_rows")).select(
        *prices.QUOTE_KEY, "loaded_at"
    )


def quote_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct quote."""
    return (
        readable_rows(spark, data_dir)
        .groupBy(*prices.QUOTE_KEY)
        .agg(count("*").alias("n_copies"))
    )


def target_quotes(
    spark: SparkSession, data_dir: str, symbol: str = TARGET_SYMBOL
) -> DataFrame:
    """Return the quotes for the target coin."""
    return prices.filter_by_symbol(Inputs(spark, data_dir).quotes(), symbol)


def new_year_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes dated 1 January."""
    return prices.filter_new_year_quotes(Inputs(spark, data_dir).month_start_quotes())


def narrowed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with its close price rounded to a 32-bit float."""
    return (
        Inputs(spark, data_dir)
        .quotes()
        .withColumn("close_float", parsing.single_precision("close_price"))
    )


def history_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second vendor's end-of-day timestamps with their trade dates."""
    history_df = read_table(spark, data_dir, "coin_history")
    return history_df.select(
        "symbol", "closed_at", dates.day_of("closed_at").alias("trade_date")
    )


def quote_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add month-of-year and day-of-month columns to the quotes."""
    date_parts = {
        "month_of_year": month("trade_date"),
        "day_of_month": dayofmonth("trade_date"),
    }
    return Inputs(spark, data_dir).quotes().withColumns(date_parts)


def quote_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``month_start``, the grouping key for monthly averages, to the quotes."""
    return (
        Inputs(spark, data_dir)
        .quotes()
        .withColumn("month_start", dates.month_of("trade_date"))
    )


def stage_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stage upstream of the target coin's regime model produces any rows."""
    inputs = Inputs(spark, data_dir)
    stages = {
        "quotes": inputs.quotes(),
        "interest": inputs.interest().dropna(),
        "target_quotes": target_quotes(spark, data_dir),
        "target_points": columns.drop_incomplete(
            inputs.target_points(), PRICE_SPACE.features
        ),
    }
    checks = [
        spark.range(1).select(lit(stage).alias("stage"), df.exists().alias("has_rows"))
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, checks)


def complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows that have both a price and an interest value, for all studies."""
    return columns.drop_incomplete(
        price_interest_join(spark, data_dir), PRICE_SPACE.features
    )


def stored_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all studies' joined price and interest rows, partitioned by year, and read them back."""
    pairs_df = price_interest_join(spark, data_dir).withColumn(
        "yr", year("month_start")
    )
    return save_table(pairs_df, out_dir, "aligned_pairs", partition_by=["yr"])


def study_months_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the analysis table."""
    return reports.preview(
        Inputs(spark, data_dir).study_months(), regimes.STUDY_POINT_KEY
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means feature vector for each study and month, unpacked into columns."""
    vectors_df = with_feature_vector(
        Inputs(spark, data_dir).study_months(), PRICE_SPACE.features
    )
    values = vector_to_array("features")
    return vectors_df.select(
        *regimes.STUDY_POINT_KEY,
        values[0].alias("price_feature"),
        values[1].alias("interest_feature")
    )


def pooled_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids of the k-means model fitted on all studies."""
    model = fit_regimes(
        checkpoint(Inputs(spark, data_dir).price_levels()),
        LEVEL_SPACE,
        regimes.STUDY_POINT_KEY,
    )
    centroid = [
        col("centre")[axis].alias(name)
        for axis, name in enumerate(LEVEL_SPACE.centre_names)
    ]
    return model.to_table(spark).select("cluster", *centroid, "n_rounds")


def unscaled_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all studies' months with one model on unscaled features, to show how price dominates interest."""
    months_df = checkpoint(
        Inputs(spark, data_dir)
        .study_months()
        .select(*regimes.STUDY_POINT_KEY, *PRICE_SPACE.features)
    )
    return fit_regimes(months_df, PRICE_SPACE, regimes.STUDY_POINT_KEY).assign(
        months_df, PRICE_SPACE
    )


def study_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months in each per-study cluster."""
    return (
        regimes_per_study(spark, data_dir)
        .groupBy("study_id", "cluster")
        .agg(count("*").alias("n_months"))
    )


def study_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month count, mean price level and mean interest for each per-study cluster."""
    profiles_df = reports.summarize_regimes(
        regimes_per_study(spark, data_dir), keys=["study_id"], price="price_level"
    )
    return profiles_df.withColumnRenamed("mean_price", "mean_level")


def ordered_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-study cluster sizes, ordered by cluster and then study."""
    return study_cluster_sizes(spark, data_dir).orderBy("cluster", "study_id")


def described_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's months with their regime name and chart legend description."""
    description = regime_name("cluster", REGIME_DESCRIPTIONS).alias("description")
    return regimes_per_study(spark, data_dir).select(
        *regimes.STUDY_POINT_KEY, "cluster", "regime", description
    )


def share_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per investor group series and survey year, before gap filling."""
    return shares.build_share_grid(
        read_table(spark, data_dir, "investor_shares"), SURVEY_YEARS
    )


def window_filled_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing values in the share grid using window functions."""
    return interpolation.interpolate(
        share_grid(spark, data_dir), shares.SERIES_KEYS, "yr", "pct"
    ).drop("fill_kind")
