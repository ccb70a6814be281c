"""Jobs that fit, evaluate and apply market regime models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, year

from cointide.models import diagnostics, hidden_markov, regimes
from cointide.models.direction import DirectionModel, build_direction_examples
from cointide.models.kmeans import (
    LEVEL_SPACE,
    RegimeModel,
    fit_regimes,
    squared_distance,
)
from cointide.operators import reports
from cointide.operators.studies import price_levels
from cointide.plans.inputs import Inputs
from cointide.session import checkpoint
from cointide.settings import (
    HOLDOUT_YEAR,
    MARKET_TERM,
    REGIME_COUNT,
    REGIME_NAMES,
    SEED,
    TABLE_STUDY,
    TARGET_SYMBOL,
    StudySettings,
)
from cointide.sources.sinks import resolve_output_folder, save_table


def market_regimes(
    spark: SparkSession,
    data_dir: str,
    symbol: str = TARGET_SYMBOL,
    term: str = MARKET_TERM,
    settings: StudySettings = TABLE_STUDY,
) -> DataFrame:
    """Cluster a coin's months into named market regimes by price and a term's search interest."""
    return regimes.label_pair_regimes(
        Inputs(spark, data_dir).target_points(symbol, term, settings), settings
    )


def regime_summary(
    spark: SparkSession,
    data_dir: str,
    symbol: str = TARGET_SYMBOL,
    term: str = MARKET_TERM,
    settings: StudySettings = TABLE_STUDY,
) -> DataFrame:
    """Return the month count, mean price and mean interest for each of a coin's regimes, ordered by cluster."""
    labelled_df = market_regimes(spark, data_dir, symbol, term, settings)
    return reports.summarize_regimes(labelled_df, settings.k).orderBy("cluster")


def report_regime_scatter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    symbol: str = TARGET_SYMBOL,
    term: str = MARKET_TERM,
    settings: StudySettings = TABLE_STUDY,
) -> DataFrame:
    """Write the regime chart table, containing a coin's labelled months and each regime's centroid."""
    labelled_df = market_regimes(spark, data_dir, symbol, term, settings)
    return save_table(reports.regime_chart(labelled_df), out_dir, "regime_chart")


def regimes_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign regimes with a deterministic fit per study, using price and interest on the same scale."""
    return regimes.label_regimes_per_study(Inputs(spark, data_dir).price_levels())


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's runs of consecutive months in the same regime."""
    return regimes.find_regime_spells(regimes_per_study(spark, data_dir))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month regime transition probabilities across all studies."""
    return regimes.transitions(regimes_per_study(spark, data_dir))


def pooled_regimes(
    spark: SparkSession,
    data_dir: str,
    k: int = REGIME_COUNT,
    seed: int = SEED,
    names: tuple[str, ...] = REGIME_NAMES,
) -> DataFrame:
    """Assign regimes with a single model fitted on all studies, so that regimes are comparable across coins."""
    return regimes.label_pooled_regimes(
        Inputs(spark, data_dir).price_levels(), k, seed, names
    )


def choose_regime_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and silhouette scores for k from 2 to 8, to validate the default of four regimes."""
    return diagnostics.score_regime_counts(Inputs(spark, data_dir).price_levels())


def regime_stability(
    spark: SparkSession, data_dir: str, n_refits: int = 16
) -> DataFrame:
    """Measure the stability of each month's pooled regime label across different seeds and resampled studies."""
    return diagnostics.compute_label_stability(
        Inputs(spark, data_dir).price_levels(), n_refits
    )


def regime_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Fit and save a pooled regime model on months before ``holdout_year``, then reload it and label all months.

    Holdout months affect neither the price scaling nor the centroids, so their ``distance`` measures out-of-sample fit.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    is_train = year("month_start") < holdout_year
    levels_df = checkpoint(
        price_levels(Inputs(spark, data_dir).study_months(), is_base=is_train)
    )
    fit_regimes(levels_df.filter(is_train), LEVEL_SPACE, regimes.STUDY_POINT_KEY).save(
        spark, out_dir
    )
    labelled_df = RegimeModel.load(spark, out_dir).assign(levels_df, LEVEL_SPACE)
    features = LEVEL_SPACE.features
    centroid = [col(name) for name in LEVEL_SPACE.centre_names]
    distance = sqrt(squared_distance(features, centroid)).alias("distance")
    return labelled_df.select(
        *regimes.STUDY_POINT_KEY,
        is_train.alias("is_train"),
        *features,
        "cluster",
        *centroid,
        distance
    )


def sequential_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a hidden Markov model, write a summary of its states, and return each month's regime probabilities."""
    sequences_df = checkpoint(
        hidden_markov.build_study_sequences(Inputs(spark, data_dir).study_months())
    )
    model = hidden_markov.fit_chain(sequences_df)
    save_table(hidden_markov.describe_chain(spark, model), out_dir, "regime_chain")
    return hidden_markov.label_sequences(sequences_df, model)


def predict_price_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """For each month, predict the probability that the price rises the next month. Also write holdout error metrics."""
    inputs = Inputs(spark, data_dir)
    studies_df = inputs.table("studies")
    examples_df = checkpoint(
        build_direction_examples(
            studies_df, inputs.monthly(), inputs.current_interest(), holdout_year
        )
    )
    model = DirectionModel.fit(examples_df)
    predictions_df = model.predict(examples_df)
    save_table(model.scorecard(predictions_df), out_dir, "direction_scorecard")
    return predictions_df
