"""Cluster months into market regimes by price and search interest, and analyse transitions between regimes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    first,
    lit,
    max_by,
    sort_array,
    when,
)

from cointide.functions.dates import month_index
from cointide.models.grouped_kmeans import cluster_from_quantiles, cluster_from_seed
from cointide.models.kmeans import (
    LEVEL_SPACE,
    PRICE_SPACE,
    RegimeModel,
    Space,
    fit_regimes,
)
from cointide.operators.columns import drop_incomplete, round_to_float32
from cointide.operators.interest import filter_by_term
from cointide.operators.joins import repeat_rows
from cointide.operators.prices import MONTHLY_PRICING_METHODS, filter_by_symbol
from cointide.operators.studies import join_single_pair
from cointide.session import checkpoint
from cointide.settings import (
    FILE_STUDY,
    MARKET_TERM,
    REGIME_COUNT,
    REGIME_NAMES,
    SEED,
    TABLE_STUDY,
    TARGET_SYMBOL,
    StudySettings,
)

# Key columns that identify a point, for a single coin and term pair and across all studies respectively.
PAIR_POINT_KEY = ("month_start", "interest")
STUDY_POINT_KEY = ("study_id", "month_start")


def build_pair_points(
    quotes: DataFrame,
    interest: DataFrame,
    symbol: str = TARGET_SYMBOL,
    term: str = MARKET_TERM,
    settings: StudySettings = TABLE_STUDY,
) -> DataFrame:
    """Join one coin's monthly prices to one term's interest rows, using the pricing and precision in ``settings``."""
    quotes = filter_by_symbol(quotes, symbol)
    interest = filter_by_term(interest, term)
    if settings.single_precision:
        quotes = round_to_float32(quotes, "close_price")
        interest = round_to_float32(interest, "interest")
    return join_single_pair(MONTHLY_PRICING_METHODS[settings.pricing](quotes), interest)


def fit_pair(points: DataFrame, k: int = REGIME_COUNT, seed: int = SEED) -> RegimeModel:
    """Fit and return the k-means model underlying ``label_pair_regimes``."""
    return fit_regimes(checkpoint(points), PRICE_SPACE, PAIR_POINT_KEY, k, seed)


def label_pair_regimes(
    points: DataFrame, settings: StudySettings = TABLE_STUDY
) -> DataFrame:
    """Label the output of ``build_pair_points`` with a single k-means model fitted on unscaled features."""
    space = PRICE_SPACE.only(settings.features)
    return _fit_and_label(
        points, space, PAIR_POINT_KEY, settings.k, settings.seed, settings.names
    )


def label_pooled_regimes(
    levels: DataFrame,
    k: int = REGIME_COUNT,
    seed: int = SEED,
    names: Sequence[str] = REGIME_NAMES,
) -> DataFrame:
    """Label all studies' price levels with a single model, so that regimes are comparable across coins."""
    return _fit_and_label(levels, LEVEL_SPACE, STUDY_POINT_KEY, k, seed, names)


def label_regimes_per_study(levels: DataFrame, k: int = REGIME_COUNT) -> DataFrame:
    """Label price levels with a separate model per study. Initialisation is deterministic, so no seed is needed."""
    return cluster_from_quantiles(levels, "study_id", LEVEL_SPACE, k).drop("n_rounds")


def label_regimes_per_run(
    paired_months: DataFrame, settings: StudySettings = FILE_STUDY
) -> DataFrame:
    """Label checkpointed months with a separate model per file run, returning one row per interest record."""
    valid_points = drop_incomplete(paired_months, PRICE_SPACE.features)
    space = PRICE_SPACE.only(settings.features)
    labelled = cluster_from_seed(
        valid_points, "run_id", space, settings.k, settings.seed, settings.names
    )
    return repeat_rows(labelled, "weight").drop(*space.centre_names)


def regime_changes(labelled: DataFrame, baseline: str) -> DataFrame:
    """Count the months per scenario and run: in total, shared with ``baseline``, and shared but with other regimes."""
    month_key = ["run_id", "month_start"]
    regimes = labelled.groupBy("scenario", *month_key).agg(
        sort_array(collect_set("regime")).alias("regimes")
    )
    base_regimes = F.max(when(col("scenario") == baseline, col("regimes"))).over(
        Window.partitionBy(*month_key)
    )
    counts = [
        count("base").alias("n_shared"),
        count_if(col("regimes") != col("base")).alias("n_changed"),
    ]
    by_run = regimes.withColumn("base", base_regimes).groupBy("scenario", "run_id")
    return by_run.agg(count("*").alias("n_months"), *counts)


def find_regime_spells(labelled: DataFrame) -> DataFrame:
    """Return each study's spells (consecutive calendar months in one regime), with the following month's regime."""
    study_window = Window.partitionBy("study_id").orderBy("month_start")
    is_spell_end = ~col("next_regime").eqNullSafe(col("regime"))
    spell_no = count_if(is_spell_end).over(
        study_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_next_regime(labelled)
        .withColumn("spell_no", spell_no)
        .groupBy("study_id", "spell_no", "regime")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            max_by("next_regime", "month_start").alias("next_regime"),
        )
        .select(
            "study_id", "first_month", "last_month", "regime", "n_months", "next_regime"
        )
    )


def transitions(labelled: DataFrame) -> DataFrame:
    """Compute regime transition counts and probabilities between consecutive calendar months, across all studies."""
    transition_key = ["from_regime", "to_regime"]
    pairs = _with_next_regime(labelled).withColumnsRenamed(
        {"regime": "from_regime", "next_regime": "to_regime"}
    )
    study_counts = (
        pairs.dropna(subset=transition_key).groupBy("study_id", *transition_key).count()
    )
    totals = study_counts.groupBy(*transition_key).agg(
        F.sum("count").alias("n_moves"), count("*").alias("n_studies")
    )
    n_outgoing = F.sum("n_moves").over(Window.partitionBy("from_regime"))
    return totals.withColumn("probability", col("n_moves") / n_outgoing)


def _fit_and_label(
    points: DataFrame,
    space: Space,
    key_cols: Sequence[str],
    k: int,
    seed: int,
    names: Sequence[str],
) -> DataFrame:
    points = checkpoint(points)
    model = fit_regimes(points, space, key_cols, k, seed)
    return model.assign(points, space, names).withColumn(
        "n_rounds", lit(model.n_rounds)
    )


def _with_next_regime(labelled: DataFrame) -> DataFrame:
    next_month_window = (
        Window.partitionBy("study_id")
        .orderBy(month_index("month_start"))
        .rangeBetween(1, 1)
    )
    return labelled.withColumn("next_regime", first("regime").over(next_month_window))
