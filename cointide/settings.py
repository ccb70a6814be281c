"""Default study settings. Each can be overridden through an operator argument."""

from dataclasses import dataclass

TARGET_SYMBOL = "VRAXO"
MARKET_TERM = "digital coins"

# K-means hyperparameters for the regime model, and regime names and legend labels in ascending price order.
REGIME_COUNT = 4
SEED = 1
MAX_ITERATIONS = 20
REGIME_NAMES = ("low", "growth", "high", "euphoria")
REGIME_DESCRIPTIONS = (
    "Low price, low interest",
    "Growth, intermediate interest",
    "High price, moderate interest",
    "Peak of euphoria, highest price",
)

# Inclusive year ranges for the investor profile chart and the full survey.
PROFILE_YEARS = (2021, 2023)
SURVEY_YEARS = (2017, 2024)

# Models evaluated on a holdout set are trained only on prices dated before this year.
HOLDOUT_YEAR = 2024


@dataclass(frozen=True)
class StudySettings:
    """Configurable parameters for a study.

    ``names`` label the clusters in ascending order, and ``features`` are the columns to cluster on. ``time_format``
    is an additional Spark datetime pattern to accept when parsing timestamps. ``pricing`` selects whether the monthly
    price is the ``first_day`` price or the ``monthly_mean``. ``single_precision`` rounds every close price and
    interest value to a 32-bit float.
    """

    k: int = REGIME_COUNT
    seed: int = SEED
    names: tuple[str, ...] = REGIME_NAMES
    features: tuple[str, ...] = ("avg_close_price", "interest")
    share_years: tuple[int, int] = PROFILE_YEARS
    time_format: str = ""
    pricing: str = "first_day"
    single_precision: bool = False


FILE_STUDY = StudySettings()
TABLE_STUDY = StudySettings(pricing="monthly_mean")

# Scenarios for measuring how sensitive the regimes are to the settings; the first is the baseline.
SCENARIOS = {
    "base": FILE_STUDY,
    "narrow": StudySettings(single_precision=True),
    "five": StudySettings(
        k=5, seed=2, names=(*REGIME_NAMES, "mania"), share_years=SURVEY_YEARS
    ),
    "attention": StudySettings(features=("interest",)),
    "whole_month": StudySettings(time_format="MM/dd/yyyy", pricing="monthly_mean"),
}
