"""Predict whether next month's price rises from search interest and recent price changes."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    lit,
    tanh,
    try_divide,
    year,
)

from cointide.functions.dates import month_index
from cointide.models.regimes import STUDY_POINT_KEY
from cointide.models.training import training_layout, with_feature_vector
from cointide.operators.prices import with_month_price, with_monthly_change
from cointide.operators.studies import join_prices_and_interest
from cointide.settings import HOLDOUT_YEAR

FEATURES = (
    "change",
    "quarter_change",
    "below_high",
    "interest_level",
    "interest_change",
)


def build_direction_examples(
    studies: DataFrame,
    monthly_prices: DataFrame,
    current_interest: DataFrame,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Return one row per study and month with the features, the ``went_up`` label and the ``is_train`` flag.

    Features use no future data and are bounded with tanh so that an outlier, such as a misplaced decimal point, cannot
    dominate the fit. A month is in the training set only if its label was also known before ``holdout_year``.
    """
    price = col("avg_close_price")
    prices = (
        with_monthly_change(monthly_prices)
        .transform(with_month_price, "quarter_ago", -3)
        .transform(with_month_price, "next_price", 1)
        .withColumn(
            "high",
            F.max(price).over(Window.partitionBy("symbol").orderBy("month_start")),
        )
        .dropna(subset=["pct_change", "next_price"])
    )
    prev_month_window = (
        Window.partitionBy("term")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    interest = current_interest.withColumn(
        "prev_interest", first("interest").over(prev_month_window)
    )
    raw_features = {
        "change": col("pct_change"),
        "quarter_change": try_divide(price, "quarter_ago") - 1,
        "below_high": 1 - try_divide(price, "high"),
        "interest_level": col("interest") / 100,
        "interest_change": (col("interest") - col("prev_interest"))
        / (F.abs("prev_interest") + 5),
    }
    return join_prices_and_interest(studies, prices, interest).select(
        *STUDY_POINT_KEY,
        (year(add_months("month_start", 1)) < holdout_year).alias("is_train"),
        (col("next_price") > price).alias("went_up"),
        *[
            coalesce(tanh(raw_features[name]), lit(0.0)).alias(name)
            for name in FEATURES
        ],
    )


@dataclass(frozen=True)
class DirectionModel:
    """Logistic regression parameters and the base rate of price rises in the training set."""

    intercept: float
    coefficients: tuple[float, ...]
    rise_share: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "DirectionModel":
        """Fit on the training rows. If there are none, the model always predicts 0.5."""
        train_df = examples.filter("is_train").withColumn(
            "label", col("went_up").cast("double")
        )
        with training_layout(train_df, STUDY_POINT_KEY) as train_df:
            rise_share = train_df.agg(avg("label")).first()[0]
            if rise_share is None:
                return cls(0.0, (0.0,) * len(FEATURES), 0.5)
            model = LogisticRegression(regParam=1e-3, maxIter=50).fit(
                with_feature_vector(train_df, FEATURES)
            )
        return cls(
            model.intercept, tuple(model.coefficients.toArray().tolist()), rise_share
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace the feature columns with ``p_up``, the predicted probability of a price rise."""
        log_odds = sum(
            (col(name) * weight for name, weight in zip(FEATURES, self.coefficients)),
            self.intercept,
        )
        return examples.withColumn("p_up", 1 / (1 + exp(-log_odds))).drop(*FEATURES)

    def scorecard(self, predictions: DataFrame) -> DataFrame:
        """Return training and holdout mean squared error for the model and a constant ``rise_share`` baseline."""
        label = col("went_up").cast("double")
        return predictions.groupBy("is_train").agg(
            count("*").alias("n_months"),
            avg((col("p_up") - label) ** 2).alias("model_error"),
            avg((self.rise_share - label) ** 2).alias("constant_error"),
        )
