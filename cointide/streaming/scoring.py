"""Streaming market regime scoring for a coin's quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cointide.functions.dates import month_of
from cointide.models.kmeans import PRICE_SPACE, RegimeModel, Space
from cointide.models.regimes import fit_pair
from cointide.operators.interest import newest_interest, filter_by_term
from cointide.operators.prices import clean_quotes, filter_by_symbol
from cointide.session import checkpoint
from cointide.settings import MARKET_TERM, TARGET_SYMBOL
from cointide.sources.stored_tables import AppendTable, Partitioning
from cointide.streaming.job import StreamJob

QUOTE_FEATURE_SPACE = Space(("close_price", "interest"), PRICE_SPACE.centre_names)
SCORES_SCHEMA = (
    "quoted_at timestamp_ntz, close_price double, interest double, "
    "cluster int, regime string, centre_price double, centre_interest double"
)


def ensure_model(points: DataFrame, folder: str) -> None:
    """Fit and save a model on ``build_pair_points`` output unless ``folder`` has one, so resumed jobs reuse theirs."""
    spark = points.sparkSession
    if not RegimeModel.is_saved(spark, folder):
        fit_pair(points).save(spark, folder)


def build_regime_scoring_job(
    feed: DataFrame,
    interest: DataFrame,
    folder: str,
    symbol: str = TARGET_SYMBOL,
    term: str = MARKET_TERM,
) -> StreamJob:
    """Build a job that appends each distinct ``symbol`` quote with its monthly search interest and predicted regime.

    Scoring uses the saved model. ``interest`` holds parsed rows; one latest value per month bounds the broadcast size.
    """
    spark = feed.sparkSession
    model = RegimeModel.load(spark, folder)
    lookup_df = broadcast(
        checkpoint(
            newest_interest(filter_by_term(interest, term)).select(
                "month_start", "interest"
            )
        )
    )
    key_cols = ["quoted_at", "close_price"]
    scores = AppendTable(
        spark,
        f"{folder}/regime_scores",
        SCORES_SCHEMA,
        key_cols,
        Partitioning.by_month("quoted_at"),
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        quotes = clean_quotes(batch_df).withColumn(
            "month_start", month_of("trade_date")
        )
        points = quotes.join(lookup_df, "month_start").select(*key_cols, "interest")
        scores.append_new(checkpoint(model.assign(points, QUOTE_FEATURE_SPACE)))

    closes = filter_by_symbol(feed, symbol).select("symbol", "date_text", "close_text")
    return StreamJob(closes, folder, apply_batch, scores.read)
