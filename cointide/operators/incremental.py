"""Tables updated incrementally from batches of raw rows by nightly loads and streaming jobs.

Every ``apply`` is idempotent, and the final table state does not depend on batch order.
"""

from collections.abc import Collection, Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, struct, when

from cointide.functions.dates import month_of
from cointide.functions.stats import veltkamp_split, mean_from_sums
from cointide.operators.interest import newest_interest, parse_interest_rows
from cointide.operators.prices import QUOTE_KEY, clean_quotes, filter_valid_closes
from cointide.operators.studies import join_prices_and_interest
from cointide.session import checkpoint, run_concurrently
from cointide.sources.stored_tables import AppendTable, MergeTable, Partitioning

SYMBOL_MONTH_KEY = ["symbol", "month_start"]
TERM_MONTH_KEY = ["term", "month_start"]


def split_into_time_batches(
    df: DataFrame, time_col: str, n_batches: int
) -> list[DataFrame]:
    """Split a backlog into at most ``n_batches`` consecutive batches of similar size, keeping each load intact."""
    quantiles = [i / n_batches for i in range(n_batches)]
    starts = (
        df.select(
            percentile_approx(time_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    boundaries = [
        lit(start).cast(df.schema[time_col].dataType)
        for start in list(dict.fromkeys(starts))[1:]
    ]
    start_filters = [
        lit(True),
        *[col(time_col) >= boundary for boundary in boundaries],
        lit(False),
    ]
    return [
        df.filter(current_filter & ~next_filter)
        for current_filter, next_filter in pairwise(start_filters)
    ]


class CurrentCloses:
    """One close per coin and timestamp, taken from the latest load with ties broken by the highest price."""

    SCHEMA = (
        "symbol string, quoted_at timestamp_ntz, close_price double, "
        "loaded_at timestamp_ntz, first_loaded_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, base_path: str):
        key = ["symbol", "quoted_at"]
        by_month = Partitioning.by_month("quoted_at")
        self.table = MergeTable(
            spark,
            f"{base_path}/current_closes",
            self.SCHEMA,
            key,
            by_month,
            self._combine,
        )

    def apply(self, raw: DataFrame) -> None:
        closes = filter_valid_closes(raw).withColumn(
            "first_loaded_at", col("loaded_at")
        )
        self.table.merge(self._combine(closes))

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest = F.max(struct("loaded_at", "close_price"))
        return df.groupBy("symbol", "quoted_at").agg(
            latest["close_price"].alias("close_price"),
            latest["loaded_at"].alias("loaded_at"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )


class CurrentInterest:
    """One search-interest value per term and month, from the latest export that has one."""

    SCHEMA = "term string, month_start date, interest double, exported_at timestamp_ntz"

    def __init__(self, spark: SparkSession, base_path: str):
        by_year = Partitioning.by_year("month_start")
        self.table = MergeTable(
            spark,
            f"{base_path}/current_interest",
            self.SCHEMA,
            TERM_MONTH_KEY,
            by_year,
            newest_interest,
        )

    def apply(self, raw: DataFrame) -> DataFrame:
        """Upsert raw export rows and return the (term, month) keys of the valid ones."""
        updates = checkpoint(newest_interest(parse_interest_rows(raw)))
        self.table.merge(updates)
        return updates.select(*TERM_MONTH_KEY)


class PriceBoard:
    """One row per coin: its latest close, and the highest close ever received with the first time it was quoted."""

    SCHEMA = (
        "symbol string, quoted_at timestamp_ntz, loaded_at timestamp_ntz, close_price double, "
        "record_high double, record_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, base_path: str):
        by_symbol = Partitioning.by_hash("symbol")
        self.table = MergeTable(
            spark,
            f"{base_path}/price_board",
            self.SCHEMA,
            ["symbol"],
            by_symbol,
            self._combine,
        )

    def apply(self, raw: DataFrame) -> None:
        record_high_cols = {
            "record_high": col("close_price"),
            "record_at": col("quoted_at"),
        }
        self.table.merge(
            self._combine(filter_valid_closes(raw).withColumns(record_high_cols))
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest = F.max(struct("quoted_at", "loaded_at", "close_price"))
        record_high = F.min(
            struct(
                (-col("record_high")).alias("descending"), "record_at", "record_high"
            )
        )
        combined = df.groupBy("symbol").agg(
            latest.alias("latest"), record_high.alias("record")
        )
        return combined.select(
            "symbol", "latest.*", "record.record_high", "record.record_at"
        )


class QuoteLog:
    """Append-only log of distinct quotes. Deduplicating against the table catches duplicates even years later."""

    SCHEMA = (
        "symbol string, quoted_at timestamp_ntz, close_price double, trade_date date"
    )

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = AppendTable(
            spark,
            f"{base_path}/quotes",
            self.SCHEMA,
            QUOTE_KEY,
            Partitioning.by_month("trade_date"),
        )

    def apply(self, raw: DataFrame) -> tuple[DataFrame, list[int]]:
        """Append the batch's new quotes. Return all quotes in the batch and their monthly partitions."""
        quotes = checkpoint(clean_quotes(raw))
        return quotes, self.table.append_new(quotes)


class RefreshResult(NamedTuple):
    """A batch's monthly ``partitions``, its (symbol, month) keys in ``named``, and the resulting ``changes``."""

    partitions: list[int]
    named: DataFrame
    changes: DataFrame


class MonthlyPrices:
    """The count, mean and range of each coin's distinct quotes per month.

    The quote log deduplicates the input, so only new quotes are added to a month's running sums. Each row stores its
    last included append as a high-water mark, so an append is counted exactly once even if the job fails between the
    two table writes.
    """

    COLUMNS = [
        *SYMBOL_MONTH_KEY,
        "n_prices",
        "avg_close_price",
        "min_close_price",
        "max_close_price",
    ]
    SCHEMA = (
        "symbol string, month_start date, n_prices bigint, avg_close_price double, min_close_price double, "
        "max_close_price double, upper_sum double, lower_sum double, counted_no bigint"
    )

    def __init__(self, spark: SparkSession, base_path: str):
        by_month = Partitioning.by_month("month_start")
        self.quotes = QuoteLog(spark, base_path)
        self.table = MergeTable(
            spark,
            f"{base_path}/monthly_prices",
            self.SCHEMA,
            SYMBOL_MONTH_KEY,
            by_month,
        )

    def read(
        self, partitions: Iterable[int] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table without its internal state columns."""
        return self.table.read(partitions, among).select(*self.COLUMNS)

    def apply(self, raw: DataFrame) -> RefreshResult:
        """Ingest raw price rows. Each change is ``inserted`` or ``updated`` and includes its old count and mean."""
        batch_quotes, months = self.quotes.apply(raw)
        existing = self.table.read(months)
        partial_aggs = self._uncounted_quotes(existing, months).unionByName(
            existing, allowMissingColumns=True
        )
        is_existing = col("avg_close_price").isNotNull()
        totals = partial_aggs.groupBy(*SYMBOL_MONTH_KEY).agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_prices", "upper_sum", "lower_sum")
            ],
            F.min("min_close_price").alias("min_close_price"),
            F.max("max_close_price").alias("max_close_price"),
            F.max("counted_no").alias("counted_no"),
            F.max(when(is_existing, col("n_prices"))).alias("old_n_prices"),
            F.max("avg_close_price").alias("old_avg_close_price"),
        )
        n_prices = col("n_prices")
        derived_cols = {
            "avg_close_price": mean_from_sums(
                col("upper_sum"), col("lower_sum"), n_prices
            ),
            "change_kind": when(col("old_n_prices").isNull(), "inserted").otherwise(
                "updated"
            ),
        }
        changes = checkpoint(
            totals.filter(~n_prices.eqNullSafe(col("old_n_prices"))).withColumns(
                derived_cols
            )
        )
        self.table.merge(changes.select(*existing.columns))
        batch_keys = batch_quotes.select(
            "symbol", month_of("trade_date").alias("month_start")
        ).distinct()
        return RefreshResult(months, batch_keys, changes)

    def _uncounted_quotes(self, existing: DataFrame, months: list[int]) -> DataFrame:
        """Return the logged quotes not yet included in their month's totals, each as a one-quote partial aggregate."""
        high_water_marks = dict(
            existing.groupBy(self.table.partitioning.value)
            .agg(F.max("counted_no"))
            .collect()
        )
        upper, lower = veltkamp_split("close_price")
        return self.quotes.table.read_since(
            dict.fromkeys(months, 0) | high_water_marks
        ).select(
            "symbol",
            month_of("trade_date").alias("month_start"),
            lit(1).alias("n_prices"),
            upper.alias("upper_sum"),
            lower.alias("lower_sum"),
            col("close_price").alias("min_close_price"),
            col("close_price").alias("max_close_price"),
            col("append_no").alias("counted_no"),
        )


class AlignedStudies:
    """Monthly price and interest for each study, updated when either source changes."""

    SCHEMA = (
        "study_id bigint, month_start date, avg_close_price double, interest double"
    )

    def __init__(self, studies: DataFrame, base_path: str):
        spark = studies.sparkSession
        by_year = Partitioning.by_year("month_start")
        self.studies = studies
        self.prices = MonthlyPrices(spark, base_path)
        self.interest = CurrentInterest(spark, base_path)
        self.table = MergeTable(
            spark,
            f"{base_path}/aligned_studies",
            self.SCHEMA,
            ["study_id", "month_start"],
            by_year,
        )

    def apply(self, raw_prices: DataFrame, raw_interest: DataFrame) -> None:
        """Ingest one batch from each source; either may be empty.

        Every month in the batches is rejoined, changed or not, so a retry recovers from a failure between table writes.
        """
        refresh, interest_keys = run_concurrently(
            self.table.spark,
            lambda: self.prices.apply(raw_prices),
            lambda: self.interest.apply(raw_interest),
        )
        interest_months = self.prices.table.partitioning.row_counts(interest_keys)
        affected_prices = self.prices.read(refresh.partitions, among=refresh.named)
        other_prices = self.prices.read(interest_months).join(
            refresh.named, SYMBOL_MONTH_KEY, "anti"
        )
        price_updates = join_prices_and_interest(
            self.studies, affected_prices, self._interest_of(refresh.partitions)
        )
        affected_interest = self._interest_of(interest_months, interest_keys)
        interest_updates = join_prices_and_interest(
            self.studies, other_prices, affected_interest, interest_first=True
        )
        columns = ["study_id", "month_start", "avg_close_price", "interest"]
        self.table.merge(
            price_updates.select(*columns).unionByName(
                interest_updates.select(*columns)
            )
        )

    def _interest_of(
        self, months: Collection[int], among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current interest for the given months, scanning only the matching year partitions."""
        pruned_interest = self.interest.table.read(
            {month // 100 for month in months}, among
        )
        return pruned_interest.filter(
            self.prices.table.partitioning.value.isin(list(months))
        )
