"""Source tables in a data directory and the cleaned series shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cointide.models.regimes import build_pair_points
from cointide.operators.interest import newest_interest, parse_interest_rows
from cointide.operators.prices import (
    daily_prices,
    clean_quotes,
    filter_month_start_rows,
    monthly_means,
    with_monthly_change,
)
from cointide.operators.quality import plausible_days
from cointide.operators.studies import build_analysis_table, price_levels
from cointide.operators.vendors import clean_daily_history
from cointide.settings import MARKET_TERM, TABLE_STUDY, TARGET_SYMBOL, StudySettings
from cointide.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Shared job inputs. Every method builds a lazy plan; no data is read until an action runs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def quotes(self) -> DataFrame:
        return clean_quotes(self.table("price_rows"))

    def month_start_quotes(self) -> DataFrame:
        return clean_quotes(filter_month_start_rows(self.table("price_rows")))

    def daily(self) -> DataFrame:
        return daily_prices(self.quotes())

    def plausible_days(self) -> DataFrame:
        return plausible_days(self.daily())

    def monthly(self) -> DataFrame:
        return monthly_means(self.quotes())

    def monthly_changes(self) -> DataFrame:
        return with_monthly_change(self.monthly())

    def history(self) -> DataFrame:
        return clean_daily_history(self.table("coin_history"))

    def interest(self) -> DataFrame:
        return parse_interest_rows(self.table("search_interest"))

    def current_interest(self) -> DataFrame:
        return newest_interest(self.interest())

    def study_months(self) -> DataFrame:
        return build_analysis_table(
            self.table("studies"), self.monthly(), self.current_interest()
        )

    def price_levels(self) -> DataFrame:
        return price_levels(self.study_months())

    def target_points(
        self,
        symbol: str = TARGET_SYMBOL,
        term: str = MARKET_TERM,
        settings: StudySettings = TABLE_STUDY,
    ) -> DataFrame:
        quotes = clean_quotes(
            self.table("price_rows"), time_format=settings.time_format
        )
        return build_pair_points(quotes, self.interest(), symbol, term, settings)
