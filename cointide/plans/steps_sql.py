"""DuckDB reference queries for the individual pipeline steps."""

from cointide.plans.inputs_sql import INPUT_CTES
from cointide.plans.regimes_sql import LABELLED_CTES
from cointide.plans.shares_sql import build_filled_shares_ctes
from cointide.settings import MARKET_TERM, REGIME_DESCRIPTIONS, TARGET_SYMBOL

RENAMED_HISTORY = "SELECT * RENAME (sno AS line_no, coin_name AS name, closed_at AS quoted_at) FROM coin_history"
HISTORY_CLOSES = "SELECT symbol, closed_at AS quoted_at, close_price FROM coin_history"
HISTORY_DATES = (
    "SELECT symbol, closed_at, closed_at::DATE AS trade_date FROM coin_history"
)
EXPORT_COLUMNS = (
    "SELECT period_text AS month, interest_text AS value, term FROM search_interest"
)
CLOSES_AS_TARGET = f"SELECT '{TARGET_SYMBOL}' AS symbol, date_text, close_text, symbol AS stated_symbol FROM price_rows"

PARSED_TIMES = f"{INPUT_CTES} SELECT symbol, date_text, quoted_at FROM parsed_rows"
PARSED_CLOSES = f"{INPUT_CTES} SELECT symbol, close_text, close_price FROM parsed_rows"
PARSED_MONTHS = f"{INPUT_CTES} SELECT term, period_text, month_start FROM interest_rows"
PARSED_INTEREST = f"""{INPUT_CTES}
SELECT term, interest_text, interest, trim(interest_text, ' ') IS NOT DISTINCT FROM '<1' AS is_censored
FROM interest_rows"""

READABLE_ROWS = (
    f"{INPUT_CTES} SELECT symbol, quoted_at, close_price, loaded_at FROM readable"
)
QUOTE_COPIES = f"{INPUT_CTES} SELECT symbol, quoted_at, close_price, count(*) AS n_copies FROM readable GROUP BY ALL"
TARGET_QUOTES = f"{INPUT_CTES} SELECT * FROM quotes WHERE symbol = '{TARGET_SYMBOL}'"
NEW_YEAR_QUOTES = f"{INPUT_CTES} SELECT * FROM quotes WHERE dayofyear(trade_date) = 1"
NARROWED_CLOSES = (
    f"{INPUT_CTES} SELECT *, close_price::FLOAT AS close_float FROM quotes"
)
QUOTE_MONTHS = f"{INPUT_CTES} SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM quotes"
QUOTE_DATE_PARTS = f"""{INPUT_CTES}
SELECT *, month(trade_date)::INT AS month_of_year, day(trade_date)::INT AS day_of_month FROM quotes"""

STAGE_READINESS = f"""{INPUT_CTES}
SELECT 'quotes' AS stage, count(*) > 0 AS has_rows FROM quotes
UNION ALL SELECT 'interest', count(*) > 0 FROM current_interest
UNION ALL SELECT 'target_quotes', count(*) > 0 FROM quotes WHERE symbol = '{TARGET_SYMBOL}'
UNION ALL SELECT 'target_points', count(*) > 0 FROM monthly JOIN current_interest USING (month_start)
          WHERE symbol = '{TARGET_SYMBOL}' AND term = '{MARKET_TERM}'"""

COMPLETE_PAIRS = f"{INPUT_CTES} SELECT * FROM pairs WHERE interest IS NOT NULL"
STORED_PAIRS = f"{INPUT_CTES} SELECT *, year(month_start)::INT AS yr FROM pairs"
STUDY_MONTHS_PREVIEW = (
    f"{INPUT_CTES} SELECT * FROM study_months ORDER BY study_id, month_start LIMIT 20"
)
FEATURE_VECTORS = f"""{INPUT_CTES}
SELECT study_id, month_start, avg_close_price AS price_feature, interest AS interest_feature FROM study_months"""

STUDY_CLUSTER_SIZES = f"{LABELLED_CTES} SELECT study_id, cluster, count(*) AS n_months FROM labelled GROUP BY ALL"
ORDERED_CLUSTER_SIZES = f"{STUDY_CLUSTER_SIZES} ORDER BY cluster, study_id"
STUDY_CLUSTER_PROFILES = f"""{LABELLED_CTES}
SELECT study_id, cluster, regime, count(*) AS n_months, avg(price_level) AS mean_level, avg(interest) AS mean_interest,
       4 AS k
FROM labelled GROUP BY ALL"""
DESCRIBED_REGIMES = f"""{LABELLED_CTES}
SELECT study_id, month_start, cluster, regime, {list(REGIME_DESCRIPTIONS)}[cluster + 1] AS description FROM labelled"""

SHARE_GRID = f"""{INPUT_CTES}, {build_filled_shares_ctes(2017, 2024)}
SELECT panel_id, trait, grp, yr, CASE WHEN fill_kind = 'observed' THEN pct END AS pct FROM filled"""
WINDOW_FILLED_SHARES = f"{INPUT_CTES}, {build_filled_shares_ctes(2017, 2024)} SELECT panel_id, trait, grp, yr, pct FROM filled"
