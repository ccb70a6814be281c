"""DuckDB reference queries for the price jobs."""

from cointide.plans.inputs_sql import INPUT_CTES


def _parse_money_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[$][0-9]+([.][0-9]+)?[KMB]? *')
                    THEN try_cast(trim({text}, ' $KMB') AS DOUBLE)
                         * CASE right(trim({text}, ' '), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9
                                ELSE 1 END END"""


def _parse_percentage_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+([.][0-9]+)?% *')
                    THEN try_cast(trim({text}, ' %') AS DOUBLE) END"""


CLEAN_PRICES = f"{INPUT_CTES} SELECT * FROM quotes"
CLEAN_HISTORY = f"{INPUT_CTES} SELECT * FROM history"
AVG_PRICE_DAILY = f"{INPUT_CTES} SELECT * FROM daily"
AVG_PRICE_MONTHLY = f"{INPUT_CTES} SELECT * FROM monthly"
PRICE_CHANGE = f"{INPUT_CTES} SELECT * FROM changes"

CLEAN_LEADERBOARD = f"""{INPUT_CTES}
SELECT board_rank, symbol, price_usd, {_parse_money_sql("market_cap_text")} AS market_cap,
       {_parse_money_sql("volume_24h_text")} AS volume_24h, {_parse_percentage_sql("volume_share_text")} AS volume_share,
       {_parse_percentage_sql("change_24h_text")} AS change_24h, {_parse_percentage_sql("change_7d_text")} AS change_7d,
       symbol IN (SELECT symbol FROM quotes) AS has_prices
FROM leaderboard"""

MONTHLY_CANDLES = f"""{INPUT_CTES},
bars AS (
    SELECT * FROM parsed_bars WHERE is_readable
    QUALIFY row_number() OVER (
        PARTITION BY symbol, quoted_at
        ORDER BY loaded_at DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC, volume DESC) = 1)
SELECT symbol, date_trunc('month', quoted_at)::DATE AS month_start, first(open_price ORDER BY quoted_at) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, last(close_price ORDER BY quoted_at) AS close_price,
       sum(volume) AS volume, count(*) AS n_bars
FROM bars GROUP BY ALL"""

ANNUAL_RETURNS = f"""{INPUT_CTES},
positive AS (SELECT * FROM daily WHERE avg_close_price > 0),
lives AS (SELECT symbol, min(trade_date) AS born, max(trade_date) AS ended FROM positive GROUP BY ALL),
years AS (SELECT symbol, unnest(range(year(born), year(ended) + 1))::INT AS yr FROM lives)
SELECT y.symbol, yr, trade_date AS price_date, avg_close_price AS close_price,
       avg_close_price / lag(avg_close_price) OVER (PARTITION BY y.symbol ORDER BY yr) AS year_ratio
FROM years y ASOF JOIN positive p ON p.symbol = y.symbol AND make_date(yr, 1, 1) >= trade_date"""

FILL_DAILY_PRICES = f"""{INPUT_CTES},
calendar AS (
    SELECT symbol, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM daily GROUP BY symbol)
SELECT c.symbol, c.trade_date,
       CASE WHEN b.trade_date = c.trade_date THEN b.avg_close_price
            ELSE b.avg_close_price + (a.avg_close_price - b.avg_close_price) * (c.trade_date - b.trade_date)
                                     / (a.trade_date - b.trade_date) END AS close_price,
       b.trade_date <> c.trade_date AS estimated
FROM calendar c
ASOF JOIN daily b ON b.symbol = c.symbol AND c.trade_date >= b.trade_date
ASOF JOIN daily a ON a.symbol = c.symbol AND c.trade_date <= a.trade_date"""

MERGE_PRICE_SOURCES = f"""{INPUT_CTES}
SELECT symbol, trade_date,
       CASE WHEN h.close_price IS NULL THEN 'feed' WHEN n_prices IS NULL THEN 'history' ELSE 'both' END AS found_in,
       coalesce(avg_close_price, h.close_price) AS close_price,
       h.close_price / nullif(avg_close_price, 0) AS history_ratio
FROM daily FULL JOIN history h USING (symbol, trade_date)"""

REPORT_ANNUAL_PRICE = f"""{INPUT_CTES}
SELECT symbol, quoted_at, close_price, year(quoted_at)::INT AS yr,
       CASE WHEN close_price > 0 THEN log10(close_price) END AS log10_price
FROM quotes WHERE dayofyear(trade_date) = 1"""
