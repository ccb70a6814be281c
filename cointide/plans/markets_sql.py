"""DuckDB reference queries for the coin-comparison jobs. Similarity searches use brute force."""

from cointide.plans.inputs_sql import INPUT_CTES, correlation_sql
from cointide.settings import TARGET_SYMBOL

COMPARE_ASSETS = f"""{INPUT_CTES},
series AS (
    SELECT 'feed' AS price_source, symbol, month_start, avg_close_price AS price FROM monthly
    UNION ALL SELECT 'history', symbol, date_trunc('month', trade_date)::DATE, avg(close_price)
              FROM history GROUP BY ALL)
SELECT *, CASE WHEN price > 0 THEN log10(price) END AS log10_price,
       CASE WHEN price > 0
            THEN 100 * price / arg_min(price, month_start) FILTER (price > 0) OVER (PARTITION BY price_source, symbol)
       END AS rebased
FROM series"""

TOP_MONTHLY_MOVERS = f"""{INPUT_CTES}
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY pct_change DESC, symbol)::INT AS place,
       symbol, pct_change
FROM changes WHERE pct_change IS NOT NULL QUALIFY place <= 20"""

ROLLING_PRICE_STATS = f"""{INPUT_CTES}
SELECT *, avg(close_price) OVER w AS mean_30d, stddev_samp(log_return) OVER w AS volatility_30d
FROM day_returns WINDOW w AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 29 DAYS PRECEDING)"""

MAX_DRAWDOWN = f"""{INPUT_CTES},
falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak, 1 - close_price / peak AS depth
    FROM plausible),
worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, trade_date) = 1)
SELECT symbol, depth AS max_drawdown,
       min(p.trade_date) FILTER (depth > 0 AND p.close_price = peak) AS peak_date,
       min(w.trade_date) FILTER (depth > 0) AS trough_date,
       min(p.trade_date) FILTER (depth > 0 AND p.close_price >= peak AND p.trade_date > w.trade_date) AS recovery_date
FROM worst w JOIN plausible p USING (symbol) GROUP BY symbol, depth"""

BETA_TO_TARGET = f"""{INPUT_CTES}
SELECT c.symbol, count(*) AS n_days,
       CASE WHEN count(DISTINCT t.log_return) > 1 THEN regr_slope(c.log_return, t.log_return) END AS beta,
       {correlation_sql("c.log_return", "t.log_return")} AS correlation
FROM day_returns c JOIN day_returns t USING (trade_date)
WHERE t.symbol = '{TARGET_SYMBOL}' AND c.symbol <> t.symbol AND c.log_return IS NOT NULL AND t.log_return IS NOT NULL
GROUP BY ALL HAVING count(*) >= 30"""

TOP_ASSET_CORRELATIONS = f"""{INPUT_CTES},
top_returns AS (
    SELECT * FROM day_returns
    WHERE log_return IS NOT NULL AND symbol IN (SELECT symbol FROM leaderboard ORDER BY board_rank LIMIT 100))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       {correlation_sql("a.log_return", "b.log_return")} AS correlation
FROM top_returns a JOIN top_returns b USING (trade_date) WHERE a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 30"""

MARKET_INDEX = f"""{INPUT_CTES},
index_days AS (
    SELECT h.trade_date, count(*) AS n_members,
           sum(p.market_cap * h.close_price / p.close_price) / sum(p.market_cap) AS growth,
           max(p.market_cap) / sum(p.market_cap) AS top_weight
    FROM history h JOIN history p ON p.symbol = h.symbol AND p.trade_date = h.trade_date - 1
    WHERE h.close_price > 0 AND p.close_price > 0 AND p.market_cap IS NOT NULL GROUP BY ALL)
SELECT trade_date, n_members, growth, 100 * exp(sum(ln(growth)) OVER (ORDER BY trade_date)) AS index_level, top_weight
FROM index_days"""

_SIMILARITY_CTES = """
profiles AS (
    SELECT year(month_start)::INT AS yr, symbol FROM changes
    GROUP BY ALL HAVING count(pct_change) = 12 AND count(DISTINCT pct_change) > 1),
profile_months AS (SELECT p.*, month_start, pct_change FROM profiles p JOIN changes USING (symbol)
                   WHERE year(month_start) = yr),
similarities AS (
    SELECT yr, a.symbol, b.symbol AS neighbour, corr(a.pct_change, b.pct_change) AS correlation
    FROM profile_months a JOIN profile_months b USING (yr, month_start) WHERE a.symbol <> b.symbol GROUP BY ALL)"""

SIMILAR_ASSETS = f"""{INPUT_CTES}, {_SIMILARITY_CTES}
SELECT yr, symbol,
       row_number() OVER (PARTITION BY yr, symbol ORDER BY round(correlation, 12) DESC, neighbour)::INT AS place,
       neighbour, correlation
FROM similarities QUALIFY place <= 5"""

COMOVING_GROUPS = f"""{INPUT_CTES}, {_SIMILARITY_CTES},
links AS (SELECT * FROM similarities WHERE correlation >= 0.98),
reachable(yr, symbol, other) AS (
    SELECT yr, symbol, symbol FROM profiles
    UNION SELECT r.yr, r.symbol, l.neighbour FROM reachable r JOIN links l ON l.yr = r.yr AND l.symbol = r.other)
SELECT yr, symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY ALL"""
