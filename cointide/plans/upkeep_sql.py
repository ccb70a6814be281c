"""DuckDB reference queries for the incremental update jobs, after all batches have been applied."""

from cointide.plans.inputs_sql import INPUT_CTES

UPSERT_PRICES = f"""{INPUT_CTES}
SELECT symbol, quoted_at, first(close_price ORDER BY loaded_at DESC, close_price DESC) AS close_price,
       max(loaded_at) AS loaded_at, min(readable.loaded_at) AS first_loaded_at
FROM readable GROUP BY symbol, quoted_at"""

UPSERT_INTEREST = f"{INPUT_CTES} SELECT * FROM current_interest"

REFRESH_MONTHLY_PRICES = f"""{INPUT_CTES},
earlier AS (
    SELECT symbol, date_trunc('month', quoted_at)::DATE AS month_start, count(*) AS old_n_prices,
           avg(close_price) AS old_avg_close_price
    FROM (SELECT DISTINCT symbol, quoted_at, close_price FROM readable WHERE loaded_at < TIMESTAMP '2024-01-01')
    GROUP BY ALL)
SELECT symbol, month_start, CASE WHEN old_n_prices IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
       old_n_prices, old_avg_close_price, n_prices, avg_close_price
FROM monthly LEFT JOIN earlier USING (symbol, month_start) WHERE n_prices > coalesce(old_n_prices, 0)"""

PRICE_REVISIONS = f"""{INPUT_CTES},
loads AS (SELECT symbol, quoted_at, loaded_at, max(close_price) AS close_price FROM readable GROUP BY ALL),
versions AS (
    SELECT * FROM loads
    QUALIFY close_price IS DISTINCT FROM lag(close_price) OVER (PARTITION BY symbol, quoted_at ORDER BY loaded_at))
SELECT symbol, quoted_at, row_number() OVER w::INT AS version_no, close_price, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY symbol, quoted_at ORDER BY loaded_at)"""
