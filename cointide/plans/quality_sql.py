"""DuckDB reference queries for the data-quality jobs."""

from cointide.plans.inputs_sql import INPUT_CTES

STAGE_ROW_COUNTS = f"""{INPUT_CTES}
SELECT 'prices_read' AS stage, count(*) AS n_rows FROM price_rows
UNION ALL SELECT 'prices_readable', count(*) FROM readable
UNION ALL SELECT 'prices_distinct', count(*) FROM quotes
UNION ALL SELECT 'prices_annual', count(*) FROM quotes WHERE dayofyear(trade_date) = 1
UNION ALL SELECT 'price_months', count(*) FROM monthly
UNION ALL SELECT 'interest_read', count(*) FROM search_interest
UNION ALL SELECT 'joined', count(*) FROM pairs
UNION ALL SELECT 'joined_complete', count(interest) FROM pairs"""

QUARANTINE_PRICES = f"""{INPUT_CTES}
SELECT symbol, date_text, close_text, loaded_at,
       CASE WHEN coalesce(trim(date_text, ' '), '') = '' THEN 'missing_date' WHEN quoted_at IS NULL THEN 'bad_date'
            WHEN coalesce(trim(close_text, ' '), '') = '' THEN 'missing_close' ELSE 'bad_close' END AS reason
FROM parsed_rows WHERE quoted_at IS NULL OR close_price IS NULL"""

VALIDATE_PRICE_BARS = f"""{INPUT_CTES}
SELECT symbol, count(*) AS n_rows, count(*) FILTER (NOT is_readable) AS n_unreadable,
       count(*) FILTER (is_readable AND high_price < low_price) AS n_inverted,
       count(*) FILTER (is_readable AND high_price >= low_price
                        AND (least(open_price, close_price) < low_price
                             OR greatest(open_price, close_price) > high_price)) AS n_outside,
       count(*) FILTER (is_readable AND close_price <= 0) AS n_nonpositive,
       count(*) FILTER (is_readable AND volume < 0) AS n_negative_volume,
       count(*) FILTER (lower(trim(currency, ' ')) IS DISTINCT FROM 'usd') AS n_other_currency
FROM parsed_bars GROUP BY ALL"""

PRICE_GAPS = f"""{INPUT_CTES},
calendar AS (
    SELECT symbol, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM daily GROUP BY symbol),
unpriced AS (
    SELECT *, trade_date - row_number() OVER (PARTITION BY symbol ORDER BY trade_date)::INT AS run
    FROM calendar ANTI JOIN daily USING (symbol, trade_date))
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS n_days,
       (count(*) FILTER (day(trade_date) = 1))::INT AS n_month_starts
FROM unpriced GROUP BY symbol, run"""

PRICE_OUTLIERS = f"{INPUT_CTES} SELECT * FROM screened_days WHERE reason IS NOT NULL"

VALIDATE_INTEREST_EXPORTS = f"""{INPUT_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY term, exported_at, month_start) AS n_same FROM interest_rows)
SELECT term, exported_at, count(*) AS n_rows, count(*) - count(month_start) AS n_bad_periods,
       count(*) - count(interest) AS n_bad_values, count(*) FILTER (trim(interest_text, ' ') = '<1') AS n_censored,
       count(*) FILTER (interest < 0 OR interest > 100) AS n_out_of_range,
       count(DISTINCT month_start) FILTER (n_same > 1) AS n_repeated_months,
       coalesce(datediff('month', min(month_start), max(month_start)) + 1 - count(DISTINCT month_start), 0)
           AS n_missing_months,
       max(interest) AS peak,
       coalesce(peak = 100, false)
           AND n_bad_periods + n_bad_values + n_out_of_range + n_repeated_months + n_missing_months = 0 AS is_sound
FROM counted GROUP BY term, exported_at"""

VALIDATE_SHARE_TOTALS = f"""{INPUT_CTES}
SELECT panel_id, trait, yr, count(DISTINCT grp) AS n_groups, round(sum(pct), 6) AS total_pct,
       CASE WHEN count(*) > n_groups THEN 'conflict' WHEN count(pct) < count(*) THEN 'incomplete'
            WHEN min(pct) < 0 OR max(pct) > 100 THEN 'out_of_range'
            WHEN total_pct < 98 OR total_pct > 102 THEN 'off_total' ELSE 'ok' END AS status
FROM shares GROUP BY panel_id, trait, yr"""
