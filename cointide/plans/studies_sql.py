"""DuckDB reference queries for the jobs that compare price and search interest."""

from cointide.plans.inputs_sql import INPUT_CTES, correlation_sql

PRICE_INTEREST_JOIN = f"{INPUT_CTES} SELECT * FROM pairs"
STUDY_MONTHS = f"{INPUT_CTES} SELECT * FROM study_months"

PRICE_INTEREST_FIRST_DAY = f"""{INPUT_CTES},
first_days AS (
    SELECT symbol, trade_date AS month_start, avg(close_price::FLOAT::DOUBLE) AS avg_close_price
    FROM quotes WHERE day(trade_date) = 1 GROUP BY ALL)
SELECT study_id, month_start, avg_close_price, interest::FLOAT AS interest
FROM studies JOIN first_days USING (symbol) JOIN interest_rows USING (term, month_start)"""

EXPORT_STUDY_CSV = f"""{INPUT_CTES}
SELECT study_id, month_start, year(month_start)::INT AS yr, symbol, term, avg_close_price, interest FROM study_months"""

STUDY_COVERAGE = f"""{INPUT_CTES},
either_side AS (
    SELECT *, n_prices IS NOT NULL AND interest IS NOT NULL AS is_shared
    FROM (SELECT study_id, month_start, n_prices, first_day_price FROM studies JOIN monthly USING (symbol))
    FULL JOIN (SELECT study_id, month_start, interest FROM studies JOIN current_interest USING (term))
    USING (study_id, month_start))
SELECT study_id, count(n_prices) AS n_price_months, count(interest) AS n_interest_months,
       count(*) FILTER (is_shared) AS n_shared, min(month_start) FILTER (is_shared) AS first_shared,
       max(month_start) FILTER (is_shared) AS last_shared,
       count(*) FILTER (is_shared AND first_day_price IS NULL) AS n_without_first_day
FROM studies LEFT JOIN either_side USING (study_id) GROUP BY study_id"""

PRICE_INTEREST_CORR = f"""{INPUT_CTES}
SELECT study_id, symbol, term, count(*) AS n_months, {correlation_sql("interest", "avg_close_price")} AS corr_price,
       count(pct_change) AS n_changes, {correlation_sql("interest", "pct_change")} AS corr_change
FROM study_months GROUP BY ALL"""

INTEREST_RANK_CORR = f"""{INPUT_CTES},
ranks AS (
    SELECT study_id, sum(sign(m.avg_close_price - o.avg_close_price)) AS price_rank,
           sum(sign(m.interest - o.interest)) AS interest_rank
    FROM study_months m JOIN study_months o USING (study_id) GROUP BY study_id, m.month_start)
SELECT study_id, count(*) AS n_months, {correlation_sql("price_rank", "interest_rank")} AS rank_corr
FROM ranks GROUP BY ALL"""

INTEREST_LEAD_LAG = f"""{INPUT_CTES}
SELECT study_id, datediff('month', i.month_start, c.month_start)::INT AS lag_months, count(*) AS n_pairs,
       {correlation_sql("interest", "pct_change")} AS correlation
FROM studies JOIN changes c USING (symbol) JOIN current_interest i USING (term)
WHERE pct_change IS NOT NULL AND lag_months BETWEEN -3 AND 3 GROUP BY ALL HAVING count(*) >= 3"""

ROLLING_INTEREST_CORR = f"""{INPUT_CTES}
SELECT study_id, m.month_start, count(*) AS n_months, {correlation_sql("o.avg_close_price", "o.interest")} AS correlation
FROM study_months m JOIN study_months o USING (study_id)
WHERE datediff('month', o.month_start, m.month_start) BETWEEN 0 AND 11 GROUP BY ALL"""

INTEREST_SPIKE_RETURNS = f"""{INPUT_CTES},
spikes AS (
    SELECT term, i.month_start, i.interest, avg(b.interest) AS baseline
    FROM current_interest i JOIN current_interest b USING (term)
    WHERE datediff('month', b.month_start, i.month_start) BETWEEN 1 AND 6
    GROUP BY term, i.month_start, i.interest HAVING count(*) = 6 AND i.interest >= 10 AND i.interest >= 2 * baseline)
SELECT study_id, m.month_start, interest, baseline, a.avg_close_price / m.avg_close_price AS ratio_1m,
       b.avg_close_price / m.avg_close_price AS ratio_3m
FROM studies JOIN monthly m USING (symbol) JOIN spikes USING (term, month_start)
LEFT JOIN monthly a ON a.symbol = m.symbol AND a.month_start = m.month_start + INTERVAL 1 MONTH
LEFT JOIN monthly b ON b.symbol = m.symbol AND b.month_start = m.month_start + INTERVAL 3 MONTH
WHERE m.avg_close_price > 0"""

PEAK_ALIGNMENT = f"""{INPUT_CTES}
SELECT study_id, first(month_start ORDER BY avg_close_price DESC, month_start) AS price_peak_month,
       max(avg_close_price) AS peak_price,
       first(month_start ORDER BY interest DESC, month_start) AS interest_peak_month, max(interest) AS peak_interest,
       datediff('month', interest_peak_month, price_peak_month)::INT AS lead_months
FROM study_months GROUP BY study_id"""

INTEREST_PRICE_REGRESSION = f"""{INPUT_CTES},
logged AS (SELECT study_id, interest, log10(avg_close_price) AS y FROM study_months WHERE avg_close_price > 0)
SELECT study_id, count(*) AS n_months, regr_slope(y, interest) AS slope, regr_intercept(y, interest) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, interest) END AS r_squared
FROM logged GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT interest) > 1"""
