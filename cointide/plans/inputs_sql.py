"""DuckDB common table expressions for the cleaned series shared across jobs.

The SQL favours readability over performance and shares no logic with the Spark jobs it validates.
"""


def parse_time_sql(text: str) -> str:
    """Return a SQL expression that parses a timestamp."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                                           || '([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *')
                     AND trim({text}, ' ') NOT LIKE '0000%'
                    THEN try_cast(trim({text}, ' ') AS TIMESTAMP) END"""


def parse_number_sql(text: str) -> str:
    """Return a SQL expression that parses a finite number."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(trim({text}, ' ') AS DOUBLE))
                    THEN try_cast(trim({text}, ' ') AS DOUBLE) END"""


def parse_month_sql(text: str) -> str:
    """Return a SQL expression that parses ``YYYY-MM`` as the first day of the month."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}} *') AND trim({text}, ' ') NOT LIKE '0000%'
                    THEN try_cast(trim({text}, ' ') || '-01' AS DATE) END"""


def parse_interest_sql(text: str) -> str:
    """Return a SQL expression that parses a search-interest value, mapping ``<1`` to 0."""
    return (
        f"CASE WHEN trim({text}, ' ') = '<1' THEN 0 ELSE {parse_number_sql(text)} END"
    )


def correlation_sql(x: str, y: str) -> str:
    """Return a SQL correlation expression that is null for fewer than three non-null pairs or a constant column."""
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN count(*) {non_null} >= 3 AND count(DISTINCT {x}) {non_null} > 1 AND count(DISTINCT {y}) {non_null} > 1
                    THEN corr({x}, {y}) END"""


INPUT_CTES = f"""
WITH RECURSIVE
parsed_rows AS (
    SELECT *, {parse_time_sql("date_text")} AS quoted_at, {parse_number_sql("close_text")} AS close_price FROM price_rows),
parsed_bars AS (
    SELECT *, {parse_number_sql("open_text")} AS open_price, {parse_number_sql("high_text")} AS high_price,
           {parse_number_sql("low_text")} AS low_price, {parse_number_sql("volume_text")} AS volume,
           quoted_at IS NOT NULL AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
               AND close_price IS NOT NULL AND volume IS NOT NULL AS is_readable
    FROM parsed_rows),
readable AS (SELECT * FROM parsed_rows WHERE quoted_at IS NOT NULL AND close_price IS NOT NULL),
quotes AS (SELECT DISTINCT symbol, quoted_at, close_price, quoted_at::DATE AS trade_date FROM readable),
daily AS (
    SELECT symbol, trade_date, count(*) AS n_prices, avg(close_price) AS avg_close_price FROM quotes GROUP BY ALL),
monthly AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_prices,
           count(DISTINCT trade_date) AS n_days, avg(close_price ORDER BY close_price) AS avg_close_price,
           avg(close_price) FILTER (day(trade_date) = 1) AS first_day_price
    FROM quotes GROUP BY ALL),
changes AS (
    SELECT m.symbol, m.month_start, m.avg_close_price, p.avg_close_price AS prev_close_price,
           m.avg_close_price / nullif(p.avg_close_price, 0) - 1 AS pct_change
    FROM monthly m LEFT JOIN monthly p ON p.symbol = m.symbol AND p.month_start = m.month_start - INTERVAL 1 MONTH),
screened_days AS (
    SELECT d.symbol, d.trade_date, d.avg_close_price, median(n.avg_close_price) AS local_median,
           CASE WHEN d.avg_close_price <= 0 THEN 'not_positive'
                WHEN local_median > 0 AND d.avg_close_price > 3 * local_median THEN 'too_high'
                WHEN local_median > 0 AND 3 * d.avg_close_price < local_median THEN 'too_low' END AS reason
    FROM daily d JOIN daily n ON n.symbol = d.symbol AND n.trade_date BETWEEN d.trade_date - 7 AND d.trade_date + 7
    GROUP BY d.symbol, d.trade_date, d.avg_close_price),
plausible AS (SELECT symbol, trade_date, avg_close_price AS close_price FROM screened_days WHERE reason IS NULL),
day_returns AS (
    SELECT d.*, ln(d.close_price / p.close_price) AS log_return
    FROM plausible d LEFT JOIN plausible p ON p.symbol = d.symbol AND p.trade_date = d.trade_date - 1),
history AS (
    SELECT symbol, trade_date, close_price, volume, market_cap
    FROM (SELECT sno, symbol, closed_at::DATE AS trade_date, close_price,
                 CASE WHEN isfinite(volume) THEN volume END AS volume,
                 CASE WHEN isfinite(market_cap) AND market_cap > 0 THEN market_cap END AS market_cap
          FROM coin_history WHERE symbol IS NOT NULL AND closed_at IS NOT NULL AND isfinite(close_price))
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY sno DESC, close_price DESC, market_cap DESC NULLS LAST, volume DESC NULLS LAST) = 1),
interest_rows AS (
    SELECT *, {parse_month_sql("period_text")} AS month_start, {parse_interest_sql("interest_text")} AS interest
    FROM search_interest),
current_interest AS (
    SELECT term, month_start, interest, exported_at FROM interest_rows
    WHERE month_start IS NOT NULL AND interest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY term, month_start ORDER BY exported_at DESC, interest DESC) = 1),
pairs AS (
    SELECT study_id, symbol, term, month_start, avg_close_price, interest
    FROM studies JOIN monthly USING (symbol) JOIN interest_rows USING (term, month_start)),
study_months AS (
    SELECT study_id, month_start, symbol, term, avg_close_price, pct_change, interest
    FROM studies JOIN changes USING (symbol) JOIN current_interest USING (term, month_start)),
shares AS (
    SELECT DISTINCT panel_id, trait, grp, yr, CASE WHEN isfinite(pct) THEN pct END AS pct
    FROM investor_shares WHERE grp IS NOT NULL AND yr IS NOT NULL)
"""
