"""DuckDB reference queries for the investor share jobs."""

from cointide.plans.inputs_sql import INPUT_CTES
from cointide.settings import MARKET_TERM, TARGET_SYMBOL


def build_filled_shares_ctes(
    first_year: int, last_year: int, source: str = "shares"
) -> str:
    """Build CTEs ending in ``filled``, which holds the gap-filled shares of ``source`` for the inclusive year range."""
    return f"""
in_range AS (SELECT * FROM {source} WHERE yr BETWEEN {first_year} AND {last_year}),
accepted AS (
    SELECT panel_id, trait, grp FROM {source}
    EXCEPT SELECT panel_id, trait, grp FROM in_range GROUP BY panel_id, trait, grp, yr HAVING count(*) > 1),
anchored AS (
    SELECT panel_id, trait, grp, y::INT AS yr,
           max(k.yr) FILTER (k.yr <= y) AS x0, arg_max(pct, k.yr) FILTER (k.yr <= y) AS y0,
           min(k.yr) FILTER (k.yr >= y) AS x1, arg_min(pct, k.yr) FILTER (k.yr >= y) AS y1
    FROM (SELECT *, unnest(range({first_year}, {last_year} + 1)) AS y FROM accepted)
    LEFT JOIN (SELECT * FROM in_range WHERE pct IS NOT NULL) k USING (panel_id, trait, grp)
    GROUP BY panel_id, trait, grp, y),
filled AS (
    SELECT panel_id, trait, grp, yr, CASE WHEN x1 > x0 THEN y0 + (y1 - y0) * (yr - x0) / (x1 - x0) ELSE y0 END AS pct,
           CASE WHEN x0 = yr THEN 'observed' WHEN x0 IS NULL THEN 'unknown' WHEN x1 IS NULL THEN 'carried'
                ELSE 'interpolated' END AS fill_kind
    FROM anchored)"""


PROFILE_COLUMNS = "panel_id, trait, grp, yr, pct, fill_kind IN ('interpolated', 'carried') AS estimated"

REPORT_PROFILE_SERIES = f"{INPUT_CTES}, {build_filled_shares_ctes(2021, 2023)} SELECT {PROFILE_COLUMNS} FROM filled"
INTERPOLATE_SHARES = (
    f"{INPUT_CTES}, {build_filled_shares_ctes(2017, 2024)} SELECT * FROM filled"
)

_KNOWN_SHARES_CTE = "known AS (SELECT panel_id, trait, grp, yr, max(pct) AS pct FROM shares GROUP BY ALL HAVING count(pct) = 1)"

INTERPOLATION_BACKTEST = f"""{INPUT_CTES}, {_KNOWN_SHARES_CTE},
neighboured AS (
    SELECT *, lag(yr) OVER w AS x0, lag(pct) OVER w AS y0, lead(yr) OVER w AS x1, lead(pct) OVER w AS y1
    FROM known WHERE yr BETWEEN 2017 AND 2024 WINDOW w AS (PARTITION BY panel_id, trait, grp ORDER BY yr)),
tests AS (SELECT *, abs(y0 + (y1 - y0) * (yr - x0) / (x1 - x0) - pct) AS miss FROM neighboured WHERE x0 < x1)
SELECT trait, x1 - x0 AS span_years, count(*) AS n_tests, avg(miss) AS mean_error, max(miss) AS max_error
FROM tests GROUP BY ALL"""

PROFILE_SHARE_SHIFT = f"""{INPUT_CTES}, {_KNOWN_SHARES_CTE}
SELECT trait, grp, count(*) AS n_panels, avg(a.pct) AS mean_2021, avg(b.pct) AS mean_2023,
       median(b.pct - a.pct) AS median_shift, count(*) FILTER (b.pct > a.pct) AS n_rising
FROM known a JOIN known b USING (panel_id, trait, grp) WHERE a.yr = 2021 AND b.yr = 2023 GROUP BY ALL"""

YEARLY_MARKET_PROFILE = f"""{INPUT_CTES}, {build_filled_shares_ctes(2017, 2024)}
SELECT trait, grp, yr, count(*) AS n_panels, avg(pct) AS mean_pct,
       (SELECT avg(avg_close_price) FROM monthly WHERE symbol = '{TARGET_SYMBOL}' AND year(month_start) = yr)
           AS mean_price,
       (SELECT avg(interest) FROM current_interest WHERE term = '{MARKET_TERM}' AND year(month_start) = yr)
           AS mean_interest
FROM filled WHERE pct IS NOT NULL GROUP BY trait, grp, yr"""
