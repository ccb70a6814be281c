"""DuckDB reference queries for the search-interest jobs."""

from cointide.plans.inputs_sql import INPUT_CTES

CLEAN_INTEREST = (
    f"{INPUT_CTES} SELECT term, exported_at, month_start, interest FROM interest_rows"
)

REPORT_INTEREST_SERIES = f"""{INPUT_CTES}
SELECT term, exported_at, month_start, trim(period_text, ' ') AS month_label, interest
FROM interest_rows WHERE month_start IS NOT NULL"""

RESCALE_INTEREST_EXPORTS = f"""{INPUT_CTES},
export_values AS (
    SELECT term, exported_at, month_start, max(interest) AS own, max(exported_at) OVER (PARTITION BY term) AS latest_at
    FROM interest_rows WHERE month_start IS NOT NULL AND interest IS NOT NULL GROUP BY term, exported_at, month_start),
factors AS (
    SELECT v.term, v.exported_at,
           CASE WHEN v.exported_at = v.latest_at THEN 1
                WHEN sum(l.own) > 0 AND sum(v.own) > 0 THEN sum(l.own) / sum(v.own) END AS factor
    FROM export_values v
    JOIN export_values l ON l.term = v.term AND l.month_start = v.month_start AND l.exported_at = v.latest_at
    GROUP BY v.term, v.exported_at, v.latest_at)
SELECT term, month_start, count(*) AS n_exports, avg(own * factor) AS interest, min(own * factor) AS lowest,
       max(own * factor) AS highest
FROM export_values JOIN factors USING (term, exported_at) WHERE factor IS NOT NULL GROUP BY ALL"""
