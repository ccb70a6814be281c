"""DuckDB reference queries for the per-study regime jobs. Randomly initialized fits cannot be expressed in SQL."""

from cointide.plans.inputs_sql import INPUT_CTES

_SQUARED_DISTANCE = "(p.price_level - c.x) * (p.price_level - c.x) + (p.interest - c.y) * (p.interest - c.y)"

LABELLED_CTES = f"""{INPUT_CTES},
levels AS MATERIALIZED (
    SELECT study_id, month_start,
           100 * avg_close_price / max(avg_close_price) OVER (PARTITION BY study_id) AS price_level, interest
    FROM study_months WHERE avg_close_price > 0),
sorted_points AS (
    SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY price_level, interest) - 1 AS place,
           count(*) OVER (PARTITION BY study_id) AS n
    FROM (SELECT DISTINCT study_id, price_level, interest FROM levels)),
centres(round_no, study_id, j, x, y) AS (
    SELECT 0, study_id, j, price_level, interest FROM (SELECT *, unnest(range(least(4, n))) AS j FROM sorted_points)
    WHERE place = (2 * j + 1) * n // (2 * least(4, n))
    UNION ALL
    SELECT round_no + 1, study_id, j, coalesce(avg(price_level) FILTER (is_nearest), x),
           coalesce(avg(interest) FILTER (is_nearest), y)
    FROM (SELECT *, row_number() OVER (PARTITION BY study_id, month_start ORDER BY {_SQUARED_DISTANCE}, j) = 1 AS is_nearest
          FROM centres c JOIN levels p USING (study_id) WHERE round_no < 20)
    GROUP BY round_no, study_id, j, x, y),
assigned AS (
    SELECT p.*, x, y FROM centres c JOIN levels p USING (study_id) WHERE round_no = 20
    QUALIFY row_number() OVER (PARTITION BY study_id, month_start ORDER BY {_SQUARED_DISTANCE}, j) = 1),
labelled AS (
    SELECT study_id, month_start, price_level, interest,
           dense_rank() OVER (PARTITION BY study_id ORDER BY x, y)::INT - 1 AS cluster,
           ['low', 'growth', 'high', 'euphoria'][cluster + 1] AS regime, x AS centre_level, y AS centre_interest
    FROM assigned),
followed AS (
    SELECT l.*, n.regime AS next_regime
    FROM labelled l
    LEFT JOIN labelled n ON n.study_id = l.study_id AND n.month_start = l.month_start + INTERVAL 1 MONTH)
"""

REGIMES_PER_STUDY = f"{LABELLED_CTES} SELECT * FROM labelled"

REGIME_SPELLS = f"""{LABELLED_CTES},
islands AS (
    SELECT *, 12 * year(month_start) + month(month_start)
              - row_number() OVER (PARTITION BY study_id, regime ORDER BY month_start) AS island
    FROM followed)
SELECT study_id, min(month_start) AS first_month, max(month_start) AS last_month, regime, count(*)::INT AS n_months,
       last(next_regime ORDER BY month_start) AS next_regime
FROM islands GROUP BY study_id, regime, island"""

REGIME_TRANSITIONS = f"""{LABELLED_CTES}
SELECT regime AS from_regime, next_regime AS to_regime, count(*) AS n_moves, count(DISTINCT study_id) AS n_studies,
       count(*) / sum(count(*)) OVER (PARTITION BY regime) AS probability
FROM followed WHERE next_regime IS NOT NULL GROUP BY regime, next_regime"""
