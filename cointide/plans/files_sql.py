"""DuckDB reference queries for the jobs on archived raw files."""

from cointide.plans.inputs_sql import (
    parse_interest_sql,
    parse_month_sql,
    parse_number_sql,
    parse_time_sql,
)

FILES_CTES = r"""
WITH
split_files AS (
    SELECT file_path, file_text,
           list_filter(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM data_files),
tabled_files AS (
    SELECT file_path, file_text,
           list_transform(lines, lambda line: list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS cells
    FROM split_files),
requests AS (
    SELECT run_id, 'price' AS file_role, price_dir AS folder, price_file AS name FROM file_runs
    UNION ALL SELECT run_id, 'interest', interest_dir, interest_file FROM file_runs),
located AS (
    SELECT run_id, file_role, first(file_path ORDER BY file_path <> folder || '/' || name, file_path) AS found_path,
           count(file_path) AS n_matches
    FROM requests LEFT JOIN data_files ON string_split(file_path, '/')[-1] = name AND file_path ^@ (folder || '/')
    GROUP BY run_id, file_role)
"""

LOCATE_RUN_FILES = f"{FILES_CTES} SELECT * FROM located"

FILE_CATALOG = f"""{FILES_CTES}
SELECT file_path,
       CASE WHEN len(cells) = 0 THEN 'empty' WHEN list_has_all(cells[1], ['Date', 'Close', 'Symbol']) THEN 'history'
            WHEN list_has_all(cells[1], ['Date', 'Close']) THEN 'prices'
            WHEN list_has_all(cells[1], ['Rank', 'Symbol']) THEN 'leaderboard'
            WHEN cells[2][2] LIKE '%: (%)' THEN 'interest' ELSE 'unknown' END AS layout,
       CASE WHEN layout = 'interest' THEN len(cells) - 2
            WHEN layout NOT IN ('empty', 'unknown') THEN len(cells) - 1 END AS n_rows,
       strlen(file_text) AS n_bytes
FROM tabled_files"""

FILE_CONTENTS_CTES = f"""{FILES_CTES},
price_files AS (SELECT * FROM tabled_files WHERE list_has_all(cells[1], ['Date', 'Close'])),
price_lines AS (
    SELECT file_path, line_no,
           coalesce(nullif(line[list_position(header, 'Symbol')], ''),
                    regexp_replace(string_split(file_path, '/')[-1], '[.]csv$', '')) AS symbol,
           line[list_position(header, 'Date')] AS date_text, line[list_position(header, 'Close')] AS close_text,
           {parse_time_sql("date_text")} AS quoted_at, {parse_number_sql("close_text")} AS close_price
    FROM (SELECT file_path, cells[1] AS header, unnest(cells) AS line, generate_subscripts(cells, 1) AS line_no
          FROM price_files)),
file_quotes AS (
    SELECT DISTINCT file_path, symbol, quoted_at, close_price, quoted_at::DATE AS trade_date
    FROM price_lines WHERE line_no > 1 AND quoted_at IS NOT NULL AND close_price IS NOT NULL),
interest_files AS (SELECT * FROM tabled_files WHERE len(cells[2]) >= 2),
interest_lines AS (
    SELECT file_path,
           CASE WHEN title LIKE '%: (%)' THEN regexp_extract(title, '^(.*): [(]', 1) ELSE title END AS term,
           CASE WHEN title LIKE '%: (%)' THEN title[length(term) + 4:-2] END AS geo,
           line[1] AS period_text, line[2] AS interest_text,
           {parse_month_sql("period_text")} AS month_start, {parse_interest_sql("interest_text")} AS interest
    FROM (SELECT file_path, cells[2][2] AS title, unnest(cells[3:]) AS line FROM interest_files)),
run_files AS (
    SELECT run_id, symbol, p.found_path AS price_path, i.found_path AS interest_path
    FROM file_runs JOIN located p USING (run_id) JOIN located i USING (run_id)
    WHERE p.file_role = 'price' AND i.file_role = 'interest'),
run_quotes AS (
    SELECT DISTINCT run_id, quoted_at, close_price, trade_date
    FROM run_files JOIN file_quotes ON file_path = price_path),
run_pairs AS (
    SELECT r.run_id, symbol, month_start, avg_close_price, interest
    FROM run_files r JOIN interest_lines ON file_path = interest_path
    JOIN (SELECT run_id, trade_date, avg(close_price) AS avg_close_price FROM run_quotes GROUP BY ALL) d
      ON d.run_id = r.run_id AND trade_date = month_start)
"""

# Covers only the clustering input, because the labels depend on random initialisation.
STUDY_POINTS = (
    f"{FILE_CONTENTS_CTES} SELECT * FROM run_pairs WHERE interest IS NOT NULL"
)

ARCHIVED_STUDY_STATUS = f"""{FILE_CONTENTS_CTES},
counted AS (
    SELECT *, (SELECT count(*) FROM run_quotes WHERE run_id = r.run_id) AS n_prices,
           (SELECT count(*) FROM run_quotes WHERE run_id = r.run_id AND dayofyear(trade_date) = 1) AS n_annual,
           (SELECT count(*) FROM interest_lines WHERE file_path = r.interest_path) AS n_interest,
           (SELECT count(*) FROM run_pairs WHERE run_id = r.run_id) AS n_joined
    FROM run_files r)
SELECT run_id,
       CASE WHEN price_path IS NULL THEN 'no_price_file'
            WHEN price_path NOT IN (SELECT file_path FROM price_files) THEN 'bad_price_file'
            WHEN interest_path IS NULL THEN 'no_interest_file'
            WHEN interest_path NOT IN (SELECT file_path FROM interest_files) THEN 'bad_interest_file'
            WHEN n_joined = 0 THEN 'no_overlap' ELSE 'ready' END AS status,
       n_prices, n_annual, n_interest, n_joined
FROM counted"""
