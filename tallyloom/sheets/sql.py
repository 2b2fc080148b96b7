"""DuckDB reference queries defining the expected output of the sheet jobs."""

from tallyloom.functions.cells import MISSING_MARKERS
from tallyloom.functions.sql import CENTS, EXACT, NAMED_COMPANY, RECORD, cast_money
from tallyloom.sources.tables import MONTH_COLUMNS

# Shared CTEs: `cell` (parsed cells per entry), `judged` (entries with a failure reason), `value_cell` and `melted`.
MELT_TABLES = rf"""
cell AS (
    SELECT entry_id, row_idx, col_idx, kind, v_str, v_date,
           coalesce(CASE kind WHEN 'str' THEN v_str IN {MISSING_MARKERS} WHEN 'num' THEN NOT isfinite(v_num)
                              WHEN 'date' THEN v_date IS NULL WHEN 'bool' THEN v_str IS NULL END, true) AS marker,
           CASE WHEN kind = 'num' AND NOT marker THEN v_num
                WHEN kind = 'str' AND regexp_full_match(v_str, '-?\d+(\.\d+)?') THEN CAST(v_str AS DOUBLE)
           END AS number,
           CASE WHEN marker THEN NULL WHEN kind = 'str' THEN v_str
                WHEN kind = 'date' THEN strftime(v_date, '%m/%d/%Y')
                WHEN kind = 'num' AND v_num = floor(v_num) THEN CAST(TRY_CAST(v_num AS HUGEINT) AS VARCHAR)
           END AS label
    FROM sheet_metadata JOIN sheet_cells USING (file_name, sheet_name)
), measured AS (
    SELECT e.*, max(row_idx) AS last_row,
           coalesce(max(col_idx) FILTER (row_idx - 1 <= company_names_row), -1) AS width,
           coalesce(max(col_idx) FILTER (row_idx - 1 <= date_row), -1) AS date_width,
           coalesce(max(col_idx) FILTER (row_idx - 1 <= metric_row), -1) AS metric_width
    FROM sheet_metadata e LEFT JOIN cell USING (entry_id) GROUP BY ALL
), block AS (
    SELECT cell.*, col_idx > least(date_width, metric_width) AS unlabelled
    FROM cell JOIN measured USING (entry_id)
    WHERE row_idx > data_start_row AND col_idx BETWEEN 2 AND width AND NOT marker
), judged AS (
    SELECT *, CASE WHEN last_row IS NULL THEN 'missing_sheet'
                   WHEN len([r FOR r IN [company_names_row, date_row, metric_row, data_start_row]
                             IF r BETWEEN 1 AND last_row]) < 4 THEN 'bad_layout'
                   WHEN entry_id IN (SELECT entry_id FROM block WHERE unlabelled) THEN 'short_header'
              END AS reason
    FROM measured
), value_cell AS (
    SELECT v.entry_id, e.file_name, v.row_idx, v.col_idx, v.kind, v.v_str, v.v_date, v.number AS cost,
           CASE WHEN a.number = floor(a.number) THEN TRY_CAST(a.number AS BIGINT) END AS account_number,
           n.label AS account_name, c.label AS company_name, d.label AS date_text, m.label AS metric,
           CASE WHEN d.kind = 'date' THEN CAST(d.v_date AS DATE) END AS typed_date
    FROM block v JOIN judged e ON v.entry_id = e.entry_id AND e.reason IS NULL
    LEFT JOIN cell a ON a.entry_id = v.entry_id AND a.row_idx = v.row_idx AND a.col_idx = 0
    LEFT JOIN cell n ON n.entry_id = v.entry_id AND n.row_idx = v.row_idx AND n.col_idx = 1
    LEFT JOIN cell c ON c.entry_id = v.entry_id AND c.col_idx = v.col_idx AND c.row_idx = e.company_names_row
    LEFT JOIN cell d ON d.entry_id = v.entry_id AND d.col_idx = v.col_idx AND d.row_idx = e.date_row
    LEFT JOIN cell m ON m.entry_id = v.entry_id AND m.col_idx = v.col_idx AND m.row_idx = e.metric_row
), melted AS (SELECT * FROM value_cell WHERE cost IS NOT NULL)
"""

MELTED_LEDGER = f"WITH {MELT_TABLES} SELECT entry_id, file_name, {RECORD} FROM melted"

COPIED_RECORDS = f"""
WITH {MELT_TABLES}, winner AS (
    SELECT output_csv, max(entry_id) AS entry_id
    FROM judged WHERE reason IS NULL AND output_csv IS NOT NULL GROUP BY output_csv
)
SELECT output_csv, {RECORD} FROM melted JOIN winner USING (entry_id)
"""

MERGED_HEADER_LEDGER = f"""
WITH {MELT_TABLES}, filled AS (
    SELECT v.*,
           (SELECT label FROM cell h WHERE h.entry_id = v.entry_id AND h.row_idx = e.company_names_row
            AND h.col_idx BETWEEN 2 AND v.col_idx ORDER BY h.col_idx DESC LIMIT 1) AS company,
           (SELECT label FROM cell h WHERE h.entry_id = v.entry_id AND h.row_idx = e.date_row
            AND h.col_idx BETWEEN 2 AND v.col_idx ORDER BY h.col_idx DESC LIMIT 1) AS day
    FROM melted v JOIN judged e USING (entry_id)
)
SELECT entry_id, row_idx, col_idx, account_number, account_name, company AS company_name, day AS date_text,
       metric, cost, company IS DISTINCT FROM f.company_name OR day IS DISTINCT FROM f.date_text AS was_filled
FROM filled f
"""

COLUMN_HEADERS = f"""
WITH {MELT_TABLES}, value_column AS (
    SELECT *, CAST(unnest(generate_series(2, width)) AS INT) AS col_idx
    FROM judged WHERE coalesce(reason, 'short_header') = 'short_header'
)
SELECT entry_id, col_idx, max(label) FILTER (row_idx = company_names_row) AS company_name,
       max(label) FILTER (row_idx = date_row) AS date_text, max(label) FILTER (row_idx = metric_row) AS metric,
       count(*) FILTER (row_idx > data_start_row AND NOT marker) AS n_values
FROM value_column LEFT JOIN cell USING (entry_id, col_idx) GROUP BY ALL
"""

UNREADABLE_COSTS = rf"""
WITH {MELT_TABLES}, odd AS (
    SELECT entry_id, row_idx, col_idx, kind,
           CASE WHEN kind = 'date' THEN strftime(v_date, '%m/%d/%Y') ELSE v_str END AS raw_text,
           trim(raw_text, ' ') AS typed,
           CASE WHEN typed LIKE '(%)' THEN typed[2:-2] WHEN typed LIKE '-%' THEN typed[2:]
                WHEN typed LIKE '%-' THEN typed[:-2] ELSE typed END AS amount
    FROM value_cell WHERE cost IS NULL
)
SELECT entry_id, row_idx, col_idx, kind, raw_text,
       CASE WHEN regexp_full_match(amount, '\$?(\d+|\d{{1,3}}(,\d{{3}})+)(\.\d+)?')
            THEN CAST(translate(amount, '$,', '') AS DOUBLE) * CASE WHEN amount = typed THEN 1 ELSE -1 END
       END AS repaired_cost
FROM odd
"""

TOTAL_LINE_TIE_OUT = f"""
WITH {MELT_TABLES}, total_line AS (
    SELECT entry_id, row_idx,
           coalesce(lag(row_idx) OVER (PARTITION BY entry_id ORDER BY row_idx), data_start_row) AS opened
    FROM cell JOIN judged USING (entry_id)
    WHERE row_idx > data_start_row AND col_idx = 0 AND kind = 'str' AND v_str LIKE 'Total%'
), tied AS (
    SELECT t.entry_id, t.row_idx, s.col_idx, s.cost,
           (SELECT coalesce(sum({EXACT}), 0) FROM melted v
            WHERE v.entry_id = t.entry_id AND v.col_idx = s.col_idx AND v.account_number IS NOT NULL
              AND v.row_idx > t.opened AND v.row_idx < t.row_idx) AS added
    FROM total_line t JOIN melted s USING (entry_id, row_idx)
)
SELECT entry_id, row_idx, col_idx, cost AS stated, CAST(added AS DOUBLE) AS computed,
       coalesce(abs({EXACT} - added) <= 0.000001, false) AS ties_out
FROM tied
"""

BUDGET_MONTHS = f"""
SELECT account_number, account_name, company_name, cost,
       CASE WHEN budget_year BETWEEN 1000 AND 9999 THEN make_date(budget_year, month, 1) END AS month_start
FROM (SELECT *, unnest([{", ".join(MONTH_COLUMNS)}]) AS cost, unnest(range(1, 13)) AS month FROM wide_budgets)
WHERE NOT isnan(cost)
"""

UNPIVOTED_BUDGETS = f"""
SELECT account_number, account_name, company_name, strftime(last_day(month_start), '%m/%d/%Y') AS date_text,
       'Budget' AS metric, cost
FROM ({BUDGET_MONTHS})
"""

CONSOLIDATING_CELLS = f"""
SELECT file_name,
       CAST(1 + dense_rank() OVER (PARTITION BY file_name ORDER BY gl_category NULLS FIRST) AS INT) AS row_idx,
       CAST(dense_rank() OVER (PARTITION BY file_name ORDER BY company NULLS LAST) AS INT) AS col_idx,
       gl_category, coalesce(company, 'All Locations') AS company_name, amount
FROM (SELECT file_name, gl_category, company_name AS company, {cast_money(f"sum({CENTS})")} AS amount
      FROM posted_ledger WHERE {NAMED_COMPANY} GROUP BY file_name, gl_category, ROLLUP (company_name))
"""
