"""DuckDB SQL equivalents of the end-to-end pipeline outputs."""

from tallyloom.functions.sql import (
    CENTS,
    DAY,
    IN_RANGE,
    IS_CONSOLIDATED,
    NOT_CONSOLIDATED,
    cast_money,
)
from tallyloom.mapping.sql import CATEGORIES
from tallyloom.sheets.sql import MELT_TABLES

_INGESTED = f"""
WITH {MELT_TABLES}
SELECT entry_id, account_number, company_name, gl_category, cost, date_text, file_name
FROM melted LEFT JOIN {CATEGORIES} USING (account_number)
WHERE {IN_RANGE} AND entry_id IN (SELECT entry_id FROM sheet_metadata WHERE first_col_name = 'Account_number')
"""

INGESTED_ROWS = f"SELECT * EXCLUDE (entry_id) FROM ({_INGESTED})"

ENTRY_STATUS = f"""
WITH {MELT_TABLES}, counted AS (
    SELECT e.entry_id, e.file_name,
           coalesce(reason, CASE WHEN first_col_name IS DISTINCT FROM 'Account_number'
                                 THEN 'bad_key_column' END) AS cause,
           count(cost) AS n_melted, count(kind) - count(cost) AS n_quarantined,
           count(cost) FILTER ({IN_RANGE}) AS n_in_range
    FROM judged e LEFT JOIN value_cell USING (entry_id) GROUP BY ALL
)
SELECT entry_id, file_name,
       CASE WHEN cause IS NOT NULL THEN 'failed' WHEN n_melted = 0 THEN 'empty' ELSE 'ok' END AS status,
       cause AS reason, n_melted, n_quarantined, CASE WHEN cause IS NULL THEN n_in_range ELSE 0 END AS n_enriched
FROM counted
"""

ENTRY_TOTALS = f"""
SELECT entry_id, file_name, count(*) AS n_rows, count(*) - count(gl_category) AS n_uncategorized,
       {cast_money(f"sum({CENTS})")} AS total
FROM ({_INGESTED}) GROUP BY ALL
"""

CONTROL_TOTALS = f"""
SELECT CAST(year({DAY}) AS INT) AS year, CAST(quarter({DAY}) AS INT) AS quarter, gl_category, count(*) AS n_rows,
       {cast_money(f"coalesce(sum({CENTS}) FILTER ({IS_CONSOLIDATED}), 0)")} AS consolidated_total,
       {cast_money(f"coalesce(sum({CENTS}) FILTER ({NOT_CONSOLIDATED}), 0)")} AS company_total
FROM (FROM posted_ledger UNION ALL BY NAME {INGESTED_ROWS}) GROUP BY ALL
"""
