"""DuckDB reference queries that define the expected output of the ledger jobs."""

from tallyloom.functions.sql import (
    CENTS,
    DAY,
    FINITE,
    IN_RANGE,
    MONTH,
    NAMED_COMPANY,
    RECORD,
    cast_money,
)
from tallyloom.mapping.sql import CATEGORIES, ENRICHED_LEDGER

APPENDED_LEDGER = f"FROM posted_ledger UNION ALL BY NAME {ENRICHED_LEDGER}"

RELOADED_LEDGER = f"""
FROM posted_ledger WHERE file_name NOT IN (SELECT file_name FROM structured_ledger)
UNION ALL BY NAME {ENRICHED_LEDGER}
"""

QUARANTINED_ROWS = f"""
SELECT file_name, {RECORD},
       concat_ws(',', CASE WHEN account_number IS NULL THEN 'no_account'
                           WHEN gl_category IS NULL THEN 'no_category' END,
                      CASE WHEN regexp_full_match(coalesce(company_name, ''), ' *') THEN 'no_company' END,
                      CASE WHEN {DAY} IS NULL THEN 'bad_date' END,
                      CASE WHEN {FINITE} IS NULL THEN 'no_cost' END) AS reasons
FROM structured_ledger LEFT JOIN {CATEGORIES} USING (account_number)
WHERE coalesce({IN_RANGE}, true) AND reasons <> ''
"""

ROW_OUTCOMES = f"""
SELECT file_name, fate, count(*) AS n_rows, count(DISTINCT account_number) AS n_accounts,
       {cast_money(f"coalesce(sum({CENTS}), 0)")} AS total
FROM (SELECT l.*, CASE WHEN l.account_number IS NULL THEN 'no_account'
                       WHEN l.account_number < 40000 THEN 'below_range'
                       WHEN l.account_number > 100000 THEN 'above_range'
                       WHEN c.account_number IS NULL THEN 'unmapped'
                       WHEN gl_category IS NULL THEN 'null_category' ELSE 'categorized' END AS fate
      FROM structured_ledger l LEFT JOIN {CATEGORIES} c ON l.account_number = c.account_number)
GROUP BY ALL
"""

RELOAD_CHANGES = f"""
SELECT file_name, account_number, company_name, date_text, {CENTS} AS cost,
       count(*) FILTER (side = 'old') AS n_old, count(*) FILTER (side = 'new') AS n_new
FROM (SELECT *, 'old' AS side FROM posted_ledger
      UNION ALL BY NAME SELECT *, 'new' AS side FROM structured_ledger WHERE {IN_RANGE})
WHERE file_name IN (SELECT file_name FROM posted_ledger INTERSECT SELECT file_name FROM structured_ledger)
GROUP BY ALL HAVING n_old <> n_new
"""

CATEGORY_CHANGES = f"""
SELECT p.gl_category AS old_category, c.gl_category AS new_category, count(*) AS n_rows,
       count(DISTINCT account_number) AS n_accounts, count(DISTINCT file_name) AS n_files,
       {cast_money(f"sum({CENTS})")} AS total
FROM posted_ledger p LEFT JOIN {CATEGORIES} c USING (account_number)
WHERE p.gl_category IS DISTINCT FROM c.gl_category GROUP BY ALL
"""

REPEATED_LOADS = f"""
WITH counted AS (SELECT *, count(*) AS n FROM (SELECT * REPLACE ({FINITE} AS cost) FROM posted_ledger) GROUP BY ALL),
     loads AS (SELECT file_name, list_reduce(list(n), lambda a, b: gcd(a, b)) AS n_loads FROM counted GROUP BY 1)
SELECT file_name, n_loads, CAST(sum(n) AS BIGINT) AS rows_before, CAST(sum(n // n_loads) AS BIGINT) AS rows_after,
       {cast_money(f"sum({cast_money(CENTS)} * (n // n_loads))")} AS total_after
FROM counted JOIN loads USING (file_name) GROUP BY ALL
"""

RESTATEMENTS = f"""
WITH version AS (
    SELECT company_name, account_number, date_text, metric, received_at, file_name, max({CENTS}) AS amount
    FROM structured_ledger
    WHERE {NAMED_COMPANY} AND account_number IS NOT NULL AND date_text IS NOT NULL AND metric IS NOT NULL
    GROUP BY ALL HAVING amount IS NOT NULL
)
SELECT company_name, account_number, date_text, metric, CAST(row_number() OVER arrival AS INT) AS version_no,
       file_name, amount AS cost, lag(file_name) OVER arrival AS previous_file,
       lag(amount) OVER arrival AS previous_cost, {cast_money(f"{cast_money('amount')} - previous_cost")} AS difference
FROM version
WINDOW arrival AS (PARTITION BY company_name, account_number, date_text, metric ORDER BY received_at, file_name)
QUALIFY difference <> 0
"""

MERGED_BALANCES = f"""
WITH target AS (
    SELECT account_number, company_name, {DAY} AS full_date, {CENTS} AS amount, file_name
    FROM posted_ledger WHERE {NAMED_COMPANY} AND full_date IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_number, company_name, full_date
                               ORDER BY file_name DESC, amount DESC) = 1
), change AS (
    SELECT account_number, company_name, {DAY} AS full_date, {CENTS} AS amount, file_name
    FROM structured_ledger
    WHERE {NAMED_COMPANY} AND full_date IS NOT NULL AND amount IS NOT NULL AND metric = 'MTD' AND {IN_RANGE}
    QUALIFY row_number() OVER (PARTITION BY account_number, company_name, full_date
                               ORDER BY received_at DESC, file_name DESC, amount DESC) = 1
)
SELECT account_number, company_name, full_date, coalesce(c.amount, t.amount) AS cost,
       coalesce(c.file_name, t.file_name) AS file_name, t.amount AS previous_cost,
       CASE WHEN t.amount IS NULL THEN 'inserted' WHEN c.amount IS NULL THEN 'kept'
            WHEN t.amount = c.amount THEN 'confirmed' ELSE 'updated' END AS outcome
FROM target t FULL JOIN change c USING (account_number, company_name, full_date)
"""

LEDGER_BY_MONTH = f"SELECT *, {MONTH} AS month_start FROM posted_ledger"
