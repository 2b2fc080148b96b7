"""DuckDB reference queries for the star schema jobs."""

from tallyloom.functions.sql import CENTS, DAY
from tallyloom.mapping.sql import ENRICHED_LEDGER

_SOURCE_ROWS = (
    f"(SELECT * REPLACE ({CENTS} AS cost), {DAY} AS full_date FROM posted_ledger)"
)
_COMBINED_LOADS = f"""(
    SELECT *, {DAY} AS full_date
    FROM (SELECT *, false AS is_new FROM posted_ledger
          UNION ALL BY NAME SELECT *, true AS is_new FROM ({ENRICHED_LEDGER}))
)"""

LEDGER_FACT = f"""
SELECT row_number() OVER (ORDER BY account_number NULLS FIRST, company_name NULLS FIRST, full_date NULLS FIRST,
                                   gl_category NULLS FIRST, cost NULLS FIRST) AS ledger_id,
       account_number, gl_category, company_name, full_date, cost
FROM {_SOURCE_ROWS}
"""

ACCOUNT_DIMENSION = """
SELECT *, row_number() OVER (ORDER BY account_number, gl_category NULLS FIRST) AS account_id
FROM (SELECT DISTINCT account_number, gl_category FROM posted_ledger)
"""

COMPANY_DIMENSION = """
SELECT *, row_number() OVER (ORDER BY company_name NULLS FIRST) AS company_id
FROM (SELECT DISTINCT company_name FROM posted_ledger)
"""

DATE_DIMENSION = f"""
SELECT full_date, CAST(year(full_date) AS INT) AS year, CAST(quarter(full_date) AS INT) AS quarter,
       CAST(month(full_date) AS INT) AS month, CAST(day(full_date) AS INT) AS day,
       row_number() OVER (ORDER BY full_date NULLS FIRST) AS date_id
FROM (SELECT DISTINCT full_date FROM {_SOURCE_ROWS})
"""

KEYED_FACT = f"""
SELECT dense_rank() OVER (ORDER BY account_number, gl_category NULLS FIRST) AS account_id,
       dense_rank() OVER (ORDER BY company_name NULLS FIRST) AS company_id,
       dense_rank() OVER (ORDER BY full_date NULLS FIRST) AS date_id, cost, file_name
FROM {_SOURCE_ROWS}
"""

JOIN_COVERAGE = " UNION ALL ".join(
    f"""(
    WITH member AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT {keys} FROM {_SOURCE_ROWS}))
    SELECT '{name}' AS dimension, (SELECT count(*) FROM member) AS n_members, count(id) AS matched,
           count(*) - count(id) AS unmatched, (SELECT count(*) FROM member) - count(DISTINCT id) AS n_unreachable
    FROM {_SOURCE_ROWS} LEFT JOIN member USING ({keys}))"""
    for name, keys in (
        ("account", "account_number, gl_category"),
        ("company", "company_name"),
        ("date", "full_date"),
    )
)

PUBLISHED_ROW_COUNTS = f"""
UNPIVOT (
    SELECT stage, count(DISTINCT (account_number, gl_category)) FILTER (is_new IS NOT NULL) AS dim_account,
           count(DISTINCT [company_name]) FILTER (is_new IS NOT NULL) AS dim_company,
           count(DISTINCT [full_date]) FILTER (is_new IS NOT NULL) AS dim_date, count(is_new) AS fact_ledger
    FROM (VALUES ('stopped'), ('restarted')) AS stages(stage)
    LEFT JOIN {_COMBINED_LOADS} ON stage = 'restarted' OR NOT is_new GROUP BY stage
) ON dim_account, dim_company, dim_date, fact_ledger INTO NAME table_name VALUE n_rows
"""

REFRESHED_MEMBERS = f"""
WITH member AS (
    SELECT CASE WHEN grouping(account_number) = 0 THEN 'account'
                WHEN grouping(company_name) = 0 THEN 'company' ELSE 'date' END AS dimension,
           account_number, gl_category, company_name, full_date, bool_and(is_new) AS is_new, count(*) AS n_facts
    FROM {_COMBINED_LOADS} GROUP BY GROUPING SETS ((account_number, gl_category), (company_name), (full_date))
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY is_new, account_number, gl_category NULLS FIRST,
                          company_name NULLS FIRST, full_date NULLS FIRST) AS member_id,
       account_number, gl_category, company_name, full_date, is_new, n_facts
FROM member
"""
