"""DuckDB SQL equivalents of the exact (non-approximate) data quality jobs."""

from collections.abc import Sequence

from tallyloom.functions.sql import (
    DAY,
    EXACT,
    FINITE,
    IS_CONSOLIDATED,
    NOT_CONSOLIDATED,
    RECORD,
    normalize_name,
)
from tallyloom.sheets.sql import MELT_TABLES
from tallyloom.sources.tables import ENRICHED_COLUMNS, RECORD_COLUMNS
from tallyloom.star.sql import LEDGER_FACT

FINITE_LEDGER = f"(SELECT * REPLACE ({FINITE} AS cost) FROM structured_ledger)"
CONSOLIDATION_SUMS = f"""sum(coalesce({EXACT}, 0)) FILTER ({IS_CONSOLIDATED}) AS on_top,
                sum(coalesce({EXACT}, 0)) FILTER ({NOT_CONSOLIDATED}) AS below"""
BREAK_REPORT_COLUMNS = """CAST(on_top AS DOUBLE) AS consolidated, CAST(below AS DOUBLE) AS subsidiaries,
                   CAST(abs(on_top - below) AS DOUBLE) AS diff"""
IS_BREAK = "abs(on_top - below) > 0.000001"

_MISSING_PERCENT = "CAST(round_even(10000 * missing_count / nullif(n_rows, 0), 0) / 100 AS DECIMAL(5,2))"

ACCOUNT_MISMATCHES = f"""
SELECT account_number, {BREAK_REPORT_COLUMNS}
FROM (SELECT account_number, {CONSOLIDATION_SUMS} FROM structured_ledger WHERE account_number IS NOT NULL GROUP BY ALL)
WHERE {IS_BREAK}
"""

PERIOD_BREAKS = f"""
SELECT file_name, date_text, metric, account_number, CAST(on_top AS DOUBLE) AS consolidated,
       CAST(below AS DOUBLE) AS subsidiaries, CAST(on_top - below AS DOUBLE) AS diff,
       CASE WHEN {IS_BREAK} THEN 'mismatch' WHEN below IS NULL THEN 'consolidated_only'
            WHEN on_top IS NULL THEN 'subsidiaries_only' END AS finding
FROM (SELECT file_name, date_text, metric, account_number, {CONSOLIDATION_SUMS} FROM structured_ledger
      WHERE account_number IS NOT NULL
        AND file_name IN (SELECT file_name FROM structured_ledger WHERE {IS_CONSOLIDATED})
      GROUP BY ALL)
WHERE finding IS NOT NULL
"""

COMPANY_BALANCES = f"""
WITH booked AS (
    SELECT company_name, (file_name, date_text, metric) AS book, {EXACT} AS amount,
           sum(amount) FILTER (account_number IS NOT NULL) OVER (PARTITION BY company_name, book) AS balance
    FROM structured_ledger WHERE company_name IS NOT NULL
)
SELECT company_name, CAST(sum(greatest(amount, 0)) AS DOUBLE) AS debits,
       CAST(sum(greatest(-amount, 0)) AS DOUBLE) AS credits, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total,
       count(DISTINCT book) AS n_books, count(DISTINCT book) FILTER (abs(balance) > 0.01) AS n_unbalanced
FROM booked GROUP BY ALL
"""


def build_report_sql(
    relation: str, columns: Sequence[str], date_expr: str | None
) -> str:
    """Build the quality report SQL for the given columns. Without `date_expr`, a warning replaces the date range."""
    missing_counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS item, count(*) AS n_rows, count(*) - count({name}) AS missing_count FROM ledger"
        for name in columns
    )
    date_range_sql = f"unnest(['min_date', 'max_date']), NULL, unnest([min({date_expr}), max({date_expr})]) FROM ledger"
    return f"""
WITH ledger AS (SELECT * REPLACE (CAST({FINITE} AS DOUBLE) AS cost) FROM {relation}), missing AS ({missing_counts_sql}),
figure(section, item, num_value) AS (
    SELECT 'missing_values', item, CAST(missing_count AS DOUBLE) FROM missing
    UNION ALL SELECT 'missing_percent', item, {_MISSING_PERCENT} FROM missing
    UNION ALL SELECT 'duplicate_records', 'count', count(*) - count(DISTINCT ({", ".join(columns)})) FROM ledger
    UNION ALL SELECT 'account_number_stats', unnest(['min', 'max', 'unique_count']),
                     unnest([min(account_number), max(account_number), count(DISTINCT account_number)]) FROM ledger
    UNION ALL SELECT 'cost_stats', unnest(['min', 'max', 'mean', 'std_dev']),
                     unnest([min(cost), max(cost), avg({EXACT}), stddev_samp(cost)]) FROM ledger
    UNION ALL SELECT 'negative_costs_count', 'count', count(*) FILTER (cost < 0) FROM ledger
    UNION ALL SELECT 'consolidation_mismatches', CAST(account_number AS VARCHAR), abs(on_top - below)
              FROM (SELECT account_number, {CONSOLIDATION_SUMS} FROM ledger WHERE account_number IS NOT NULL GROUP BY ALL)
              WHERE {IS_BREAK}
    UNION ALL SELECT 'consolidation_mismatches', 'warning', NULL
              WHERE NOT EXISTS (FROM ledger WHERE {IS_CONSOLIDATED})
    UNION ALL SELECT 'debits_vs_credits', company_name, coalesce(sum({EXACT}), 0)
              FROM ledger WHERE company_name IS NOT NULL GROUP BY company_name
)
SELECT *, CAST(NULL AS DATE) AS date_value FROM figure
UNION ALL SELECT 'date_range', {date_range_sql if date_expr else "'warning', NULL, NULL"}
"""


PROFILE_REPORT = build_report_sql("structured_ledger", RECORD_COLUMNS, DAY)

_FACT_COLUMNS = (
    "ledger_id",
    "account_number",
    "gl_category",
    "company_name",
    "full_date",
    "cost",
)

ENRICHED_AND_FACT_REPORTS = f"""
SELECT 'enriched' AS ledger, * FROM ({build_report_sql("posted_ledger", ENRICHED_COLUMNS, None)})
UNION ALL SELECT 'fact', * FROM ({build_report_sql(f"({LEDGER_FACT})", _FACT_COLUMNS, "full_date")})
"""

_PER_FILE_COUNTS = " UNION ALL ".join(
    f"""SELECT file_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS missing_count,
               count(DISTINCT {name}) AS distinct_count FROM {FINITE_LEDGER} GROUP BY file_name"""
    for name in RECORD_COLUMNS
)

FILE_COLUMN_PROFILE = f"""
SELECT file_name, column_name, n_rows, missing_count, {_MISSING_PERCENT} AS missing_percent, distinct_count FROM ({_PER_FILE_COUNTS})
"""

SHEET_PROFILES = f"""
WITH {MELT_TABLES}, sides AS (
    SELECT entry_id, account_number, {CONSOLIDATION_SUMS} FROM melted WHERE account_number IS NOT NULL GROUP BY ALL
)
SELECT entry_id, count(*) AS n_rows, count(*) - count(account_number) AS missing_accounts,
       count(*) - count(company_name) AS missing_companies,
       count(*) - count(DISTINCT ({RECORD})) AS duplicate_records,
       min(account_number) AS min_account, max(account_number) AS max_account,
       count(DISTINCT account_number) AS n_accounts, min(cost) AS min_cost, max(cost) AS max_cost,
       sum({EXACT}) / count(*) AS mean_cost, stddev_samp(cost) AS std_cost, count(*) FILTER (cost < 0) AS n_negative,
       CASE WHEN bool_and(date_text IS NULL OR typed_date IS NOT NULL) THEN min(typed_date) END AS min_date,
       CASE WHEN bool_and(date_text IS NULL OR typed_date IS NOT NULL) THEN max(typed_date) END AS max_date,
       CASE WHEN bool_or({IS_CONSOLIDATED})
            THEN (SELECT count(*) FROM sides s WHERE s.entry_id = m.entry_id AND {IS_BREAK}) END AS n_mismatches
FROM melted m GROUP BY entry_id
"""

DUPLICATE_RECORDS = f"""
SELECT {RECORD}, count(*) AS n_copies, count(DISTINCT file_name) AS n_files,
       first(file_name ORDER BY received_at, file_name) AS first_file
FROM {FINITE_LEDGER} GROUP BY ALL HAVING n_copies > 1
"""

DATE_PARSING_AUDIT = rf"""
WITH seen AS (
    SELECT date_text, trim(date_text, ' ') AS typed, count(*) AS n_rows, count(DISTINCT file_name) AS n_files
    FROM (FROM structured_ledger UNION ALL BY NAME FROM posted_ledger) GROUP BY date_text
), repaired AS (
    SELECT *, CASE WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime(typed, '%m/%d/%Y')
                   WHEN regexp_full_match(typed, '\d{{4}}-\d\d-\d\d( 00:00:00)?')
                   THEN try_strptime(typed[:10], '%Y-%m-%d') END AS moment
    FROM seen
)
SELECT date_text, {DAY} AS parsed_date, CASE WHEN year(moment) > 0 THEN CAST(moment AS DATE) END AS repaired_date,
       n_rows, n_files
FROM repaired
"""

SPELLING_VARIANTS = f"""
SELECT column_name, spelling, folded, n_rows,
       first(spelling) OVER (PARTITION BY column_name, folded ORDER BY n_rows DESC, spelling) AS preferred
FROM (SELECT column_name, spelling, {normalize_name("spelling")} AS folded, count(*) AS n_rows
      FROM (UNPIVOT posted_ledger ON company_name, gl_category INTO NAME column_name VALUE spelling) GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
"""
