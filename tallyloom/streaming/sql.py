"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from tallyloom.functions.sql import DAY, NAMED_COMPANY, RECORD
from tallyloom.quality.sql import (
    BREAK_REPORT_COLUMNS,
    FINITE_LEDGER,
    IS_BREAK,
    CONSOLIDATION_SUMS,
)

DISTINCT_RECORDS = f"SELECT DISTINCT {RECORD} FROM {FINITE_LEDGER}"

LATEST_FIGURES = f"""
SELECT company_name, account_number, {DAY} AS full_date, metric, cost, file_name FROM {FINITE_LEDGER}
WHERE {NAMED_COMPANY} AND account_number IS NOT NULL AND full_date IS NOT NULL AND metric IS NOT NULL
  AND cost IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_name, account_number, full_date, metric
                           ORDER BY received_at DESC, file_name DESC, cost DESC) = 1
"""

OPEN_BREAKS = f"""
SELECT file_name, account_number, {BREAK_REPORT_COLUMNS}
FROM (SELECT file_name, account_number, {CONSOLIDATION_SUMS} FROM structured_ledger WHERE account_number IS NOT NULL
      GROUP BY ALL)
WHERE {IS_BREAK}
"""

WEEKLY_QUALITY = f"""
SELECT arrived - CAST(back AS INT) AS window_start, count(*) AS n_rows,
       count(*) - count(account_number) AS missing_accounts, count(*) - count(company_name) AS missing_companies,
       count(*) - count(cost) AS missing_costs, count(*) FILTER (cost < 0) AS negative_costs,
       count(*) - count(full_date) AS bad_dates, count(*) FILTER (arrived - full_date > 15) AS overdue_rows
FROM (SELECT *, CAST(received_at AS DATE) AS arrived, {DAY} AS full_date, unnest(range(7)) AS back
      FROM {FINITE_LEDGER})
GROUP BY ALL
"""
