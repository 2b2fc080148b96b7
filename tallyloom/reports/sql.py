"""DuckDB SQL equivalents of the reporting jobs."""

from tallyloom.functions.sql import (
    CENTS,
    DAY,
    IN_RANGE,
    MONTH,
    NAMED_COMPANY,
    NOT_CONSOLIDATED,
    cast_money,
)
from tallyloom.mapping.sql import CATEGORIES
from tallyloom.sheets.sql import BUDGET_MONTHS
from tallyloom.sources.tables import MONTH_COLUMNS

DATED_POSTINGS = f"""(
    SELECT *, {MONTH} AS month_start, CAST(year(month_start) AS INT) AS year, {CENTS} AS cents
    FROM posted_ledger WHERE month_start IS NOT NULL
)"""

LATEST_REPORTED_FIGURES = f"""(
    SELECT company_name, account_number, {MONTH} AS month_start, metric, {CENTS} AS cents FROM structured_ledger
    WHERE {NAMED_COMPANY} AND account_number IS NOT NULL AND month_start IS NOT NULL AND cents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_name, account_number, month_start, metric
                               ORDER BY received_at DESC, file_name DESC, cents DESC) = 1
)"""

SUBTOTALS = f"""
SELECT CAST(4 - grouping(year) - grouping(quarter) - grouping(gl_category) - grouping(company_name) AS INT) AS depth,
       year, quarter, gl_category, company_name, count(*) AS n_rows, {cast_money(f"sum({CENTS})")} AS total
FROM (SELECT *, CAST(year({DAY}) AS INT) AS year, CAST(quarter({DAY}) AS INT) AS quarter
      FROM posted_ledger WHERE {NOT_CONSOLIDATED})
GROUP BY ROLLUP (year, quarter, gl_category, company_name) HAVING count(*) > 0
"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"{cast_money(f'sum(cents) FILTER (month(month_start) = {month})')} AS {name}"
    for month, name in enumerate(MONTH_COLUMNS, start=1)
)

YEARLY_STATEMENTS = f"""
SELECT company_name, year, gl_category, {_MONTH_PIVOT_COLUMNS}, {cast_money("sum(cents)")} AS year_total
FROM {DATED_POSTINGS} GROUP BY ALL
"""

TOP_ACCOUNTS = f"""
SELECT company_name, year,
       CAST(row_number() OVER (PARTITION BY company_name, year
                               ORDER BY abs(total) DESC NULLS LAST, account_number) AS INT) AS place,
       account_number, total,
       abs(total) / nullif(sum(abs(total)) OVER (PARTITION BY company_name, year), 0) AS share
FROM (SELECT company_name, year, account_number, {cast_money("sum(cents)")} AS total
      FROM {DATED_POSTINGS} WHERE company_name IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""

COMPARATIVES = f"""
WITH monthly AS (
    SELECT company_name, account_number, month_start, {cast_money("sum(cents)")} AS amount
    FROM {DATED_POSTINGS} GROUP BY ALL
)
SELECT m.*, {cast_money("sum(e.amount) FILTER (year(e.month_start) = year(m.month_start))")} AS year_to_date,
       {cast_money("sum(e.amount) FILTER (datediff('month', e.month_start, m.month_start) < 12)")} AS trailing_12,
       max(e.amount) FILTER (datediff('month', e.month_start, m.month_start) = 12) AS prior_year,
       (m.amount - prior_year) / nullif(abs(prior_year), 0) AS change_ratio
FROM monthly m JOIN monthly e ON e.company_name IS NOT DISTINCT FROM m.company_name
     AND e.account_number = m.account_number AND e.month_start <= m.month_start
GROUP BY m.company_name, m.account_number, m.month_start, m.amount
"""

DERIVED_MOVEMENTS = f"""
WITH figure AS {LATEST_REPORTED_FIGURES}
SELECT company_name, account_number, y.month_start, y.cents AS ytd,
       {cast_money(f"{cast_money('y.cents')} - CASE WHEN month(y.month_start) = 1 THEN 0 ELSE p.cents END")} AS movement,
       m.cents AS reported, abs(movement - reported) <= 0.01 AS agrees
FROM (FROM figure WHERE metric = 'YTD') y
LEFT JOIN (FROM figure WHERE metric = 'MTD') m USING (company_name, account_number, month_start)
LEFT JOIN (SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start)
           FROM figure WHERE metric = 'YTD') p USING (company_name, account_number, month_start)
"""

BUDGET_VARIANCES = f"""
SELECT company_name, gl_category, month_start, {cast_money("sum(planned)")} AS budget, {cast_money("sum(cents)")} AS actual,
       {cast_money("coalesce(actual, 0) - coalesce(budget, 0)")} AS difference
FROM (SELECT *, {CENTS} AS planned FROM ({BUDGET_MONTHS}) WHERE planned IS NOT NULL
      UNION ALL BY NAME FROM {LATEST_REPORTED_FIGURES} WHERE metric = 'MTD')
LEFT JOIN {CATEGORIES} USING (account_number)
WHERE {IN_RANGE} AND {NAMED_COMPANY} AND month_start IS NOT NULL
GROUP BY company_name, gl_category, month_start
"""

REPORTING_GAPS = f"""
SELECT company_name, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS first_missing,
       CAST(next_month - INTERVAL 1 MONTH AS DATE) AS last_missing,
       CAST(datediff('month', month_start, next_month) - 1 AS INT) AS n_months
FROM (SELECT *, lead(month_start) OVER (PARTITION BY company_name ORDER BY month_start) AS next_month
      FROM (SELECT DISTINCT company_name, {MONTH} AS month_start
            FROM (FROM posted_ledger UNION ALL BY NAME FROM structured_ledger) WHERE {NAMED_COMPANY}))
WHERE n_months > 0
"""

SUBMISSIONS = f"""
SELECT company_name, full_date, count(DISTINCT (file_name, received_at)) AS n_deliveries,
       CAST(CAST(min(received_at) AS DATE) - full_date AS INT) AS days_to_first,
       CAST(CAST(max(received_at) AS DATE) - full_date AS INT) AS days_to_last, days_to_first > 15 AS overdue
FROM (SELECT *, {DAY} AS full_date FROM structured_ledger WHERE {NAMED_COMPANY} AND full_date IS NOT NULL)
GROUP BY company_name, full_date
"""

TRENDS = f"""
WITH point AS (
    SELECT company_name, gl_category, sum(cents) AS y,
           datediff('month', min(month_start) OVER (PARTITION BY company_name, gl_category), month_start) AS x
    FROM {DATED_POSTINGS} WHERE {NAMED_COMPANY} AND cents IS NOT NULL
    GROUP BY company_name, gl_category, month_start
), line AS (
    SELECT company_name, gl_category, count(*) AS n_months, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM point GROUP BY ALL HAVING n_months >= 6
)
SELECT company_name, gl_category, n_months, CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS slope,
       CASE WHEN abs(intercept) <= 1e-9 THEN 0 ELSE intercept END AS intercept,
       CASE WHEN abs(r_squared) <= 1e-9 THEN 0 ELSE r_squared END AS r_squared
FROM line
"""
