"""DuckDB reference queries for the company jobs."""

from tallyloom.functions.sql import IN_RANGE, NAMED_COMPANY, cast_money
from tallyloom.reports.sql import DATED_POSTINGS, LATEST_REPORTED_FIGURES

OWNERSHIP_CLOSURE = """
WITH RECURSIVE walk AS (
    SELECT company_name, company_name AS owner_name, CAST(1 AS DOUBLE) AS effective_share, [company_name] AS met
    FROM company_tree
    UNION ALL
    SELECT w.company_name, parent_name, effective_share * owned_share, list_append(met, parent_name)
    FROM walk w JOIN company_tree t ON t.company_name = owner_name
    WHERE parent_name IS NOT NULL AND NOT list_contains(met, parent_name)
)
SELECT company_name, owner_name, CAST(len(met) - 1 AS INT) AS depth, effective_share FROM walk WHERE depth > 0
"""

CONSOLIDATED_TOTALS = f"""
SELECT owner_name, year, gl_category, {cast_money("sum(cents)")} AS total,
       {cast_money("coalesce(sum(cents) FILTER (company_name = owner_name), 0)")} AS own_total,
       count(DISTINCT company_name) AS n_companies
FROM {DATED_POSTINGS}
JOIN (SELECT company_name, owner_name FROM ({OWNERSHIP_CLOSURE}) UNION SELECT parent_name, parent_name FROM company_tree)
USING (company_name) GROUP BY ALL
"""

SPLIT_BY_OWNERSHIP = f"""
WITH part AS (
    SELECT owner_name, year, CAST(sum(cents) AS DECIMAL(23,2)) AS amount, round(amount * share, 2) AS own
    FROM {DATED_POSTINGS}
    JOIN (SELECT company_name, owner_name, TRY_CAST(CAST(effective_share AS VARCHAR) AS DECIMAL(14,12)) AS share
          FROM ({OWNERSHIP_CLOSURE}) UNION SELECT parent_name, parent_name, CAST(1 AS DECIMAL(14,12)) FROM company_tree)
    USING (company_name) GROUP BY owner_name, year, company_name, share
)
SELECT owner_name, year, {cast_money("coalesce(sum(amount), 0)")} AS total, {cast_money("coalesce(sum(own), 0)")} AS owned,
       {cast_money("coalesce(sum(amount - own), 0)")} AS minority,
       {cast_money("coalesce(sum(amount) FILTER (own IS NULL), 0)")} AS unallocated
FROM part GROUP BY ALL
"""

_QUOTE = """(
    SELECT CASE rate_kind WHEN 'average' THEN average_rate ELSE closing_rate END AS quote FROM exchange_rates
    WHERE currency = {} AND rate_month <= month_start AND quote > 0 AND isfinite(quote)
    ORDER BY rate_month DESC, rate_id DESC LIMIT 1
)"""

TRANSLATED_MOVEMENTS = f"""
WITH movement AS (
    SELECT company_name, account_number, month_start, local_currency, group_currency, cents AS local_amount,
           CASE WHEN {IN_RANGE} THEN 'average' ELSE 'closing' END AS rate_kind
    FROM {LATEST_REPORTED_FIGURES} LEFT JOIN company_currencies USING (company_name) WHERE metric = 'MTD'
), rated AS (
    SELECT *, CASE WHEN local_currency = group_currency THEN 1
                   ELSE {_QUOTE.format("local_currency")} / {_QUOTE.format("group_currency")} END AS rate
    FROM movement
)
SELECT *, CAST(local_amount AS DOUBLE) * rate AS group_amount FROM rated
"""

GROUPS_BY_SHARED_FILES = f"""
WITH RECURSIVE listed AS (SELECT DISTINCT file_name, company_name FROM structured_ledger WHERE {NAMED_COMPANY}),
link AS (SELECT DISTINCT a.company_name AS one, b.company_name AS other FROM listed a JOIN listed b USING (file_name)),
reach AS (FROM link UNION SELECT reach.one, link.other FROM reach JOIN link ON reach.other = link.one),
member AS (SELECT one AS company_name, min(other) AS group_name FROM reach GROUP BY one)
SELECT company_name, group_name, n_companies, n_files
FROM member JOIN (SELECT group_name, count(DISTINCT company_name) AS n_companies, count(DISTINCT file_name) AS n_files
                  FROM member JOIN listed USING (company_name) GROUP BY ALL) USING (group_name)
"""
