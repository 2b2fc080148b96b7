"""DuckDB reference queries for the audit jobs that produce exact results."""

from tallyloom.functions.sql import CENTS, NAMED_COMPANY, NOT_CONSOLIDATED, cast_money

_POSTED = f"(SELECT * REPLACE ({CENTS} AS cost) FROM posted_ledger)"

MONETARY_UNIT_SAMPLE = f"""
WITH laid_out AS (
    SELECT sum(abs(cost)) OVER (ORDER BY file_name, account_number, company_name NULLS FIRST,
                                date_text NULLS FIRST, cost NULLS FIRST ROWS UNBOUNDED PRECEDING) AS reached, *
    FROM {_POSTED} WHERE {NOT_CONSOLIDATED}
)
SELECT {cast_money("reached")} AS running_total, file_name, account_number, company_name, date_text, cost,
       CAST(CAST(floor(reached + 125000) AS HUGEINT) // 250000
            - CAST(floor(reached - abs(cost) + 125000) AS HUGEINT) // 250000 AS BIGINT) AS n_hits
FROM laid_out WHERE n_hits > 0
"""

OUTLIERS = f"""
WITH centred AS (
    SELECT *, count(*) OVER series AS n_rows, median(CAST(cost AS DECIMAL(28,4))) OVER series AS middle
    FROM {_POSTED} WHERE {NAMED_COMPANY} AND cost IS NOT NULL
    WINDOW series AS (PARTITION BY company_name, account_number)
), measured AS (
    SELECT *, median(abs(cost - middle)) OVER (PARTITION BY company_name, account_number) AS usual FROM centred
)
SELECT company_name, account_number, date_text, file_name, cost, CAST(middle AS DOUBLE) AS median_cost,
       CAST(usual AS DOUBLE) AS spread
FROM measured WHERE n_rows >= 8 AND usual > 0 AND abs(cost - middle) > 6 * usual
"""

LEADING_DIGITS = f"""
WITH counted AS (
    SELECT company_name, CAST(digit AS INT) AS digit,
           count(*) FILTER (regexp_extract(CAST(cost AS VARCHAR), '[1-9]') = CAST(digit AS VARCHAR)) AS n_rows,
           count(*) * log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM {_POSTED} WHERE company_name IS NOT NULL AND cost <> 0) c
    GROUP BY company_name, c.digit
)
SELECT *, sum(pow(n_rows - expected, 2) / expected) OVER (PARTITION BY company_name) AS chi_square FROM counted
"""

OFFSETTING_PAIRS = f"""
WITH line AS (SELECT * REPLACE ({CENTS} AS cost) FROM structured_ledger WHERE {NAMED_COMPANY})
SELECT DISTINCT file_name, date_text, metric, account_number, d.company_name AS debit_company,
       c.company_name AS credit_company, d.cost AS amount
FROM line d JOIN line c USING (file_name, date_text, metric, account_number)
WHERE d.cost > 0 AND c.cost = -d.cost AND d.company_name <> c.company_name
"""

ELIMINATIONS = f"""
SELECT file_name, date_text, metric, account_number, CAST(sum(n) AS BIGINT) AS n_pairs,
       {cast_money(f"sum({cast_money('amount')} * n)")} AS eliminated
FROM (SELECT file_name, date_text, metric, account_number, amount,
             least(count(DISTINCT debit_company), count(DISTINCT credit_company)) AS n
      FROM ({OFFSETTING_PAIRS}) GROUP BY ALL)
GROUP BY ALL
"""
