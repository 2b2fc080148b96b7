"""Shared DuckDB SQL expressions for the reference queries.

Each package's `sql` module defines its jobs' expected output as plain single-node SQL that is not designed to
scale. Tests compare the Spark jobs against these queries; the jobs themselves never run them.
"""

IN_RANGE = "account_number BETWEEN 40000 AND 100000"
IS_CONSOLIDATED = "company_name IS NOT DISTINCT FROM 'All Locations'"
NOT_CONSOLIDATED = "company_name IS DISTINCT FROM 'All Locations'"
NAMED_COMPANY = "company_name <> 'All Locations'"

FINITE = "CASE WHEN isfinite(cost) THEN cost END"
CENTS = "TRY_CAST(CAST(CASE WHEN abs(cost) < 1e-3 THEN 0 ELSE cost END AS VARCHAR) AS DECIMAL(18,2))"
EXACT = "TRY_CAST(CAST(CASE WHEN abs(cost) < 1e-9 THEN 0 ELSE cost END AS VARCHAR) AS DECIMAL(36,8))"

DAY = """CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND date_text NOT LIKE '%0000'
              THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END"""
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"

RECORD = "account_number, account_name, company_name, date_text, metric, cost"


def normalize_name(column: str) -> str:
    """Return SQL that normalizes a name for comparison."""
    return rf"trim(regexp_replace(lower(nfc_normalize({column})), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def cast_money(amount: str) -> str:
    """Return SQL that casts an amount to the decimal type used for totals."""
    return f"CAST({amount} AS DECIMAL(28,2))"
