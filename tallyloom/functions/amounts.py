"""Monetary expressions. Costs arrive as doubles and are summed as decimals, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
EXACT_TYPE = "decimal(36,8)"
# One digit below the maximum decimal precision, so that the difference of two sums keeps a scale of 8.
EXACT_TOTAL_TYPE = "decimal(37,8)"

_UNSIGNED_AMOUNT_PATTERN = r"\$?(?:[0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.[0-9]++)?"


def finite_or_null(amount: str = "cost") -> Column:
    """Normalize an amount for aggregation and comparison: NaN and infinity become null, and -0.0 becomes 0.0."""
    return F.expr(f"IF(abs(`{amount}`) < double('infinity'), `{amount}` + 0D, NULL)")


def cents(amount: str = "cost") -> Column:
    """Round the amount's shortest decimal representation half-up to cents, returning null on overflow."""
    return _as_decimal(amount, CENTS_TYPE)


def exact(amount: str = "cost") -> Column:
    """Cast the amount to eight decimal places, for sums that are compared with a tight tolerance."""
    return _as_decimal(amount, EXACT_TYPE)


def _as_decimal(amount: str, decimal_type: str) -> Column:
    # Casting a double to a decimal goes through a string. Most amounts are whole cents and can skip that conversion.
    cents_sql = f"rint(`{amount}` * 100)"
    return F.expr(f"""IF(abs(`{amount}`) < 1e12 AND {cents_sql} / 100 = `{amount}`,
               CAST(CAST(bigint({cents_sql}) AS decimal(15,0)) * 0.01 AS {decimal_type}),
               try_cast(`{amount}` AS {decimal_type}))""")


def total(rounded_amount: Column | str) -> Column:
    """Sum amounts already rounded to cents, returning null for empty or all-null input."""
    return F.sum(rounded_amount).cast(TOTAL_TYPE)


def total_or_zero(rounded_amount: Column | str) -> Column:
    """Sum amounts already rounded to cents, returning zero for empty or all-null input."""
    return F.coalesce(F.sum(rounded_amount), F.lit(0)).cast(TOTAL_TYPE)


def exact_total(amount: Column | str) -> Column:
    """Sum `exact` amounts, returning zero for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(EXACT_TOTAL_TYPE)


def control_totals() -> list[Column]:
    """Return the aggregates that a ledger rewrite must preserve: n_rows and the `exact` total cost."""
    return [F.expr("count(*) AS n_rows"), exact_total(exact()).alias("exact")]


def percent(numerator: str, denominator: str) -> Column:
    """Return one count as a percentage of another, rounded half-even to two places using integer arithmetic."""
    divisor = f"nullif(`{denominator}`, 0)"
    quotient = f"(`{numerator}` * 10000 DIV {divisor})"
    twice_remainder = f"2 * (`{numerator}` * 10000 % {divisor})"
    should_round_up = f"{twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1)"
    return F.expr(f"CAST(({quotient} + int({should_round_up})) * 0.01 AS decimal(5,2))")


def parse_accounting_amount(column: str) -> Column:
    """Parse accounting-formatted text such as '$1,200', '35.10-' or '(1,234.50)', returning null if invalid."""
    trimmed = F.trim(column)
    magnitude = F.regexp_replace(trimmed, r"[^0-9.]", "").try_cast("double")
    is_positive = trimmed.rlike(rf"\A{_UNSIGNED_AMOUNT_PATTERN}\z")
    is_negative = trimmed.rlike(
        rf"\A(?:-{_UNSIGNED_AMOUNT_PATTERN}|{_UNSIGNED_AMOUNT_PATTERN}-|\({_UNSIGNED_AMOUNT_PATTERN}\))\z"
    )
    return F.when(is_positive, magnitude).when(is_negative, 0.0 - magnitude)
