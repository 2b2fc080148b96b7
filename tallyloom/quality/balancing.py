"""Reconcile consolidated figures against subsidiary totals, and debits against credits.

Sums are exact to eight decimal places. With doubles, the rounding error on a large account would exceed the
tolerance and vary with the partitioning.
"""

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import EXACT_TOTAL_TYPE, exact, exact_total
from tallyloom.functions.names import is_consolidated
from tallyloom.operators.joins import lookup
from tallyloom.settings import CONSOLIDATED, TOLERANCE

log = logging.getLogger(__name__)

# Maximum rounding difference allowed in a trial balance.
BOOK_TOLERANCE = Decimal("0.01")


def sum_consolidation_sides(
    ledger: DataFrame, *keys: str, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Compute exact `consolidated` and `subsidiaries` (all other rows) totals for each group.

    A total is null if its side has no rows, and zero if all of its costs are missing. Supports streaming input.
    """
    amount = F.coalesce(exact(), F.lit(0))
    is_consolidated_row = is_consolidated(consolidated)
    return ledger.groupBy(*keys).agg(
        F.sum(F.when(is_consolidated_row, amount))
        .cast(EXACT_TOTAL_TYPE)
        .alias("consolidated"),
        F.sum(F.when(~is_consolidated_row, amount))
        .cast(EXACT_TOTAL_TYPE)
        .alias("subsidiaries"),
    )


def consolidation_difference() -> Column:
    """Return the absolute difference of the `sum_consolidation_sides` totals, or null if either side has no rows."""
    return F.expr("abs(consolidated - subsidiaries)")


def is_break() -> Column:
    """Return whether both `sum_consolidation_sides` totals are non-null and differ by more than the tolerance."""
    return F.coalesce(consolidation_difference() > TOLERANCE, F.lit(False))


def break_report_columns() -> list[Column]:
    """Return both `sum_consolidation_sides` totals and their absolute difference as doubles for reporting."""
    total_cols = [
        F.col(side).cast("double") for side in ("consolidated", "subsidiaries")
    ]
    return [*total_cols, consolidation_difference().cast("double").alias("diff")]


def find_account_mismatches(
    ledger: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Return accounts whose consolidated total does not match the subsidiary total across the whole ledger."""
    if ledger.filter(is_consolidated(consolidated)).isEmpty():
        log.warning(
            "the consolidated company %r never occurs, so nothing can be compared",
            consolidated,
        )
    totals = sum_consolidation_sides(
        ledger.filter("account_number IS NOT NULL"),
        "account_number",
        consolidated=consolidated,
    )
    return totals.filter(is_break()).select("account_number", *break_report_columns())


def find_period_breaks(
    ledger: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Return reconciliation breaks by file, date, metric and account, for files with a consolidated column.

    `finding` is 'mismatch', 'consolidated_only' or 'subsidiaries_only'. In this report, `diff` is signed.
    """
    keys = ("file_name", "date_text", "metric", "account_number")
    finding = (
        F.when(F.isnull("subsidiaries"), "consolidated_only")
        .when(F.isnull("consolidated"), "subsidiaries_only")
        .when(is_break(), "mismatch")
    )
    totals = sum_consolidation_sides(
        ledger.filter("account_number IS NOT NULL"), *keys, consolidated=consolidated
    )
    findings = totals.withColumn("finding", finding).filter("finding IS NOT NULL")
    consolidated_files = (
        ledger.filter(is_consolidated(consolidated)).select("file_name").distinct()
    )
    return lookup(findings, consolidated_files, ["file_name"], "left_semi").selectExpr(
        *keys,
        "double(consolidated) AS consolidated",
        "double(subsidiaries) AS subsidiaries",
        "double(consolidated - subsidiaries) AS diff",
        "finding",
    )


def compute_company_balances(ledger: DataFrame) -> DataFrame:
    """Return each company's debit and credit totals and its number of unbalanced books.

    A book is a company's rows for one file, date and metric. Total lines, which have no account number, are
    excluded from its balance.
    """
    books = (
        ledger.filter("company_name IS NOT NULL")
        .withColumn("amount", exact())
        .groupBy("company_name", "file_name", "date_text", "metric")
        .agg(
            exact_total(F.expr("IF(cost > 0, amount, NULL)")).alias("debits"),
            exact_total(F.expr("IF(cost < 0, -amount, NULL)")).alias("credits"),
            exact_total(F.expr("IF(account_number IS NOT NULL, amount, NULL)")).alias(
                "balance"
            ),
        )
    )
    return books.groupBy("company_name").agg(
        F.expr("double(sum(debits)) AS debits"),
        F.expr("double(sum(credits)) AS credits"),
        F.expr("double(sum(debits - credits)) AS total"),
        F.expr("count(*) AS n_books"),
        F.count_if(F.abs("balance") > BOOK_TOLERANCE).alias("n_unbalanced"),
    )
