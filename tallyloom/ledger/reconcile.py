"""Reconcile load outcomes per file and preview the changes a reload would make."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import cents, total, total_or_zero
from tallyloom.mapping.enrich import account_categories
from tallyloom.operators.joins import lookup
from tallyloom.settings import PROFIT_AND_LOSS, AccountRange
from tallyloom.sinks.scratch import stage


def summarize_row_outcomes(
    ledger: DataFrame, mapping: DataFrame, accounts: AccountRange = PROFIT_AND_LOSS
) -> DataFrame:
    """Summarize rows, accounts and cost by file and outcome. Each row has one outcome, so file totals reconcile."""
    per_account = ledger.groupBy("file_name", "account_number").agg(
        F.expr("count(*) AS n_rows"), total(cents()).alias("total")
    )
    mapping_status = account_categories(mapping).selectExpr(
        "account_number",
        "nvl2(gl_category, 'categorized', 'null_category') AS mapped_as",
    )
    account = F.col("account_number")
    outcome = (
        F.when(account.isNull(), "no_account")
        .when(account < accounts.low, "below_range")
        .when(account > accounts.high, "above_range")
        .otherwise(F.coalesce("mapped_as", F.lit("unmapped")))
    )
    return (
        lookup(per_account, mapping_status, ["account_number"])
        .groupBy("file_name", outcome.alias("fate"))
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(account_number) AS n_accounts"),
            total_or_zero("total").alias("total"),
        )
    )


def compute_reload_changes(
    posted: DataFrame, ledger: DataFrame, accounts: AccountRange = PROFIT_AND_LOSS
) -> DataFrame:
    """Return the records whose row count a reload would change, for files present in both inputs.

    Costs are compared to the cent, and categories are ignored.
    """
    redelivered_files = (
        posted.select("file_name")
        .distinct()
        .join(ledger.select("file_name").distinct(), "file_name")
    )
    key_columns = ["file_name", "account_number", "company_name", "date_text"]
    old = posted.select(*key_columns, "cost", F.lit(True).alias("is_old"))
    new = ledger.filter(accounts.holds()).select(*key_columns, "cost", F.lit(False))
    return (
        lookup(old.union(new), stage(redelivered_files), ["file_name"], "left_semi")
        .groupBy(*key_columns, cents().alias("cost"))
        .agg(
            F.expr("count_if(is_old) AS n_old"), F.expr("count_if(NOT is_old) AS n_new")
        )
        .filter("n_old != n_new")
    )
