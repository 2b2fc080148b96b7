"""Enrich ledger rows with their account's category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.settings import PROFIT_AND_LOSS, AccountRange
from tallyloom.sources.tables import ENRICHED_COLUMNS


def account_categories(mapping: DataFrame) -> DataFrame:
    """Deduplicate the mapping to one gl_category per account_number.

    Conflicts resolve to the first category in byte order, with nulls first, so the result
    does not depend on row order.
    """
    valid_mapping = mapping.filter("account_no IS NOT NULL")
    return valid_mapping.groupBy(F.col("account_no").alias("account_number")).agg(
        _first_category()
    )


def summarize_mapping_conflicts(mapping: DataFrame) -> DataFrame:
    """Return the resolved category, row count, distinct category count and conflict flag per account_no."""
    return (
        mapping.groupBy("account_no", "gl_category")
        .count()
        .groupBy("account_no")
        .agg(
            _first_category(),
            F.expr("sum(count) AS n_rows"),
            F.expr("count(*) AS n_categories"),
        )
        .withColumn("has_conflict", F.expr("n_categories > 1"))
    )


def categorize(
    ledger: DataFrame, mapping: DataFrame, accounts: AccountRange = PROFIT_AND_LOSS
) -> DataFrame:
    """Filter to the account range and add gl_category (null if unmapped). The join never duplicates rows."""
    categories = account_categories(mapping).filter(accounts.holds())
    return lookup(ledger.filter(accounts.holds()), categories, ["account_number"])


def enrich(
    ledger: DataFrame, mapping: DataFrame, accounts: AccountRange = PROFIT_AND_LOSS
) -> DataFrame:
    """Categorize a structured ledger and project it to the enriched ledger schema.

    The enriched ledger has no metric column and includes both consolidated and per-company rows.
    """
    return categorize(ledger, mapping, accounts).select(*ENRICHED_COLUMNS)


def _first_category() -> Column:
    # Wrap in a struct so that min() treats null as the smallest value instead of ignoring it.
    return F.expr("min(struct(gl_category)).gl_category AS gl_category")
