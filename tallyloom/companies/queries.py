"""Company jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.companies.currencies import translate_movements
from tallyloom.companies.groups import group_by_shared_files
from tallyloom.companies.matching import match_unknown_names
from tallyloom.companies.ownership import (
    compute_consolidated_totals,
    compute_ownership_closure,
    split_by_ownership,
)
from tallyloom.sources.tables import read_table, read_tables


def ownership_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every direct and indirect owner of each company."""
    return compute_ownership_closure(read_table(spark, data_dir, "company_tree"))


def multi_level_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consolidated yearly totals by category at every level of the ownership hierarchy."""
    return compute_consolidated_totals(
        *read_tables(spark, data_dir, "company_tree", "posted_ledger")
    )


def minority_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minority interest in each owner's consolidated yearly total."""
    return split_by_ownership(
        *read_tables(spark, data_dir, "company_tree", "posted_ledger")
    )


def currency_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly movements in its group's currency, with the exchange rate applied."""
    tables = read_tables(
        spark, data_dir, "structured_ledger", "company_currencies", "exchange_rates"
    )
    return translate_movements(*tables)


def reporting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer reporting groups from the workbooks that companies share."""
    return group_by_shared_files(read_table(spark, data_dir, "structured_ledger"))


def company_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the ledger's unknown company names against the company register."""
    return match_unknown_names(
        *read_tables(spark, data_dir, "structured_ledger", "company_tree")
    )
