"""Entry points that run the mapping jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.mapping.edits import (
    apply_edits,
    categorize_as_of,
    build_category_history,
    resolve_final_accounts,
    read_mapping_table,
    seed_mapping_table,
)
from tallyloom.mapping.enrich import enrich, summarize_mapping_conflicts
from tallyloom.mapping.worklists import (
    find_master_mapping_mismatches,
    find_account_name_mismatches,
    find_uncategorized_accounts,
)
from tallyloom.sinks.catalog import overwrite
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.workspace import Workspace


def gl_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mapping to one category per account and flag conflicts."""
    return summarize_mapping_conflicts(read_table(spark, data_dir, "gl_mapping"))


def enrich_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the structured ledger would append, without writing anything."""
    return enrich(*read_tables(spark, data_dir, "structured_ledger", "gl_mapping"))


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worklist of uncategorized accounts."""
    return find_uncategorized_accounts(
        *read_tables(spark, data_dir, "structured_ledger", "gl_mapping")
    )


def account_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger account names that do not match the mapping's name for that account number."""
    return find_account_name_mismatches(
        *read_tables(spark, data_dir, "structured_ledger", "gl_mapping")
    )


def mapping_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the mapping table, apply the edit log and return the active accounts."""
    mapping, edits = read_tables(spark, data_dir, "gl_mapping", "mapping_edits")
    table = Workspace(spark, data_dir).table("mapping")
    seed_mapping_table(mapping, table)
    apply_edits(edits, table)
    return read_mapping_table(spark, table)


def mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of every account's category."""
    workspace = Workspace(spark, data_dir)
    history = build_category_history(
        *read_tables(spark, data_dir, "gl_mapping", "mapping_edits")
    )
    overwrite(history, workspace.table("mapping_history"))
    return workspace.read("mapping_history")


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ledger row with its account's category as of the row's date."""
    rows = categorize_as_of(
        *read_tables(
            spark, data_dir, "structured_ledger", "gl_mapping", "mapping_edits"
        )
    )
    return rows.select(
        "file_name",
        "account_number",
        "company_name",
        "full_date",
        "metric",
        "cost",
        "gl_category",
        "edit_id",
    )


def account_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve retired account numbers to their current accounts by following merge chains."""
    return resolve_final_accounts(
        *read_tables(spark, data_dir, "mapping_edits", "posted_ledger")
    )
