"""Ledger jobs that run against a data directory. Jobs that modify a table work on a copy."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.ledger.compaction import compact_ledger
from tallyloom.ledger.loads import (
    append_ledger,
    load_validated,
    replace_files,
    overwrite_file_rows,
)
from tallyloom.ledger.reconcile import compute_reload_changes, summarize_row_outcomes
from tallyloom.ledger.repairs import recategorize, remove_repeated_loads
from tallyloom.ledger.restatements import (
    merge_balances,
    initialize_balances,
    read_balances,
    find_restatements,
)
from tallyloom.sinks.catalog import append, overwrite
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.workspace import Workspace


def enrich_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the structured ledger, append it to the posted ledger and return the full table."""
    workspace = Workspace(spark, data_dir)
    ledger, mapping = read_tables(spark, data_dir, "structured_ledger", "gl_mapping")
    append_ledger(ledger, mapping, workspace.copy("posted_ledger", "enriched_ledger"))
    return workspace.read("enriched_ledger")


def reload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the posted ledger with the structured ledger by source file, twice, and return the full table."""
    workspace = Workspace(spark, data_dir)
    posted, ledger, mapping = read_tables(
        spark, data_dir, "posted_ledger", "structured_ledger", "gl_mapping"
    )
    table = workspace.table("enriched_ledger")
    overwrite_file_rows(posted, table)
    replace_files(ledger, mapping, table)
    replace_files(ledger, mapping, table)
    return workspace.read("enriched_ledger")


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows that are valid for the star schema and return the quarantined rows."""
    workspace = Workspace(spark, data_dir)
    ledger, mapping = read_tables(spark, data_dir, "structured_ledger", "gl_mapping")
    load_validated(
        ledger,
        mapping,
        workspace.table("enriched_ledger"),
        workspace.table("quarantine"),
    )
    return workspace.read("quarantine")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and totals per file and load outcome."""
    return summarize_row_outcomes(
        *read_tables(spark, data_dir, "structured_ledger", "gl_mapping")
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that reloading the redelivered files would add or remove."""
    return compute_reload_changes(
        *read_tables(spark, data_dir, "posted_ledger", "structured_ledger")
    )


def recategorize_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the posted ledger with the current mapping and return a summary of category changes."""
    table = Workspace(spark, data_dir).copy("posted_ledger", "enriched_ledger")
    return recategorize(spark, table, read_table(spark, data_dir, "gl_mapping"))


def repeated_load_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posted ledger with duplicate loads removed and return the per-file summary."""
    cleanup = remove_repeated_loads(read_table(spark, data_dir, "posted_ledger"))
    overwrite(cleanup.rows, Workspace(spark, data_dir).table("enriched_ledger"))
    return cleanup.summary


def ledger_compaction(
    spark: SparkSession, data_dir: str, n_appends: int = 4
) -> DataFrame:
    """Append the posted ledger in batches of whole source files, compact it by month and return its rows."""
    workspace = Workspace(spark, data_dir)
    posted = read_table(spark, data_dir, "posted_ledger")
    table = workspace.table("enriched_ledger")
    for bucket in range(n_appends):
        append(
            posted.filter(f"pmod(xxhash64(file_name), {n_appends}) = {bucket}"), table
        )
    compact_ledger(spark, table)
    return workspace.read("enriched_ledger")


def restatement_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of changes that later deliveries made to reported figures."""
    return find_restatements(read_table(spark, data_dir, "structured_ledger"))


def merge_restated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a balance table from the posted ledger, upsert the new movements and return the table."""
    workspace = Workspace(spark, data_dir)
    posted, ledger = read_tables(spark, data_dir, "posted_ledger", "structured_ledger")
    initialize_balances(posted, workspace.table("balances"))
    merge_balances(ledger, workspace.table("balances"), workspace.table("quarantine"))
    return read_balances(spark, workspace.table("balances"))
