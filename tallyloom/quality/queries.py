"""Data quality jobs that run against a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.quality.balancing import (
    find_account_mismatches,
    compute_company_balances,
    find_period_breaks,
)
from tallyloom.quality.findings import (
    audit_date_parsing,
    find_duplicate_records,
    find_spelling_variants,
)
from tallyloom.quality.profile import (
    profile_file_columns,
    profile_frame,
    build_sheet_profiles,
    store_profile,
)
from tallyloom.quality.sketches import (
    roll_up_activity,
    estimate_cost_quantiles,
    estimate_column_profile,
    sketch_monthly_activity,
)
from tallyloom.sheets.melt import melt_sheets
from tallyloom.sinks.catalog import overwrite
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.star.model import build_ledger_fact, prepare_star_source
from tallyloom.workspace import Workspace

log = logging.getLogger(__name__)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full data quality report for the structured ledger."""
    workspace = Workspace(spark, data_dir)
    store_profile(
        spark, workspace.source("structured_ledger"), workspace.table("profile")
    )
    return workspace.read("profile")


def profile_any_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile two ledgers with different schemas: the enriched table and the star schema's fact table."""
    posted_df = read_table(spark, data_dir, "posted_ledger")
    enriched_profile_df = profile_frame(posted_df).select(
        F.lit("enriched").alias("ledger"), "*"
    )
    return enriched_profile_df.union(
        profile_frame(build_ledger_fact(prepare_star_source(posted_df))).select(
            F.lit("fact"), "*"
        )
    )


def profile_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet in the metadata, writing unparseable entries and their failure reasons to a table."""
    melt = melt_sheets(
        *read_tables(spark, data_dir, "sheet_metadata", "sheet_cells"), staged=True
    )
    failed_table = Workspace(spark, data_dir).table("failed_entries")
    if n_failed := overwrite(melt.entries.filter("reason IS NOT NULL"), failed_table):
        log.warning("%d entries could not be parsed; see %s", n_failed, failed_table)
    return build_sheet_profiles(melt)


def profile_columns_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per source file and column."""
    return profile_file_columns(read_table(spark, data_dir, "structured_ledger"))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records within and across files."""
    return find_duplicate_records(read_table(spark, data_dir, "structured_ledger"))


def consolidation_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose consolidated amount differs from the sum across companies."""
    return find_account_mismatches(read_table(spark, data_dir, "structured_ledger"))


def consolidation_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consolidation breaks by file, date and metric."""
    return find_period_breaks(read_table(spark, data_dir, "structured_ledger"))


def debits_vs_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each company's debits and credits and count its unbalanced trial balances."""
    return compute_company_balances(read_table(spark, data_dir, "structured_ledger"))


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which date strings in either ledger fail to parse and which of those can be repaired."""
    structured_df, posted_df = read_tables(
        spark, data_dir, "structured_ledger", "posted_ledger"
    )
    return audit_date_parsing(
        structured_df.unionByName(posted_df, allowMissingColumns=True)
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of company names and categories in the posted ledger."""
    return find_spelling_variants(read_table(spark, data_dir, "posted_ledger"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lightweight profile of the structured ledger using approximate distinct counts."""
    return estimate_column_profile(read_table(spark, data_dir, "structured_ledger"))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of posted costs per category."""
    return estimate_cost_quantiles(read_table(spark, data_dir, "posted_ledger"))


def approx_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly activity sketches to a table, then roll them up by month, quarter and year."""
    workspace = Workspace(spark, data_dir)
    overwrite(
        sketch_monthly_activity(read_table(spark, data_dir, "posted_ledger")),
        workspace.table("monthly_activity"),
    )
    return roll_up_activity(workspace.read("monthly_activity"))
