"""Audit jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.audit.intercompany import compute_eliminations, find_offsetting_pairs
from tallyloom.audit.screens import (
    run_benford_test,
    draw_monetary_unit_sample,
    find_outliers,
)
from tallyloom.audit.similar_files import find_similar_files
from tallyloom.sources.tables import read_table


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary-unit sample from the posted ledger."""
    return draw_monetary_unit_sample(read_table(spark, data_dir, "posted_ledger"))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted amounts that are outliers for their company and account."""
    return find_outliers(read_table(spark, data_dir, "posted_ledger"))


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each company's leading-digit distribution against Benford's law."""
    return run_benford_test(read_table(spark, data_dir, "posted_ledger"))


def offsetting_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsetting amounts between companies in the same workbook."""
    return find_offsetting_pairs(read_table(spark, data_dir, "structured_ledger"))


def intercompany_eliminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute potential intercompany eliminations per workbook line, matching each amount at most once."""
    return compute_eliminations(read_table(spark, data_dir, "structured_ledger"))


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and near-duplicate workbooks submitted under different file names."""
    return find_similar_files(read_table(spark, data_dir, "structured_ledger"))
