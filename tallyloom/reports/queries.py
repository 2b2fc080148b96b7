"""Reporting jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.reports.periods import (
    compute_budget_variances,
    compute_comparatives,
    derive_movements,
    find_reporting_gaps,
    summarize_submissions,
    fit_trends,
)
from tallyloom.reports.statements import (
    get_top_accounts,
    compute_subtotals,
    build_yearly_statements,
)
from tallyloom.sources.tables import read_table, read_tables


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posted totals by year, quarter, category and company, including all subtotals."""
    return compute_subtotals(read_table(spark, data_dir, "posted_ledger"))


def monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's yearly statement, with categories as rows and months as columns."""
    return build_yearly_statements(read_table(spark, data_dir, "posted_ledger"))


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accounts by absolute total per company and year."""
    return get_top_accounts(read_table(spark, data_dir, "posted_ledger"))


def period_comparatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly account amounts with year-to-date, trailing 12-month and prior-year figures."""
    return compute_comparatives(read_table(spark, data_dir, "posted_ledger"))


def ytd_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive monthly movements from year-to-date balances and reconcile them with reported movements."""
    return derive_movements(read_table(spark, data_dir, "structured_ledger"))


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budgets with the latest reported monthly actuals."""
    return compute_budget_variances(
        *read_tables(spark, data_dir, "wide_budgets", "structured_ledger", "gl_mapping")
    )


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of months in which a company has no records in either ledger."""
    posted_df, structured_df = read_tables(
        spark, data_dir, "posted_ledger", "structured_ledger"
    )
    return find_reporting_gaps(
        posted_df.unionByName(structured_df, allowMissingColumns=True)
    )


def close_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each reporting date to a company's first and last submission."""
    return summarize_submissions(read_table(spark, data_dir, "structured_ledger"))


def cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to monthly costs per company and category."""
    return fit_trends(read_table(spark, data_dir, "posted_ledger"))
