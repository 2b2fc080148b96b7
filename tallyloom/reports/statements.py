"""Financial statements and summary totals built from the posted ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.amounts import cents, total
from tallyloom.functions.dates import parse_month_start, parse_date_strict
from tallyloom.functions.names import is_consolidated
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.joins import lookup
from tallyloom.settings import CONSOLIDATED
from tallyloom.sources.tables import MONTH_COLUMNS


def compute_monthly_totals(ledger_df: DataFrame, *keys: str) -> DataFrame:
    """Sum costs as `amount` per key and month_start, skipping rows with unparseable dates."""
    dated_df = with_columns_no_pushdown(
        ledger_df, month_start=parse_month_start()
    ).filter("month_start IS NOT NULL")
    return dated_df.groupBy(*keys, "month_start").agg(total(cents()).alias("amount"))


def compute_yearly_totals(ledger_df: DataFrame, *keys: str) -> DataFrame:
    """Sum costs as `total` per key and year, skipping rows with unparseable dates."""
    dated_df = with_columns_no_pushdown(
        ledger_df, year=F.year(parse_date_strict())
    ).filter("year IS NOT NULL")
    return dated_df.groupBy(*keys, "year").agg(total(cents()).alias("total"))


def compute_subtotals(
    ledger_df: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Roll up totals by year, quarter, category and company, excluding consolidated rows.

    `depth` is the number of columns a row is grouped by, which distinguishes rollup nulls from nulls in the data.
    """
    rollup_keys = ("year", "quarter", "gl_category", "company_name")
    preaggregated_df = (
        ledger_df.filter(~is_consolidated(consolidated))
        .groupBy("date_text", "gl_category", "company_name")
        .agg(F.expr("count(*) AS n_rows"), total(cents()).alias("total"))
        .withColumns(
            {
                "year": F.year(parse_date_strict()),
                "quarter": F.quarter(parse_date_strict()),
            }
        )
    )
    rollup_df = preaggregated_df.rollup(*rollup_keys).agg(
        F.expr(f"{len(rollup_keys)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(n_rows) AS n_rows"),
        total("total").alias("total"),
    )
    return rollup_df.select("depth", *rollup_keys, "n_rows", "total")


def build_yearly_statements(ledger_df: DataFrame) -> DataFrame:
    """Pivot monthly totals into columns m01..m12 per company, year and category. Months with no rows are null."""
    month_aggs = [
        total(F.expr(f"IF(month(month_start) = {month}, amount, NULL)")).alias(name)
        for month, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    return (
        compute_monthly_totals(ledger_df, "company_name", "gl_category")
        .groupBy("company_name", F.year("month_start").alias("year"), "gl_category")
        .agg(*month_aggs, total("amount").alias("year_total"))
    )


def get_top_accounts(ledger_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top accounts by absolute total per company and year, with their share of summed absolute totals."""
    account_totals_df = compute_yearly_totals(
        ledger_df.filter("company_name IS NOT NULL"), "company_name", "account_number"
    )
    group_keys = ["company_name", "year"]
    # Spark pushes the rank limit below the shuffle, so no task has to receive an entire group.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.abs("total").desc(), "account_number"
    )
    top_accounts_df = account_totals_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    group_totals_df = account_totals_df.groupBy(*group_keys).agg(
        F.expr("sum(abs(total)) AS weight")
    )
    return lookup(top_accounts_df, group_totals_df, group_keys).selectExpr(
        *group_keys,
        "place",
        "account_number",
        "total",
        "try_divide(double(abs(total)), double(weight)) AS share",
    )
