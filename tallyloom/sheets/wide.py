"""Unpivot manually maintained tables that have one column per month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import DATE_PATTERN
from tallyloom.sources.tables import MONTH_COLUMNS, RECORD_COLUMNS


def unpivot_monthly_amounts(budgets: DataFrame) -> DataFrame:
    """Return the key columns, month_start and cost for each month, dropping null and NaN amounts.

    month_start is null unless budget_year has four digits.
    """
    key_columns = ["account_number", "account_name", "company_name"]
    monthly_df = budgets.select(
        *key_columns,
        "budget_year",
        F.posexplode(F.array(*MONTH_COLUMNS)).alias("place", "cost"),
    )
    return monthly_df.filter("cost IS NOT NULL AND NOT isnan(cost)").selectExpr(
        *key_columns,
        "IF(budget_year BETWEEN 1000 AND 9999, make_date(budget_year, place + 1, 1), NULL) AS month_start",
        "cost",
    )


def unpivot_to_ledger(budgets: DataFrame, metric: str = "Budget") -> DataFrame:
    """Unpivot a wide table into structured ledger rows dated at month end."""
    label_exprs = {
        "date_text": F.date_format(F.last_day("month_start"), DATE_PATTERN),
        "metric": F.lit(metric),
    }
    return (
        unpivot_monthly_amounts(budgets)
        .withColumns(label_exprs)
        .select(*RECORD_COLUMNS)
    )
