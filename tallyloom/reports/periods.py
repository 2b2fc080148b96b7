"""Period-based reports. Rows are first reduced to one per series and month to bound window partition sizes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.amounts import TOTAL_TYPE, cents, total
from tallyloom.functions.dates import month_number, parse_month_start, parse_date_strict
from tallyloom.functions.names import is_named_company
from tallyloom.ledger.restatements import DELIVERY_ORDER
from tallyloom.mapping.enrich import categorize
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.latest import get_latest_records
from tallyloom.reports.statements import compute_monthly_totals
from tallyloom.settings import CONSOLIDATED, DUE_DAYS, PROFIT_AND_LOSS, AccountRange
from tallyloom.sheets.wide import unpivot_monthly_amounts

# Maximum rounding difference allowed between a derived and a reported movement.
MOVEMENT_TOLERANCE = Decimal("0.01")

_SERIES_KEY = ("company_name", "account_number")


def compute_comparatives(ledger_df: DataFrame) -> DataFrame:
    """Compute monthly, year-to-date, trailing 12-month and prior-year amounts per company and account."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("month_no")
    ytd_window = Window.partitionBy(*_SERIES_KEY, F.year("month_start")).orderBy(
        "month_no"
    )
    return (
        compute_monthly_totals(ledger_df, *_SERIES_KEY)
        .withColumn("month_no", month_number("month_start"))
        .withColumns(
            {
                "trailing_12": F.sum("amount")
                .over(series_window.rangeBetween(-11, 0))
                .cast(TOTAL_TYPE),
                "prior_year": F.max("amount").over(
                    series_window.rangeBetween(-12, -12)
                ),
            }
        )
        .withColumn("year_to_date", F.sum("amount").over(ytd_window).cast(TOTAL_TYPE))
        .selectExpr(
            *_SERIES_KEY,
            *("month_start", "amount", "year_to_date", "trailing_12", "prior_year"),
            "try_divide(double(amount - prior_year), double(abs(prior_year))) AS change_ratio",
        )
    )


def get_latest_reported_figures(
    ledger_df: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Return the latest reported cost, rounded to cents, per company, account, month_start and metric."""
    keys = (*_SERIES_KEY, "month_start", "metric")
    parsed_df = with_columns_no_pushdown(
        ledger_df.filter(is_named_company(consolidated)),
        month_start=parse_month_start(),
        cost=cents(),
    )
    return get_latest_records(
        parsed_df.select(*keys, *DELIVERY_ORDER).dropna(), keys, DELIVERY_ORDER
    ).select(*keys, "cost")


def derive_movements(
    ledger_df: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Derive monthly movements from consecutive YTD balances and reconcile them with reported MTD amounts."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("month_start")
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(series_window), 1
    ) == F.col("month_start")
    opening_balance = F.when(F.month("month_start") == 1, 0).when(
        is_consecutive_month, F.lag("ytd").over(series_window)
    )
    return (
        get_latest_reported_figures(
            ledger_df.filter("metric IN ('YTD', 'MTD')"), consolidated
        )
        .repartition(*_SERIES_KEY)
        .groupBy(*_SERIES_KEY, "month_start")
        .agg(
            F.expr("max(IF(metric = 'YTD', cost, NULL)) AS ytd"),
            F.expr("max(IF(metric = 'MTD', cost, NULL)) AS reported"),
        )
        .filter("ytd IS NOT NULL")
        .select(
            *_SERIES_KEY,
            "month_start",
            "ytd",
            (F.col("ytd") - opening_balance).cast(TOTAL_TYPE).alias("movement"),
            "reported",
        )
        .withColumn("agrees", F.expr("abs(movement - reported)") <= MOVEMENT_TOLERANCE)
    )


def compute_budget_variances(
    budgets_df: DataFrame,
    ledger_df: DataFrame,
    mapping_df: DataFrame,
    account_range: AccountRange = PROFIT_AND_LOSS,
    consolidated: str = CONSOLIDATED,
) -> DataFrame:
    """Compare budgets with the latest actuals per company, category and month. A missing budget or actual is null."""
    monthly_budgets_df = (
        unpivot_monthly_amounts(budgets_df.filter(is_named_company(consolidated)))
        .select(*_SERIES_KEY, "month_start", cents().alias("budget"))
        .dropna()
    )
    actuals_df = get_latest_reported_figures(
        ledger_df.filter("metric = 'MTD'"), consolidated
    ).withColumnRenamed("cost", "actual")
    return (
        categorize(
            monthly_budgets_df.unionByName(actuals_df, allowMissingColumns=True),
            mapping_df,
            account_range,
        )
        .groupBy("company_name", "gl_category", "month_start")
        .agg(total("budget").alias("budget"), total("actual").alias("actual"))
        .withColumn(
            "difference",
            F.expr("coalesce(actual, 0) - coalesce(budget, 0)").cast(TOTAL_TYPE),
        )
    )


def find_reporting_gaps(
    ledger_df: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Find ranges of missing months between each company's first and last reported month."""
    company_window = Window.partitionBy("company_name").orderBy("month_start")
    reported_dates_df = (
        ledger_df.filter(is_named_company(consolidated))
        .select("company_name", "date_text")
        .distinct()
    )
    return (
        with_columns_no_pushdown(reported_dates_df, month_start=parse_month_start())
        .filter("month_start IS NOT NULL")
        .withColumn("previous", F.lag("month_start").over(company_window))
        .selectExpr(
            "company_name",
            "add_months(previous, 1) AS first_missing",
            "add_months(month_start, -1) AS last_missing",
            "int(months_between(month_start, previous)) - 1 AS n_months",
        )
        .filter("n_months > 0")
    )


def summarize_submissions(
    ledger_df: DataFrame, due_days: int = DUE_DAYS, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Compute the submission count and days to first and last submission per company and reporting date."""
    submissions_df = ledger_df.select(
        "company_name", "date_text", "file_name", "received_at"
    ).distinct()
    return (
        with_columns_no_pushdown(
            submissions_df.filter(is_named_company(consolidated)),
            full_date=parse_date_strict(),
        )
        .filter("full_date IS NOT NULL")
        .withColumn("days", F.datediff("received_at", "full_date"))
        .groupBy("company_name", "full_date")
        .agg(
            F.expr("count(*) AS n_deliveries"),
            F.expr("min(days) AS days_to_first"),
            F.expr("max(days) AS days_to_last"),
            (F.min("days") > due_days).alias("overdue"),
        )
    )


def fit_trends(
    ledger_df: DataFrame, min_months: int = 6, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Fit a least-squares linear trend to the monthly amounts per company and category.

    x is the number of months since the start of the series. Slope and intercept use exact sums to avoid
    catastrophic cancellation for small trends on large amounts. r_squared is null if all amounts are equal.
    """
    keys = ("company_name", "gl_category")
    series_window = Window.partitionBy(*keys).orderBy("month_no")
    points_df = (
        compute_monthly_totals(ledger_df.filter(is_named_company(consolidated)), *keys)
        .filter("amount IS NOT NULL")
        .withColumns(
            {
                "month_no": month_number("month_start"),
                "y": F.expr("CAST(amount * 100 AS decimal(28,0))"),
            }
        )
        .withColumns(
            {
                "x": (F.col("month_no") - F.first("month_no").over(series_window)).cast(
                    "bigint"
                ),
                "rise": F.col("y") - F.first("y").over(series_window),
            }
        )
    )
    regression_stats_df = points_df.groupBy(*keys).agg(
        F.expr("count(*) AS n_months"),
        F.expr(
            "double(decimal(count(*)) * sum(x * x) - decimal(sum(x)) * sum(x)) AS x_scatter"
        ),
        F.expr("double(count(*) * sum(x * y) - sum(x) * sum(y)) AS xy_scatter"),
        F.expr("var_pop(double(rise)) * count(*) * count(*) AS y_scatter"),
        F.expr("double(sum(y) * sum(x * x) - sum(x) * sum(x * y)) AS at_start"),
    )
    return regression_stats_df.filter(F.col("n_months") >= max(min_months, 2)).select(
        *keys,
        "n_months",
        _snap_to_zero("xy_scatter / x_scatter / 100").alias("slope"),
        _snap_to_zero("at_start / x_scatter / 100").alias("intercept"),
        _snap_to_zero(
            "try_divide(xy_scatter * xy_scatter, x_scatter * y_scatter)"
        ).alias("r_squared"),
    )


def _snap_to_zero(expr: str) -> Column:
    return F.expr(f"IF(abs({expr}) <= 1e-9, 0D, {expr})")
