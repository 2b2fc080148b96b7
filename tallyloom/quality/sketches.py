"""Single-pass approximate statistics for large ledgers. Only fixed-size sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import finite_or_null
from tallyloom.functions.dates import parse_month_start
from tallyloom.functions.digests import row_hash
from tallyloom.functions.names import is_consolidated, is_named_company
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.settings import CONSOLIDATED
from tallyloom.sources.tables import RECORD_COLUMNS

# 2^15 HyperLogLog registers: at most 32 KiB per sketch, and a standard error of 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
PERCENTS = (1, 5, 25, 50, 75, 95, 99)

_ACTIVITY = {
    "accounts": ("account_number",),
    "companies": ("company_name",),
    "pairs": ("account_number", "company_name"),
}


def estimate_column_profile(ledger_df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column and for the full 'record'."""
    any_missing = F.expr(" OR ".join(f"{name} IS NULL" for name in RECORD_COLUMNS))
    column_exprs = {
        name: (F.isnull(name), F.when(F.isnotnull(name), F.xxhash64(name)))
        for name in RECORD_COLUMNS
    }
    column_exprs["record"] = (any_missing, row_hash(*RECORD_COLUMNS))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS n_rows"),
            F.count_if(is_missing).alias("missing_count"),
            F.hll_sketch_estimate(_hll_sketch(hash_col)).alias("distinct_estimate"),
        )
        for name, (is_missing, hash_col) in column_exprs.items()
    ]
    return (
        ledger_df.withColumn("cost", finite_or_null())
        .agg(F.array(*column_stats).alias("lines"))
        .select(F.inline("lines"))
    )


def estimate_cost_quantiles(
    ledger_df: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Compute approximate cost percentiles per category, excluding consolidated rows."""
    fractions = [pct / 100 for pct in PERCENTS]
    return (
        ledger_df.filter(~is_consolidated(consolidated))
        .groupBy("gl_category")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.percentile_approx(finite_or_null(), fractions, QUANTILE_ACCURACY).alias(
                "costs"
            ),
        )
        .selectExpr("*", f"posexplode(array{PERCENTS}) AS (place, pct)")
        .selectExpr("gl_category", "pct", "n_rows", "costs[place] AS cost_estimate")
    )


def sketch_monthly_activity(
    ledger_df: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Compute monthly row counts and HyperLogLog sketches of accounts, companies and account-company pairs."""
    sketches = [
        _hll_sketch(row_hash(*columns)).alias(name)
        for name, columns in _ACTIVITY.items()
    ]
    dated_df = with_columns_no_pushdown(
        ledger_df.filter(is_named_company(consolidated)),
        month_start=parse_month_start(),
    )
    return (
        dated_df.filter("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(F.expr("count(*) AS n_rows"), *sketches)
    )


def roll_up_activity(monthly_sketches_df: DataFrame) -> DataFrame:
    """Merge sketches from `sketch_monthly_activity` into approximate distinct counts per month, quarter and year."""
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_estimate")
        for name in _ACTIVITY
    ]
    return (
        monthly_sketches_df.withColumn(
            "grain", F.expr("explode(array('month', 'quarter', 'year'))")
        )
        .groupBy("grain", F.expr("trunc(month_start, grain) AS period_start"))
        .agg(F.expr("sum(n_rows) AS n_rows"), *estimates)
    )


def _hll_sketch(hash_col: Column) -> Column:
    return F.hll_sketch_agg(hash_col, SKETCH_BITS)
