"""Sampling and anomaly tests that select ledger rows for review. All use costs rounded to cents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import TOTAL_TYPE, cents
from tallyloom.functions.names import is_consolidated, is_named_company
from tallyloom.operators.joins import lookup
from tallyloom.operators.medians import compute_median_and_mad
from tallyloom.operators.numbering import with_running_total
from tallyloom.settings import CONSOLIDATED
from tallyloom.sinks.scratch import stage


def draw_monetary_unit_sample(
    postings: DataFrame,
    interval: int = 250_000,
    start_point: int = 125_000,
    consolidated: str = CONSOLIDATED,
) -> DataFrame:
    """Draw a deterministic sample with selection probability proportional to absolute cost.

    Absolute costs are accumulated in a fixed sort order. Sampling points occur every `interval` from `start_point`,
    and each selects the row whose cumulative range contains it. n_hits is the number of points in that range.
    """
    if not 0 < start_point <= interval:
        raise ValueError("the first point must lie within the first interval")
    sort_columns = ["file_name", "account_number", "company_name", "date_text", "cost"]
    population = (
        postings.filter(~is_consolidated(consolidated))
        .withColumn("cost", cents())
        .select(*sort_columns)
    )

    def count_points_sql(amount: str) -> str:
        # Decimal division is slow, so only fall back to it for totals that overflow a bigint.
        shifted = f"({amount} + {interval - start_point})"
        return f"coalesce(try_cast({shifted} AS bigint) DIV {interval}, {shifted} DIV {interval})"

    return (
        with_running_total(population, sort_columns, F.abs("cost"), "running_total")
        .selectExpr(
            f"CAST(running_total AS {TOTAL_TYPE}) AS running_total",
            *sort_columns,
            f"{count_points_sql('running_total')} - {count_points_sql('running_total - abs(cost)')} AS n_hits",
        )
        .filter("n_hits > 0")
    )


def find_outliers(
    postings: DataFrame,
    mad_threshold: int = 6,
    min_rows: int = 8,
    consolidated: str = CONSOLIDATED,
) -> DataFrame:
    """Return rows more than `mad_threshold` MADs from the median for their company and account.

    Unlike the mean and standard deviation, the median and MAD (median absolute deviation) are robust to outliers.
    """
    keys = ["company_name", "account_number"]
    company_postings = postings.filter(is_named_company(consolidated)).withColumn(
        "cost", cents()
    )
    stats = compute_median_and_mad(company_postings, keys, "cost").filter(
        f"n_rows >= {min_rows} AND spread > 0"
    )
    return (
        lookup(company_postings, stage(stats), keys, "inner")
        .filter(f"abs(cost - median) > {mad_threshold} * spread")
        .withColumns(
            {
                "median_cost": F.col("median").cast("double"),
                "spread": F.col("spread").cast("double"),
            }
        )
        .select(*keys, "date_text", "file_name", "cost", "median_cost", "spread")
    )


def run_benford_test(postings: DataFrame) -> DataFrame:
    """Return observed and expected (Benford) counts per company and leading digit, with the chi-square statistic."""
    digits = range(1, 10)
    digit_counts = (
        postings.filter("company_name IS NOT NULL")
        .select("company_name", F.abs(cents()).alias("size"))
        .selectExpr("company_name", "int(left(string(bigint(size * 100)), 1)) AS digit")
        .groupBy("company_name")
        .agg(
            F.expr("count_if(digit > 0) AS n_used"),
            F.array(*[F.expr(f"count_if(digit = {digit})") for digit in digits]).alias(
                "counts"
            ),
        )
    )
    digit_stats_sql = """transform(counts, (n_rows, place) -> named_struct(
                   'digit', place + 1, 'n_rows', n_rows, 'expected', n_used * log10(1 + 1D / (place + 1))))"""
    chi_square_sql = "aggregate(lines, 0D, (so_far, line) -> so_far + pow(line.n_rows - line.expected, 2) / line.expected)"
    return (
        digit_counts.filter("n_used > 0")
        .withColumn("lines", F.expr(digit_stats_sql))
        .withColumn("chi_square", F.expr(chi_square_sql))
        .selectExpr("company_name", "inline(lines)", "chi_square")
    )
