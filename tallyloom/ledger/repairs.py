"""Repair stale categories and duplicate loads left in an enriched table by earlier runs."""

from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import ControlTotalError
from tallyloom.functions.amounts import (
    cents,
    control_totals,
    exact_total,
    finite_or_null,
    total,
)
from tallyloom.mapping.enrich import account_categories
from tallyloom.operators.joins import lookup
from tallyloom.operators.repeats import repeat_rows
from tallyloom.operators.sizing import tasks_sized_for
from tallyloom.session import run_concurrently
from tallyloom.sinks.catalog import get_partition_columns, refresh_and_read, rewriting
from tallyloom.sinks.scratch import stage

_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


@dataclass(frozen=True)
class CleanupResult:
    """The deduplicated `rows` of a table and a per-file `summary` of the cleanup."""

    rows: DataFrame
    summary: DataFrame


def summarize_category_changes(posted: DataFrame, mapping: DataFrame) -> DataFrame:
    """Summarize the rows, accounts, files and cost that the current mapping recategorizes, by old and new category."""
    return _moves(_aggregate_by_account(posted), mapping)


def recategorize(spark: SparkSession, table: str, mapping: DataFrame) -> DataFrame:
    """Backfill an enriched table with current account categories. Return the `summarize_category_changes` result.

    One pass aggregates the existing rows while another stages the updated rows. The staged rows replace the
    table only if their count and total cost, observed during the write, are unchanged.
    """
    with rewriting(spark, table) as write_staged:
        posted = refresh_and_read(spark, table)
        updated = _with_new_category(posted, mapping).withColumn(
            "gl_category", F.col("new_category")
        )
        write_metrics = Observation()
        updated = updated.select(*posted.columns).observe(
            write_metrics, *control_totals()
        )
        totals = run_concurrently(
            spark,
            {
                "totals": lambda: stage(_aggregate_by_account(posted)),
                "draft": lambda: write_staged(
                    updated, get_partition_columns(spark, table)
                ),
            },
        )["totals"]
        expected = totals.agg(
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
            exact_total("exact").alias("exact"),
        ).first()
        if write_metrics.get != expected.asDict():
            raise ControlTotalError(
                f"the backfill would change {table} from {expected.asDict()} to {write_metrics.get}"
            )
    return _moves(totals, mapping)


def remove_repeated_loads(posted: DataFrame) -> CleanupResult:
    """Remove duplicates caused by appending a file several times, preserving duplicates within the source file.

    Loading a file n times multiplies the count of each of its distinct rows by n. The greatest common
    divisor of those counts is therefore taken as the file's load count. NaN and infinite costs are compared
    as null, but each value is preserved in the output in proportion to its share of the duplicates.
    """
    key_columns = [name for name in posted.columns if name != "cost"]
    non_finite_counts = [
        F.expr(f"count_if(cost = double('{value}')) AS n_{i}")
        for i, value in enumerate(_NOT_FINITE)
    ]
    with tasks_sized_for(posted):
        row_counts = stage(
            posted.groupBy(*key_columns, finite_or_null().alias("cost")).agg(
                F.expr("count(*) AS count"), *non_finite_counts
            )
        )
    # A file of n rows has fewer than sqrt(2n) distinct counts, which bounds the size of collect_set.
    summary = (
        row_counts.groupBy("file_name", "count")
        .agg(F.expr("count(*) AS n_lines"), total(cents()).alias("amount"))
        .groupBy("file_name")
        .agg(
            _greatest_common_divisor("collect_set(count)").alias("n_loads"),
            F.expr("sum(count * n_lines) AS rows_before"),
            F.expr("sum(count * amount) AS total_before"),
        )
        .selectExpr(
            "file_name",
            "n_loads",
            "rows_before",
            "rows_before DIV n_loads AS rows_after",
            "CAST(total_before / n_loads AS decimal(28,2)) AS total_after",
        )
    )
    summary = stage(summary)
    # Dividing cumulative counts preserves the total when individual counts are not divisible by n_loads.
    cumulative_bounds = pairwise(
        [
            "0",
            *accumulate((f"n_{i}" for i in range(len(_NOT_FINITE))), "{} + {}".format),
            "count",
        ]
    )
    values = [*(f"double('{value}')" for value in _NOT_FINITE), "cost"]
    stack_args = [
        f"{value}, ({upper}) DIV n_loads - ({lower}) DIV n_loads"
        for value, (lower, upper) in zip(values, cumulative_bounds)
    ]
    # Only reloaded files need a lookup. A hash join builds on just those and avoids sorting the ledger rows.
    reloaded = stage(summary.filter("n_loads > 1").select("file_name", "n_loads")).hint(
        "shuffle_hash"
    )
    # A row that occurs once implies a single load, so it can skip the join.
    unique_rows = row_counts.filter("count = 1").withColumn("n_loads", F.lit(1))
    duplicate_rows = lookup(
        row_counts.filter("count > 1"), reloaded, ["file_name"]
    ).fillna(1, ["n_loads"])
    output_counts = unique_rows.unionByName(duplicate_rows).selectExpr(
        *key_columns,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (cost, n_kept)",
    )
    return CleanupResult(
        repeat_rows(
            output_counts.filter("n_kept > 0").select(*posted.columns, "n_kept"),
            "n_kept",
        ),
        summary,
    )


def _greatest_common_divisor(array_expr: str) -> Column:
    # Euclid's algorithm needs fewer than 1.5 steps per bit, plus two.
    return F.expr(f"""aggregate({array_expr}, 0L, (divisor, number) -> aggregate(
                sequence(1, int(1.5 * log2(number)) + 3),
                named_struct('a', number, 'b', divisor),
                (pair, step) -> IF(pair.b = 0, pair, named_struct('a', pair.b, 'b', pair.a % pair.b)),
                pair -> pair.a))""")


def _with_new_category(posted: DataFrame, mapping: DataFrame) -> DataFrame:
    categories = account_categories(mapping).withColumnRenamed(
        "gl_category", "new_category"
    )
    return lookup(posted, categories, ["account_number"])


def _aggregate_by_account(posted: DataFrame) -> DataFrame:
    grouped = posted.groupBy("account_number", "gl_category", "file_name")
    return grouped.agg(*control_totals(), total(cents()).alias("total"))


def _moves(totals: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        _with_new_category(totals, mapping)
        .filter("NOT (gl_category <=> new_category)")
        .groupBy(F.col("gl_category").alias("old_category"), "new_category")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(DISTINCT account_number) AS n_accounts"),
            F.expr("count(DISTINCT file_name) AS n_files"),
            total("total").alias("total"),
        )
    )
