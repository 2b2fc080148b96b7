"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_running_total
from tallyloom.sinks.scratch import stage

# Groups up to this size are sorted as a single array. Larger groups use a distributed sort.
MAX_ARRAY_SIZE = 10_000

# The median and the MAD can each halve a cent, so the result needs four decimal places.
_DECIMAL_TYPE = "decimal(22,4)"


def compute_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    max_array_size: int = MAX_ARRAY_SIZE,
) -> DataFrame:
    """Return `n_rows`, `median` and the median absolute deviation (`spread`) for each group.

    Amounts must have cent precision, and nulls are ignored. For an even count, the median is the mean of the
    two middle values.
    """
    values = df.select(*keys, F.col(amount_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    large_groups = stage(df.groupBy(*keys).count().filter(f"count > {max_array_size}"))
    if large_groups.isEmpty():
        return _median_and_mad_by_arrays(values, keys)
    small_group_stats = _median_and_mad_by_arrays(
        lookup(values, large_groups, keys, "left_anti"), keys
    )
    return small_group_stats.unionByName(
        _median_and_mad_by_ranks(lookup(values, large_groups, keys, "left_semi"), keys)
    )


def _median_and_mad_by_arrays(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    def median_sql(array_col: str) -> str:
        return f"CAST(({array_col}[(n_rows - 1) DIV 2] + {array_col}[n_rows DIV 2]) * 0.5 AS {_DECIMAL_TYPE})"

    return (
        values.groupBy(*keys)
        .agg(
            F.expr("sort_array(collect_list(value)) AS ordered"),
            F.expr("count(*) AS n_rows"),
        )
        .withColumn("median", F.expr(median_sql("ordered")))
        .withColumn(
            "distances",
            F.expr("sort_array(transform(ordered, value -> abs(value - median)))"),
        )
        .selectExpr(*keys, "n_rows", "median", f"{median_sql('distances')} AS spread")
    )


def _median_and_mad_by_ranks(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_counts = stage(values.groupBy(*keys, "value").count())
    medians = _median_from_counts(value_counts, keys, "median")
    deviations = lookup(value_counts, medians, keys).selectExpr(
        *keys, "abs(value - median) AS value", "count"
    )
    return lookup(
        medians, _median_from_counts(deviations, keys, "spread").drop("n_rows"), keys
    )


def _median_from_counts(
    value_counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute `n_rows` and the median for each group from a frequency table of `value` and `count`."""
    ranked = with_running_total(
        value_counts, [*keys, "value"], F.col("count"), "last_place"
    )
    ranked = stage(ranked.withColumn("first_place", F.expr("last_place - count + 1")))
    midpoints = ranked.groupBy(*keys).agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("min(first_place) + max(last_place) AS twice_centre"),
    )
    middle_values = lookup(ranked, stage(midpoints), keys).filter(
        "twice_centre BETWEEN 2 * first_place - 1 AND 2 * last_place + 1"
    )
    return stage(
        middle_values.groupBy(*keys, "n_rows").agg(
            F.avg("value").cast(_DECIMAL_TYPE).alias(output_col)
        )
    )
