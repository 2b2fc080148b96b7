"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned and sorted. Each row's result is its cumulative value within its partition plus an
offset, the total of all preceding partitions. Only one offset per partition is needed.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.sinks.scratch import stage

# The lower 33 bits of `monotonically_increasing_id` hold the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"_place & {2**33 - 1}"


def with_sequential_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the bigint column `output_col`, numbering rows 1..n in sort order for each `within` group.

    Ties get consecutive numbers. Once this returns, the ids are stable across repeated reads.
    """
    sorted_df = _stage_sorted_partitions(df, [*within, *order_by])
    partition_offset, _ = _compute_partition_offsets(sorted_df, F.lit(1))
    numbered = sorted_df.withColumn(
        output_col, partition_offset + F.expr(f"({_ROW_INDEX_IN_PARTITION}) + 1")
    )
    if within:
        group_offsets = numbered.groupBy(*within).agg(
            F.expr(f"min({output_col}) - 1 AS _before_group")
        )
        numbered = lookup(numbered, stage(group_offsets), within).withColumn(
            output_col, F.expr(f"{output_col} - _before_group")
        )
    return numbered.select(*df.columns, output_col)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the cumulative sum of an integer or decimal `amount` including the current row."""
    amount = F.coalesce(amount, F.lit(0))
    sorted_df = _stage_sorted_partitions(df, order_by)
    partition_offset, n_partitions = _compute_partition_offsets(sorted_df, amount)
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = sorted_df.repartitionById(n_partitions, "_slice")
    return repartitioned.select(
        *df.columns,
        (partition_offset + F.sum(amount).over(running_window)).alias(output_col),
    )


def _stage_sorted_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    # Range partitioning sends equal keys to one partition. Using the source partition id as a tiebreaker
    # splits skewed keys and, unlike a random salt, is deterministic across task retries.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    # Stage the result because range boundaries are sampled and could change if the sort is recomputed.
    position_cols = F.spark_partition_id().alias(
        "_slice"
    ), F.monotonically_increasing_id().alias("_place")
    return stage(sorted_df.select(*df.columns, *position_cols))


def _compute_partition_offsets(
    sorted_df: DataFrame, amount: Column
) -> tuple[Column, int]:
    """Return a column with the sum of `amount` over all preceding partitions, and the partition count."""
    partition_totals = sorted_df.groupBy("_slice").agg(F.sum(amount))
    totals = dict(partition_totals.collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        f"array<{partition_totals.dtypes[1][1]}>"
    )
    return offset_array[F.col("_slice")], len(offsets)
