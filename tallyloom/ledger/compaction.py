"""Compact the small files left by repeated appends to an enriched table, partitioning it by month."""

import logging
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import ControlTotalError
from tallyloom.functions.amounts import control_totals
from tallyloom.functions.dates import parse_month_start
from tallyloom.operators.joins import lookup
from tallyloom.sinks.catalog import BATCH_COLUMN, refresh_and_read, rewriting
from tallyloom.sinks.scratch import short_lived_stages, stage, stage_and_count

log = logging.getLogger(__name__)

MONTH_COLUMN = "month_start"
TARGET_FILE_BYTES = 256 * 2**20

# Small files are mostly overhead, so estimate row size by writing a sample of this many rows to one file.
_SAMPLE_ROWS = 200_000


def compact_ledger(
    spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Partition a table by month_start into files of about the target size. Return files_before and files_after.

    Rows without a valid date go to the null partition. The new files are staged alongside the old ones and
    replace them only if every month's row count and total cost match when read back.
    """
    with rewriting(spark, table) as write_staged, short_lived_stages(spark):
        existing = refresh_and_read(spark, table)
        if BATCH_COLUMN in existing.columns:
            raise ValueError(
                f"{table} is written in numbered batches, which a replay must be able to find"
            )
        # Hashing the source position distributes rows evenly, even duplicates, and is deterministic across retries.
        position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        rows = existing.withColumns(
            {MONTH_COLUMN: parse_month_start(), "_place": position_hash}
        )
        totals_before = _collect_monthly_totals(rows)
        row_counts = [n_rows for n_rows, _ in totals_before.values()]
        rows_per_file = max(
            1,
            int(
                target_file_bytes
                / _estimate_bytes_per_row(existing.drop(MONTH_COLUMN), sum(row_counts))
            ),
        )
        n_files = [-(-n_rows // rows_per_file) for n_rows in row_counts]
        layout = spark.createDataFrame(
            list(zip(totals_before, accumulate(n_files, initial=0), n_files)),
            f"{MONTH_COLUMN} date, _first int, _n_files int",
        )
        partition_id = F.expr("int(_first + pmod(_place, _n_files))")
        repartitioned = lookup(
            rows, stage(layout.coalesce(1)), [MONTH_COLUMN]
        ).repartitionById(max(1, sum(n_files)), partition_id)
        staged = write_staged(
            repartitioned.drop("_place", "_first", "_n_files"), [MONTH_COLUMN]
        )

        if _collect_monthly_totals(staged) != totals_before:
            raise ControlTotalError(
                f"compacting {table} would change the rows or the total cost of a month"
            )
        file_counts = {
            "files_before": _count_files(existing),
            "files_after": _count_files(staged),
        }
    log.info("compacted %s: %s", table, file_counts)
    return file_counts


def align_to_table(table: str, enriched: DataFrame) -> DataFrame:
    """Add the month_start partition column to enriched rows if the target table has been compacted."""
    spark = enriched.sparkSession
    is_compacted = (
        spark.catalog.tableExists(table) and MONTH_COLUMN in spark.table(table).columns
    )
    return (
        enriched.withColumn(MONTH_COLUMN, parse_month_start())
        if is_compacted
        else enriched
    )


def _collect_monthly_totals(rows: DataFrame) -> dict:
    return {
        month: tuple(totals)
        for month, *totals in rows.groupBy(MONTH_COLUMN)
        .agg(*control_totals())
        .collect()
    }


def _estimate_bytes_per_row(rows: DataFrame, n_rows: int) -> float:
    sample, n_sampled = stage_and_count(
        rows.sample(_SAMPLE_ROWS / max(_SAMPLE_ROWS, n_rows), seed=0).repartition(1)
    )
    return (
        sample.select("_metadata.file_size").first()[0] / n_sampled
        if n_sampled
        else 1.0
    )


def _count_files(table: DataFrame) -> int:
    return table.select("_metadata.file_path").distinct().count()
