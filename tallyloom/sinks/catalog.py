"""Write catalog tables by name, in the session's default table format.

Row counts are observed during the write to avoid a second pass. Each table is assumed to have only one
writer at a time.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.sinks.scratch import unique_name

log = logging.getLogger(__name__)

# Each job or stream numbers its batches independently, so a batch is identified by writer and batch ID.
BATCH_COLUMN = "batch_id"
BATCH_PARTITION = ("writer", BATCH_COLUMN)
DEFAULT_WRITER = "load"

_TEMP_TABLE_SUFFIX = "_rewritten"


def refresh_and_read(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, picking up writes from streams or other sessions.

    `table` may also be a format and a path, as in parquet.`/data/ledger`.
    """
    if "/" not in table:
        table += _TEMP_TABLE_SUFFIX if _is_rename_pending(spark, table) else ""
        spark.catalog.refreshTable(table)
    return spark.table(table)


def overwrite(
    rows: DataFrame, table: str, partition: Sequence[str] = (), **options: str
) -> int:
    """Overwrite a table's data and schema, and return the row count."""
    observed_df, observation = _observe_row_count(rows)
    writer = observed_df.write.options(overwriteSchema=True, **options)
    writer.saveAsTable(table, mode="overwrite", partitionBy=list(partition) or None)
    return _log_row_count(observation, "wrote", table)


def append(rows: DataFrame, table: str) -> int:
    """Append rows to a table, creating it if needed, and return the row count.

    Columns are matched by name. Missing or extra columns raise a ValueError.
    """
    _finish_switch(rows.sparkSession, table)
    if rows.sparkSession.catalog.tableExists(table):
        observed_df, observation = _observe_row_count(_align_columns(rows, table))
        observed_df.write.insertInto(table)
    else:
        observed_df, observation = _observe_row_count(rows)
        observed_df.write.saveAsTable(table)
    return _log_row_count(observation, "appended", table)


def with_batch_columns(
    rows: DataFrame, batch_id: int, writer: str = DEFAULT_WRITER
) -> DataFrame:
    """Add the writer and batch ID partition columns."""
    return rows.withColumns(
        dict(zip(BATCH_PARTITION, [F.lit(writer), F.lit(batch_id).cast("bigint")]))
    )


def create_batch_table(template_df: DataFrame, table: str) -> None:
    """Create an empty table for `append_batch` from the schema of `template_df`, unless it already exists."""
    spark = template_df.sparkSession
    _finish_switch(spark, table)
    schema_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in with_batch_columns(template_df, 0).dtypes
    )
    table_format = spark.conf.get("spark.sql.sources.default")
    partition_sql = ", ".join(BATCH_PARTITION)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING {table_format} PARTITIONED BY ({partition_sql})"
    )


def append_batch(
    rows: DataFrame, table: str, batch_id: int, writer: str = DEFAULT_WRITER
) -> int:
    """Write a batch as one partition, visible in the catalog once complete, and return the row count.

    Reusing a writer's batch ID overwrites that partition, so replays are idempotent. Batches from other
    writers are unaffected.
    """
    create_batch_table(rows, table)
    observed_df, observation = _observe_row_count(
        _align_columns(with_batch_columns(rows, batch_id), table).drop(*BATCH_PARTITION)
    )
    rows.sparkSession.sql(
        f"INSERT OVERWRITE {table} PARTITION (writer = {{writer}}, {BATCH_COLUMN} = {batch_id:d}) TABLE {{rows}}",
        rows=observed_df,
        writer=writer,
    )
    return _log_row_count(observation, f"batch {batch_id} of {writer}: wrote", table)


def count_batches(spark: SparkSession, table: str, writer: str = DEFAULT_WRITER) -> int:
    """Count a writer's completed batches in a table using only catalog metadata."""
    if not spark.catalog.tableExists(table):
        return 0
    return len(
        spark.sql(
            f"SHOW PARTITIONS {table} PARTITION (writer = {{writer}})", writer=writer
        ).collect()
    )


def get_partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]


@contextmanager
def rewriting(
    spark: SparkSession, table: str
) -> Iterator[Callable[[DataFrame, Sequence[str]], DataFrame]]:
    """Yield a function that writes rows to a staging table with the given partition columns and reads them back.

    If the block succeeds, the staging table is swapped in using two renames. Between them, `refresh_and_read`
    reads the staging table and the next write completes the swap, so an interruption never hides or duplicates
    rows. The old table is kept as `<table>_retired_*`.
    """
    _finish_switch(spark, table)
    table_info = spark.catalog.getTable(table)
    # Use an explicit location so that renaming the staging table does not move its files.
    path = f"{spark.catalog.getDatabase(table_info.database).locationUri}/{unique_name(table_info.name)}"

    def write_staging_table(rows: DataFrame, partition: Sequence[str]) -> DataFrame:
        overwrite(rows, table + _TEMP_TABLE_SUFFIX, partition, path=path)
        return spark.table(table + _TEMP_TABLE_SUFFIX)

    yield write_staging_table
    retired_table = unique_name(f"{table}_retired")
    spark.sql(f"ALTER TABLE {table} RENAME TO {retired_table}")
    _finish_switch(spark, table)
    log.info(
        "%s is rewritten; its old rows can be dropped with %s", table, retired_table
    )


def _is_rename_pending(spark: SparkSession, table: str) -> bool:
    table_exists = spark.catalog.tableExists
    return (
        not table.endswith("`")
        and not table_exists(table)
        and table_exists(table + _TEMP_TABLE_SUFFIX)
    )


def _finish_switch(spark: SparkSession, table: str) -> None:
    if _is_rename_pending(spark, table):
        spark.sql(f"ALTER TABLE {table}{_TEMP_TABLE_SUFFIX} RENAME TO {table}")


def _align_columns(rows: DataFrame, table: str) -> DataFrame:
    target_columns = rows.sparkSession.table(table).columns
    mismatched_columns = {name.lower() for name in target_columns} ^ {
        name.lower() for name in rows.columns
    }
    if mismatched_columns:
        raise ValueError(
            f"the rows and {table} differ in the columns {', '.join(sorted(mismatched_columns))}"
        )
    return rows.select(*target_columns)


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, F.expr("count(*) AS n_rows")), observation


def _log_row_count(seen: Observation, action: str, table: str) -> int:
    n_rows = seen.get["n_rows"]
    log.info("%s %d rows to %s", action, n_rows, table)
    return n_rows
