"""A table backed by a commit log, with atomic loads per unit (such as a file)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.latest import get_latest_records
from tallyloom.sinks.catalog import (
    BATCH_COLUMN,
    append,
    append_batch,
    with_batch_columns,
    refresh_and_read,
)


@dataclass(frozen=True)
class CommitLogTable:
    """A view `name` over two tables: `<name>_rows` stores every load and `<name>_log` records committed units.

    A load writes its data before its commit records, and the view exposes each unit's latest committed
    batch. An interrupted load therefore leaves each unit with either its old rows or its new ones. A load
    writes only its own units, regardless of table size, and does not require partitioning by unit.
    Superseded rows remain in `<name>_rows` as history.
    """

    spark: SparkSession
    name: str
    unit: str

    @property
    def rows_table(self) -> str:
        return f"{self.name}_rows"

    @property
    def log_table(self) -> str:
        return f"{self.name}_log"

    def finished(self) -> DataFrame | None:
        """Return the latest commit record for each unit, or None before the first load."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        return get_latest_records(
            refresh_and_read(self.spark, self.log_table), [self.unit], [BATCH_COLUMN]
        )

    def load(self, rows: DataFrame, units_df: DataFrame) -> int:
        """Replace all data for the units in `units_df` with `rows` and return the row count.

        Any additional columns in `units_df` are stored in the commit log.
        """
        batch_id = self._last_batch() + 1
        n_rows = append_batch(rows, self.rows_table, batch_id)
        append(with_batch_columns(units_df, batch_id), self.log_table)
        select_list = ", ".join(f"stored.`{name}`" for name in rows.columns)
        self.spark.sql(f"""CREATE VIEW IF NOT EXISTS {self.name} AS
                SELECT {select_list} FROM {self.rows_table} AS stored
                SEMI JOIN (SELECT {self.unit}, max({BATCH_COLUMN}) AS {BATCH_COLUMN}
                           FROM {self.log_table} GROUP BY {self.unit}) AS logged
                USING ({self.unit}, {BATCH_COLUMN})""")
        return n_rows

    def _last_batch(self) -> int:
        if not self.spark.catalog.tableExists(self.log_table):
            return 0
        return (
            refresh_and_read(self.spark, self.log_table)
            .agg(F.max(BATCH_COLUMN))
            .first()[0]
            or 0
        )
