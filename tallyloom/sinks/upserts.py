"""A merge-on-read table with one row per key. Upsert cost scales with the changes rather than the table size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sinks.catalog import (
    BATCH_COLUMN,
    BATCH_PARTITION,
    append_batch,
    count_batches,
    with_batch_columns,
    overwrite,
    refresh_and_read,
)


@dataclass(frozen=True)
class UpsertTable:
    """A view `name` that exposes the latest row for each key in a change log.

    The latest row is the greatest by `order`, with ties broken by the most recent batch. A key is treated as
    deleted if its latest row fails the SQL predicate `shown`. `previous` maps each output column to the source
    column whose value it takes from the key's previous version.

    An upsert appends one batch to the log without reading existing rows. After `compact_after` batches, the
    current snapshot is written to a standby log and the view is repointed to it. Both operations are atomic.
    """

    spark: SparkSession
    name: str
    key: Sequence[str]
    order: Sequence[str] = ()
    shown: str = "true"
    previous: Mapping[str, str] = field(default_factory=dict)
    compact_after: int = 100

    def upsert(self, changes_df: DataFrame) -> int:
        """Upsert changes (at most one row per key), creating the table if needed, and return the row count."""
        active_log, _ = self._logs()
        n_batches = count_batches(self.spark, active_log)
        n_rows = append_batch(changes_df, active_log, n_batches)
        # Refresh the table because streaming queries write through a separate session.
        self.spark.catalog.refreshTable(active_log)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._last_rows(active_log, changes_df.columns)}"
        )
        if n_batches >= self.compact_after:
            self.compact()
        return n_rows

    def compact(self) -> None:
        """Compact the change log to the rows currently visible in the view."""
        _, standby_log = self._logs()
        snapshot_df = refresh_and_read(self.spark, self.name)
        overwrite(with_batch_columns(snapshot_df, 0), standby_log, BATCH_PARTITION)
        self.spark.sql(
            f"ALTER VIEW {self.name} AS {self._last_rows(standby_log, snapshot_df.columns)}"
        )

    def _logs(self) -> list[str]:
        """Return the active and standby log table names, in that order."""
        log_tables = [f"{self.name}_changes_a", f"{self.name}_changes_b"]
        if self.spark.catalog.tableExists(self.name):
            view_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0]
            if "_changes_b)" in view_ddl:
                log_tables.reverse()
        return log_tables

    def _last_rows(self, log_table: str, columns: Sequence[str]) -> str:
        order_by = ", ".join(f"{name} DESC" for name in (*self.order, BATCH_COLUMN))
        window = f"OVER (PARTITION BY {', '.join(self.key)} ORDER BY {order_by})"
        previous_exprs = {
            name: f"coalesce(lead({source}) {window}, {name}) AS {name}"
            for name, source in self.previous.items()
        }
        select_list = ", ".join(previous_exprs.get(name, name) for name in columns)
        return f"""SELECT {", ".join(columns)}
                   FROM (SELECT {select_list}, row_number() {window} AS _age FROM {log_table})
                   WHERE _age = 1 AND ({self.shown})"""
