"""Streaming jobs. Each takes a source, a target and a `StreamConfig`, and returns the started query.

Spark may replay a micro-batch after a failure. Every write either overwrites that batch's partition or
upserts by key, giving exactly-once results. No watermarks are used, because restatements must be
processed no matter how late they arrive.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.functions.amounts import finite_or_null
from tallyloom.functions.dates import parse_date_strict
from tallyloom.functions.names import is_named_company
from tallyloom.ledger.restatements import DELIVERY_ORDER
from tallyloom.mapping.enrich import enrich
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.latest import get_latest_records
from tallyloom.operators.repeats import deduplicate_locally
from tallyloom.plans.ingest import (
    IngestTables,
    WorkbookFiles,
    load_batch,
    melt_listed,
    unfinished,
)
from tallyloom.quality.balancing import (
    break_report_columns,
    is_break,
    sum_consolidation_sides,
)
from tallyloom.session import scoped_settings
from tallyloom.settings import CONSOLIDATED, DUE_DAYS, PROFIT_AND_LOSS, AccountRange
from tallyloom.sheets.melt import MeltResult
from tallyloom.sinks.catalog import create_batch_table, refresh_and_read
from tallyloom.sinks.scratch import short_lived_stages, stage
from tallyloom.sinks.upserts import UpsertTable
from tallyloom.sources.tables import ENRICHED_SCHEMA, RECORD_COLUMNS
from tallyloom.star.build import StarTables
from tallyloom.star.refresh import refresh_star

# Use RocksDB to keep state that grows with the ledger on executor disk instead of the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

_BREAK_KEY = ("file_name", "account_number")


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (in shared storage) and trigger interval for a streaming query.

    Without an `interval`, such as '1 minute', the query processes all available input and then stops.
    """

    folder: str
    interval: str | None = None

    @property
    def state_settings(self) -> dict[str, str]:
        """Spark settings for starting a query whose state grows with the ledger.

        Long-running queries use changelog checkpointing, and Spark creates snapshots in the background.
        `availableNow` queries exit too soon for that, so they save snapshots to avoid a full replay on each start.
        """
        return _ROCKSDB_STATE_CONF | {
            _CHANGELOG_CHECKPOINTING_KEY: "true" if self.interval else "false"
        }

    def writer(
        self, stream_df: DataFrame, output_mode: str = "append"
    ) -> DataStreamWriter:
        """Return a writer with the output mode, checkpoint and trigger set. The caller configures the sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.folder)
            .trigger(**trigger)
        )

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` with each micro-batch, its batch ID and the query ID.

        The query ID is stored in the checkpoint, so a query that starts over from batch 0 gets a new one.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful queries. Re-enable it, since the batch's own jobs are stateless.
            spark = batch_df.sparkSession
            with scoped_settings(
                spark, {"spark.sql.adaptive.enabled": "true"}
            ), short_lived_stages(spark):
                batch_handler(
                    batch_df,
                    batch_id,
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                )

        return self.writer(stream_df, output_mode).foreachBatch(write_batch).start()


def ingest_workbook_stream(
    landing_dir: str,
    entries_df: DataFrame,
    mapping_df: DataFrame,
    tables: IngestTables,
    config: StreamConfig,
    accounts: AccountRange = PROFIT_AND_LOSS,
) -> StreamingQuery:
    """Poll a landing directory and ingest each entry once, in the first micro-batch that finds its file.

    Spark's file source skips empty files and some file names, so each batch runs a distributed lookup for the
    files of pending entries; no other file is listed or opened. Files must arrive atomically, e.g. by rename.
    No CSV copies are written, because the entry that owns a shared output path would depend on arrival order.
    """
    spark = entries_df.sparkSession

    def ingest_batch(_: DataFrame, batch_id: int, query_id: str) -> None:
        melt_result = melt_listed(
            stage(unfinished(entries_df, tables, batch_id, query_id)),
            WorkbookFiles(landing_dir),
        )
        available = MeltResult(
            melt_result.entries.filter("reason IS DISTINCT FROM 'missing_file'"),
            melt_result.values,
        )
        if not available.entries.isEmpty():
            load_batch(available, mapping_df, tables, accounts, batch_id, query_id)

    create_batch_table(spark.createDataFrame([], ENRICHED_SCHEMA), tables.ledger)
    return config.start(
        spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1), ingest_batch
    )


def enrich_ledger_stream(
    stream_df: DataFrame,
    mapping_df: DataFrame,
    table: str,
    config: StreamConfig,
    accounts: AccountRange = PROFIT_AND_LOSS,
) -> StreamingQuery:
    """Filter, categorize and append structured ledger rows."""
    return config.writer(enrich(stream_df, mapping_df, accounts)).toTable(table)


def deduplicate_record_stream(
    stream_df: DataFrame, table: str, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate records across all files and batches, and append them to the target table."""
    deduplicated_df = deduplicate_locally(
        stream_df.withColumn("cost", finite_or_null()).select(*RECORD_COLUMNS)
    ).dropDuplicates()
    with scoped_settings(stream_df.sparkSession, config.state_settings):
        return config.writer(deduplicated_df).toTable(table)


def upsert_latest_figures(
    stream_df: DataFrame,
    table: str,
    config: StreamConfig,
    consolidated: str = CONSOLIDATED,
) -> StreamingQuery:
    """Upsert the latest reported cost per company, account, date and metric into an `UpsertTable`.

    The table stores when each figure was received, so a late-arriving older row never overwrites a newer one.
    """
    key_columns = ("company_name", "account_number", "full_date", "metric")
    figures_df = (
        with_columns_no_pushdown(
            stream_df.filter(is_named_company(consolidated)),
            full_date=parse_date_strict(),
            cost=finite_or_null(),
        )
        .select(*key_columns, *DELIVERY_ORDER)
        .dropna()
    )
    target = UpsertTable(stream_df.sparkSession, table, key_columns, DELIVERY_ORDER)
    return config.start(
        figures_df,
        lambda batch_df, *_: target.upsert(
            get_latest_records(batch_df, key_columns, DELIVERY_ORDER)
        ),
    )


def monitor_consolidation(
    stream_df: DataFrame,
    table: str,
    config: StreamConfig,
    consolidated: str = CONSOLIDATED,
) -> StreamingQuery:
    """Maintain consolidation breaks per file and account. Use `read_open_breaks` to read them.

    Running totals are kept in the state store. Each batch upserts the changed totals that have both a
    consolidated and a subsidiary amount, and deletes the keys that reconcile.
    """
    target = UpsertTable(stream_df.sparkSession, table, _BREAK_KEY, shown="is_open")

    def upsert_breaks(changed_totals_df: DataFrame, *_: object) -> None:
        comparable_df = changed_totals_df.dropna(
            subset=["consolidated", "subsidiaries"]
        )
        target.upsert(
            comparable_df.select(
                *_BREAK_KEY, *break_report_columns(), is_break().alias("is_open")
            )
        )

    totals_df = sum_consolidation_sides(
        stream_df.filter("account_number IS NOT NULL"),
        *_BREAK_KEY,
        consolidated=consolidated,
    )
    with scoped_settings(stream_df.sparkSession, config.state_settings):
        return config.start(totals_df, upsert_breaks, "update")


def read_open_breaks(spark: SparkSession, table: str) -> DataFrame:
    """Read the unresolved breaks recorded by `monitor_consolidation`."""
    return refresh_and_read(spark, table).drop("is_open")


def count_quality_by_week(
    stream_df: DataFrame,
    table: str,
    config: StreamConfig,
    window_days: int = 7,
    due_days: int = DUE_DAYS,
) -> StreamingQuery:
    """Maintain data quality counts over sliding arrival-time windows that start daily at midnight.

    The state holds one row per day. Windows are rolled up from these to avoid aggregating each row per window.
    """
    conditions = {
        "n_rows": "true",
        "missing_accounts": "account_number IS NULL",
        "missing_companies": "company_name IS NULL",
        "missing_costs": "cost IS NULL",
        "negative_costs": "cost < 0",
        "bad_dates": "full_date IS NULL",
        "overdue_rows": f"datediff(arrival_day, full_date) > {due_days}",
    }
    daily_counts_df = (
        stream_df.withColumns(
            {
                "arrival_day": F.to_date("received_at"),
                "full_date": parse_date_strict(),
                "cost": finite_or_null(),
            }
        )
        .groupBy("arrival_day")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )

    def upsert_window_counts(batch_df: DataFrame, *_: object) -> None:
        window_counts_df = (
            batch_df.selectExpr(
                "*", f"explode(sequence(0, {window_days - 1})) AS days_back"
            )
            .groupBy(F.expr("date_sub(arrival_day, days_back) AS window_start"))
            .agg(*[F.sum(name).alias(name) for name in conditions])
        )
        UpsertTable(stream_df.sparkSession, table, ["window_start"]).upsert(
            window_counts_df
        )

    # Use few partitions: the state is bounded by the number of days, and each partition adds per-batch overhead.
    with scoped_settings(stream_df.sparkSession, {"spark.sql.shuffle.partitions": "2"}):
        return config.start(daily_counts_df, upsert_window_counts, "complete")


def maintain_star(
    stream_df: DataFrame, tables: StarTables, config: StreamConfig
) -> StreamingQuery:
    """Stream enriched rows into a new or existing keyed star schema, preserving assigned surrogate keys."""
    return config.start(
        stream_df,
        lambda batch_df, batch_id, query_id: refresh_star(
            batch_df, tables, batch_id, query_id
        ),
    )
