"""Period close pipeline: ingest sheets, profile the data and build the star schema."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.amounts import total_or_zero
from tallyloom.functions.names import is_consolidated
from tallyloom.plans.ingest import (
    IngestTables,
    Sheets,
    load_batch,
    load_melt,
    melt_listed,
    read_entries,
    unfinished,
)
from tallyloom.plans.resume import split_into_waves
from tallyloom.quality.profile import profile_ledger, store_profile
from tallyloom.session import run_concurrently
from tallyloom.settings import CONSOLIDATED, PROFIT_AND_LOSS, AccountRange
from tallyloom.sheets.copies import write_copies
from tallyloom.sinks.catalog import (
    append_batch,
    count_batches,
    create_batch_table,
    overwrite,
    refresh_and_read,
)
from tallyloom.sinks.scratch import short_lived_stages, stage
from tallyloom.sources.tables import ENRICHED_SCHEMA, RECORD_SCHEMA
from tallyloom.star.build import StarTables, build_star

log = logging.getLogger(__name__)

_WRITER = "close"


def close_period(
    spark: SparkSession,
    metadata_table: str,
    sheets: Sheets,
    mapping_table: str,
    ingest_tables: IngestTables,
    copies_dir: str,
    profile_table: str,
    star_tables: StarTables,
    accounts: AccountRange = PROFIT_AND_LOSS,
    consolidated: str = CONSOLIDATED,
) -> DataFrame:
    """Ingest the listed sheets, store their profile, rebuild the star schema and return its control totals.

    Failed entries are recorded in the status table and do not stop the close. Any other error is raised.
    """
    with short_lived_stages(spark):
        melt = melt_listed(read_entries(spark, metadata_table), sheets)
        load_melt(
            melt,
            refresh_and_read(spark, mapping_table),
            ingest_tables,
            copies_dir,
            accounts,
        )
        overwrite(profile_ledger(melt.ledger, consolidated), profile_table)
    build_star(spark, ingest_tables.ledger, star_tables)
    return control_totals(spark.table(star_tables.fact_ledger), consolidated)


def resume_close(
    spark: SparkSession,
    metadata_table: str,
    sheets: Sheets,
    mapping_table: str,
    ingest_tables: IngestTables,
    copies_dir: str,
    profile_table: str,
    star_tables: StarTables,
    accounts: AccountRange = PROFIT_AND_LOSS,
    consolidated: str = CONSOLIDATED,
    waves: int = 1,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run a `close_period` that can resume after any interruption, loading only entries with no status yet.

    The ingest tables must either not exist or have been written by `append_batch`. Entries are committed in
    waves, one batch per wave. Their melted rows are persisted to `<profile_table>_rows` so that the profile covers
    all runs. If `stop_after` is set, return None after at most that many waves, without building the profile or
    the star schema.
    """
    mapping = refresh_and_read(spark, mapping_table)
    melted_table = f"{profile_table}_rows"
    create_batch_table(spark.createDataFrame([], ENRICHED_SCHEMA), ingest_tables.ledger)
    create_batch_table(
        spark.createDataFrame(
            [], f"entry_id bigint, file_name string, {RECORD_SCHEMA}"
        ),
        melted_table,
    )
    first_batch_id = count_batches(spark, ingest_tables.status, _WRITER)
    with short_lived_stages(spark):
        pending = stage(
            unfinished(
                read_entries(spark, metadata_table),
                ingest_tables,
                first_batch_id,
                _WRITER,
            )
        )
        for batch_id, entries in enumerate(
            split_into_waves(pending, waves)[:stop_after], start=first_batch_id
        ):
            with short_lived_stages(spark):
                melt = melt_listed(entries, sheets)
                append_melted_rows = partial(
                    append_batch, melt.ledger, melted_table, batch_id, _WRITER
                )
                run_concurrently(
                    spark,
                    {
                        "copies": partial(write_copies, melt, copies_dir),
                        "rows": append_melted_rows,
                    },
                )
                load_batch(melt, mapping, ingest_tables, accounts, batch_id, _WRITER)
    if stop_after is not None:
        log.info(
            "the close stops after at most %d waves; run it again to finish", stop_after
        )
        return None
    store_profile(spark, melted_table, profile_table, consolidated)
    build_star(spark, ingest_tables.ledger, star_tables)
    return control_totals(spark.table(star_tables.fact_ledger), consolidated)


def control_totals(fact_df: DataFrame, consolidated: str = CONSOLIDATED) -> DataFrame:
    """Return the row count, consolidated total and company total by year, quarter and GL category."""
    is_consolidated_row = is_consolidated(consolidated)
    grouped = fact_df.groupBy(
        F.expr("year(full_date) AS year"),
        F.expr("quarter(full_date) AS quarter"),
        "gl_category",
    )
    return grouped.agg(
        F.expr("count(*) AS n_rows"),
        total_or_zero(F.when(is_consolidated_row, F.col("cost"))).alias(
            "consolidated_total"
        ),
        total_or_zero(F.when(~is_consolidated_row, F.col("cost"))).alias(
            "company_total"
        ),
    )
