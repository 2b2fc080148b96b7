"""Resumable ingestion that recovers from any interruption without losing or duplicating rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.ingest import Sheets, enriched_rows, entry_status, melt_listed
from tallyloom.settings import PROFIT_AND_LOSS, AccountRange
from tallyloom.sinks.catalog import refresh_and_read
from tallyloom.sinks.logged import CommitLogTable
from tallyloom.sinks.scratch import short_lived_stages, stage
from tallyloom.sources.tables import conform_to_schema

log = logging.getLogger(__name__)


def resume_ingest(
    spark: SparkSession,
    metadata_table: str,
    sheets: Sheets,
    mapping_table: str,
    ledger_table: str,
    waves: int = 1,
    stop_after: int | None = None,
    accounts: AccountRange = PROFIT_AND_LOSS,
) -> list[int]:
    """Load pending entries in waves and return the row count of each committed wave.

    The ledger is a `CommitLogTable` keyed by entry_id, whose log stores each entry's status. Failed entries count
    as finished. Waves are batches of roughly equal size, each covering a contiguous range of entry ids. More waves
    mean less work lost on interruption, but each wave rescans the cell table. `stop_after` limits the number of
    waves loaded, leaving the rest for the next run.
    """
    target = CommitLogTable(spark, ledger_table, "entry_id")
    pending = conform_to_schema(
        refresh_and_read(spark, metadata_table), "sheet_metadata"
    )
    finished = target.finished()
    mapping = refresh_and_read(spark, mapping_table)
    committed_counts = []
    with short_lived_stages(spark):
        if finished is not None:
            pending = stage(pending.join(finished, "entry_id", "left_anti"))
        planned_waves = split_into_waves(pending, waves)
        for entries in planned_waves[:stop_after]:
            with short_lived_stages(spark):
                melt = melt_listed(entries, sheets)
                committed_counts.append(
                    target.load(
                        enriched_rows(melt, mapping, accounts),
                        entry_status(melt, accounts),
                    )
                )
    log.info(
        "loaded %d of %d waves into %s",
        len(committed_counts),
        len(planned_waves),
        ledger_table,
    )
    return committed_counts


def split_into_waves(entries: DataFrame, waves: int) -> list[DataFrame]:
    """Split entries into at most `waves` ascending entry_id ranges. Return an empty list for empty input."""
    quantiles = [wave / waves for wave in range(waves)]
    lower_bounds = entries.agg(F.percentile_approx("entry_id", quantiles)).first()[0]
    if lower_bounds is None:
        return []
    boundaries = sorted(set(lower_bounds[1:]))
    wave_index = sum(
        ((F.col("entry_id") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    return [entries.filter(wave_index == wave) for wave in range(len(boundaries) + 1)]
