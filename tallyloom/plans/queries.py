"""Entry points that run the end-to-end pipelines against a data directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.amounts import cents, total
from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_sequential_ids
from tallyloom.plans.close import close_period, resume_close
from tallyloom.plans.preview import profile_listed_sheets
from tallyloom.plans.resume import resume_ingest
from tallyloom.session import run_concurrently
from tallyloom.sheets.melt import melt_sheets
from tallyloom.sinks.catalog import append, append_batch, overwrite
from tallyloom.sinks.scratch import short_lived_stages
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.star.build import StarTables
from tallyloom.workspace import Workspace

_SHEET_INPUTS = ("sheet_metadata", "sheet_cells", "gl_mapping")
# Maps each workbook source to its file archive table and sheet metadata table.
_ARCHIVES = {
    "landing": ("workbook_files", "workbook_metadata"),
    "drive": ("drive_files", "drive_metadata"),
}


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery and idempotency: stop ingestion after the first wave, resume it, then rerun it.

    Return the row counts and total amount for each entry in the final table.
    """
    workspace = Workspace(spark, data_dir)
    run_ingest = partial(
        resume_ingest,
        spark,
        *map(workspace.source, _SHEET_INPUTS),
        workspace.table("enriched_ledger")
    )
    if not run_ingest(waves=2, stop_after=1):
        return spark.createDataFrame(
            [],
            "entry_id bigint, file_name string, n_rows bigint, n_uncategorized bigint, total decimal(28,2)",
        )
    run_ingest()
    run_ingest()
    return (
        workspace.read("enriched_ledger")
        .groupBy("entry_id", "file_name")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(gl_category IS NULL) AS n_uncategorized"),
            total(cents()).alias("total"),
        )
    )


def _with_source(df: DataFrame, entries: DataFrame) -> DataFrame:
    joined = lookup(df, entries.select("entry_id", "source", "listed_as"), ["entry_id"])
    return joined.selectExpr(
        "source", "listed_as AS entry_id", *df.drop("entry_id").columns
    )
