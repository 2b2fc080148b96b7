"""Entry points for running the sheet jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from tallyloom.sheets.consolidating import (
    build_consolidating_cells,
    write_consolidating_sheets,
)
from tallyloom.sheets.copies import read_csv_copies, write_copies
from tallyloom.sheets.melt import (
    extract_column_headers,
    melt_merged_headers,
    melt_sheets,
)
from tallyloom.sheets.wide import unpivot_to_ledger
from tallyloom.sinks.catalog import overwrite
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.workspace import Workspace


def _load_listed_sheets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the metadata entries and cells of the pre-decoded sheets."""
    return read_tables(spark, data_dir, "sheet_metadata", "sheet_cells")


def grid_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every listed sheet into structured ledger rows."""
    return melt_sheets(*_load_listed_sheets(spark, data_dir)).ledger


def grid_melt_merged_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every listed sheet, forward-filling merged company and date headers."""
    return melt_merged_headers(*_load_listed_sheets(spark, data_dir))


def grid_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company, date and metric headers of each value column."""
    return extract_column_headers(*_load_listed_sheets(spark, data_dir))


def unpivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide budgets into structured ledger rows."""
    return unpivot_to_ledger(read_table(spark, data_dir, "wide_budgets"))


def structured_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each unpivoted sheet to CSV and return the rows read back from those files."""
    output_dir = Workspace(spark, data_dir).folder("copies")
    write_copies(
        melt_sheets(*_load_listed_sheets(spark, data_dir), staged=True), output_dir
    )
    return read_csv_copies(spark, output_dir)


def consolidating_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each posted file as a wide CSV by category and return the exported cells."""
    workspace = Workspace(spark, data_dir)
    overwrite(
        build_consolidating_cells(read_table(spark, data_dir, "posted_ledger")),
        workspace.table("cells"),
    )
    write_consolidating_sheets(workspace.read("cells"), workspace.folder("sheets"))
    return workspace.read("cells")
