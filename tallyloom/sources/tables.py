"""Input table schemas and readers. Each table is stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONTH_COLUMNS = tuple(f"m{month:02d}" for month in range(1, 13))

# Columns of a melted sheet record (one row per amount) and of the enriched ledger.
RECORD_COLUMNS = (
    "account_number",
    "account_name",
    "company_name",
    "date_text",
    "metric",
    "cost",
)
ENRICHED_COLUMNS = (
    "account_number",
    "company_name",
    "gl_category",
    "cost",
    "date_text",
    "file_name",
)

RECORD_SCHEMA = "account_number bigint, account_name string, company_name string, date_text string, metric string, cost double"
ENRICHED_SCHEMA = "account_number bigint, company_name string, gl_category string, cost double, date_text string, file_name string"
_FILE_SCHEMA = "full_path string, modified_at timestamp_ntz, file_bytes binary"
_ENTRY_SCHEMA = (
    "entry_id bigint, file_path string, file_name string, sheet_name string, company_names_row int, "
    "date_row int, metric_row int, data_start_row int, first_col_name string, second_col_name string, "
    "output_csv string"
)

SCHEMAS = {
    "workbook_files": _FILE_SCHEMA,
    "workbook_metadata": _ENTRY_SCHEMA,
    "drive_files": _FILE_SCHEMA,
    "drive_metadata": _ENTRY_SCHEMA,
    "sheet_cells": (
        "file_name string, sheet_name string, row_idx int, col_idx int, kind string, "
        "v_str string, v_num double, v_date timestamp_ntz"
    ),
    "sheet_metadata": _ENTRY_SCHEMA,
    "structured_ledger": f"file_name string, {RECORD_SCHEMA}, received_at timestamp_ntz",
    "posted_ledger": ENRICHED_SCHEMA,
    "gl_mapping": "account_no bigint, gl_name string, gl_category string",
    "mapping_files": "file_name string, csv_text string",
    "mapping_edits": (
        "edit_id bigint, account_no bigint, edit_kind string, gl_category string, "
        "merged_into bigint, effective_date date"
    ),
    "wide_budgets": (
        "company_name string, account_number bigint, account_name string, budget_year int, "
        + ", ".join(f"{month} double" for month in MONTH_COLUMNS)
    ),
    "company_tree": "company_name string, parent_name string, owned_share double",
    "company_currencies": "company_name string, local_currency string, group_currency string",
    "exchange_rates": "rate_id bigint, currency string, rate_month date, average_rate double, closing_rate double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a data directory, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the named table's schema. Values that cannot be cast become null."""
    return df.select(
        *[
            F.col(field.name).try_cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
    )
