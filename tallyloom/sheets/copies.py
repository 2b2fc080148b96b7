"""Read and write CSV copies of melted sheets at the paths given in their metadata entries.

Each copy is a directory of part files, each with a header. A part file holds one range of sheet rows, so most
sheets have a single part file while very large sheets are written by many tasks in parallel.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.files import csv_field, listed_path, stored_path
from tallyloom.operators.joins import lookup
from tallyloom.operators.latest import get_latest_records
from tallyloom.session import pickle_module_by_value
from tallyloom.sheets.melt import MeltResult
from tallyloom.sinks.files import write_files
from tallyloom.sinks.scratch import stage
from tallyloom.sources.folders import Folder, TaskFileSystem
from tallyloom.sources.grids import csv_records
from tallyloom.sources.listing import list_files
from tallyloom.sources.tables import RECORD_SCHEMA

pickle_module_by_value(__name__)

SHEET_ROWS_PER_PART = 10_000

_PART_FILE_PATTERN = r"/part-[0-9]+\.csv\z"


def write_copies(
    melt: MeltResult, folder: str, rows_per_part: int = SHEET_ROWS_PER_PART
) -> int:
    """Write each melted entry's unfiltered ledger to its output_csv under `folder` and return the file count.

    If entries share a path, the highest entry_id is used. Existing files are overwritten, never deleted, and
    an output that is already a regular file remains a single file. In an output directory, all other CSV files
    are reduced to the header and non-CSV files are truncated, regardless of what wrote them. Subdirectories
    are treated as separate outputs and left untouched.
    """
    target = Folder(melt.values.sparkSession, folder)
    outputs_df = stage(_resolve_outputs(melt))
    existing_files_df = outputs_df.selectExpr("output", "output AS path").limit(0)
    if target.exists():
        existing_files_df = stage(
            target.visit(
                outputs_df.select("output"),
                _list_output_files,
                "output string, path string",
            )
        )
    plain_files_df = existing_files_df.filter("path = output").selectExpr(
        "output", "true AS is_plain_file"
    )
    outputs_df = outputs_df.join(plain_files_df, "output", "left")

    text_fields = [
        csv_field(name)
        for name in ("account_name", "company_name", "date_text", "metric")
    ]
    records_df = lookup(melt.costs, outputs_df, ["entry_id"], "inner").select(
        _part_path(f"row_idx DIV {rows_per_part}"),
        *("header", "row_idx", "col_idx"),
        _csv_line(
            F.expr("coalesce(string(account_number), '')"),
            *text_fields,
            F.expr("string(cost)"),
        ).alias("chunk"),
    )
    stale_files_df = existing_files_df.join(
        plain_files_df.selectExpr("output AS path"), "path", "left_anti"
    ).join(outputs_df, "output")
    placeholders_df = outputs_df.select(_part_path("0"), "header").union(
        stale_files_df.selectExpr(
            "path", "IF(endswith(lower(path), '.csv'), header, '')"
        )
    )
    chunks_df = records_df.unionByName(
        placeholders_df.withColumn("chunk", F.lit("")), allowMissingColumns=True
    )
    return write_files(
        chunks_df, folder, order=["row_idx", "col_idx"], header=F.col("header")
    )


def read_csv_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV copies under `folder`, tagging each record with its output_csv."""
    paths_df = list_files(spark, folder).select("full_path")
    records_df = Folder(spark, folder).visit(
        paths_df, _read_data_records, "path string, fields array<string>"
    )
    typed_columns = [
        F.nullif(F.get("fields", index), F.lit(""))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(StructType.fromDDL(RECORD_SCHEMA))
    ]
    return records_df.select(
        listed_path(F.regexp_replace("path", _PART_FILE_PATTERN, "")).alias(
            "output_csv"
        ),
        *typed_columns,
    )


def _resolve_outputs(melt: MeltResult) -> DataFrame:
    """Deduplicate valid entries by `output` path, keeping the highest entry_id and its CSV header."""
    header_fields = (
        csv_field("first_col_name"),
        csv_field("second_col_name"),
        F.lit("Company_name,Date,Metric,Cost"),
    )
    candidates_df = melt.entries.filter(
        "reason IS NULL AND output_csv IS NOT NULL"
    ).select(
        stored_path(F.col("output_csv")).alias("output"),
        "entry_id",
        _csv_line(*header_fields).alias("header"),
    )
    return get_latest_records(candidates_df, ["output"], ["entry_id"])


def _csv_line(*fields: Column) -> Column:
    return F.concat(F.concat_ws(",", *fields), F.lit("\n"))


def _part_path(index_expr: str) -> Column:
    padded_index = (
        f"lpad(string({index_expr}), greatest(5, length(string({index_expr}))), '0')"
    )
    return F.expr(
        f"IF(is_plain_file, output, concat(output, '/part-', {padded_index}, '.csv')) AS path"
    )


def _list_output_files(files: TaskFileSystem, output: str) -> Iterator[tuple[str, str]]:
    size = files.size(output)
    listing = files.children(output) if size is None else [(output, size)]
    return ((output, path) for path, size in listing if size is not None)


def _read_data_records(
    files: TaskFileSystem, path: str
) -> Iterator[tuple[str, list[str]]]:
    with files.open(path) as stream:
        yield from ((path, fields) for fields in islice(csv_records(stream), 1, None))
