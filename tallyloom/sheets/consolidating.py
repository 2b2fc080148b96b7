"""Pivot posted files back into consolidating sheets, with categories as rows and companies as columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.amounts import cents, total
from tallyloom.functions.files import csv_field, stored_path
from tallyloom.functions.names import is_named_company
from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_sequential_ids
from tallyloom.settings import CONSOLIDATED
from tallyloom.sinks.files import write_files
from tallyloom.sinks.scratch import stage

COLUMNS_PER_CHUNK = 1024


def build_consolidating_cells(
    ledger_df: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Build one sheet per file as one row per populated cell, with a recomputed consolidated column last.

    Categories start at row 2 and companies at column 1, both sorted in ascending order.
    """
    company_totals_df = stage(
        ledger_df.filter(is_named_company(consolidated))
        .groupBy("file_name", "gl_category", "company_name")
        .agg(total(cents()).alias("amount"))
    )
    consolidated_totals_df = company_totals_df.groupBy("file_name", "gl_category").agg(
        total("amount").alias("amount")
    )
    cells_df = company_totals_df.unionByName(
        consolidated_totals_df.withColumn("company_name", F.lit(consolidated))
    )

    labels_df = cells_df.unpivot(
        "file_name", ["gl_category", "company_name"], "axis", "label"
    ).distinct()
    is_consolidated_label = (F.col("axis") == "company_name") & (
        F.col("label") == consolidated
    )
    positions_df = with_sequential_ids(
        labels_df,
        [is_consolidated_label, "label"],
        "place",
        within=["file_name", "axis"],
    )
    row_index_df = positions_df.filter("axis = 'gl_category'").selectExpr(
        "file_name", "label AS gl_category", "int(place + 1) AS row_idx"
    )
    col_index_df = positions_df.filter("axis = 'company_name'").selectExpr(
        "file_name", "label AS company_name", "int(place) AS col_idx"
    )
    indexed_cells_df = lookup(
        lookup(cells_df, row_index_df, ["file_name", "gl_category"]),
        col_index_df,
        ["file_name", "company_name"],
    )
    return indexed_cells_df.select(
        "file_name", "row_idx", "col_idx", "gl_category", "company_name", "amount"
    )


def write_consolidating_sheets(
    cells_df: DataFrame, folder: str, columns_per_chunk: int = COLUMNS_PER_CHUNK
) -> int:
    """Write `build_consolidating_cells` output as one `<file_name>.csv` per file and return the file count.

    Lines are preformatted in chunks of bounded width, so the task writing a sheet only has to stream them out.
    """
    # Each cell emits its amount, column header and row label; collect_set deduplicates the headers and labels.
    fields_df = cells_df.select(
        "file_name",
        F.stack(
            F.lit(3),
            *("row_idx", "col_idx", F.expr("coalesce(string(amount), '')")),
            *(F.lit(1), "col_idx", csv_field("company_name")),
            *("row_idx", F.lit(0), csv_field("gl_category")),
        ).alias("row_idx", "col_idx", "text"),
    )
    prepend_delimiters_sql = "(field, n) -> repeat(',', field.col_idx - fields[greatest(n - 1, 0)].col_idx) || field.text"
    segments_df = (
        fields_df.groupBy(
            "file_name", "row_idx", F.expr(f"col_idx DIV {columns_per_chunk}")
        )
        .agg(
            F.expr("sort_array(collect_set(struct(col_idx, text))) AS fields"),
            F.expr("min(col_idx) AS first_col"),
            F.expr("max(col_idx) AS last_col"),
        )
        .withColumn(
            "text",
            F.expr(f"array_join(transform(fields, {prepend_delimiters_sql}), '')"),
        )
    )
    row_window = Window.partitionBy("file_name", "row_idx").orderBy("first_col")
    leading_delimiters = F.repeat(
        F.lit(","), F.col("first_col") - F.lag("last_col", 1, 0).over(row_window)
    )
    line_terminator = F.when(
        F.lead("first_col").over(row_window).isNull(), "\n"
    ).otherwise("")
    chunks_df = segments_df.withColumns(
        {
            "path": stored_path(F.concat("file_name", F.lit(".csv"))),
            "chunk": F.concat(leading_delimiters, "text", line_terminator),
        }
    )
    return write_files(chunks_df, folder, order=["row_idx", "first_col"])
