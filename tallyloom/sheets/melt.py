"""Unpivot wide trial balances into a long-format ledger, processing all listed sheets in one job.

Each sheet has accounts in rows and companies in columns. Columns 0 and 1 hold the account number and name.
A metadata entry specifies the company, date and metric header rows for the remaining columns. Data rows
start after `data_start_row`.

Sheets are never collected onto a single node. Cells are aggregated by column and by row, and each value
cell is joined to both results, so even a single large sheet is distributed across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import cells as cell
from tallyloom.operators.joins import lookup
from tallyloom.sinks.scratch import stage
from tallyloom.sources.tables import RECORD_COLUMNS

SHEET_KEY = ("file_name", "sheet_name")
LAYOUT_ROWS = ("company_names_row", "date_row", "metric_row", "data_start_row")
FIRST_VALUE_COLUMN = 2

# Maps each header label to the metadata column that holds its row index.
_LABEL_ROWS = {
    "company_name": "company_names_row",
    "date_text": "date_row",
    "metric": "metric_row",
}


@dataclass(frozen=True)
class MeltResult:
    """The result of unpivoting a set of sheets.

    `entries` holds the metadata entries with a failure `reason`, which is null for valid entries.
    `values` holds the labelled value cells of valid entries; `cost` is null for non-numeric cells.
    """

    entries: DataFrame
    values: DataFrame

    @property
    def costs(self) -> DataFrame:
        """The value cells with a numeric cost."""
        return self.values.filter("cost IS NOT NULL")

    @property
    def ledger(self) -> DataFrame:
        """The structured ledger: one row per cost, unfiltered and unrounded."""
        return self.costs.select("entry_id", "file_name", *RECORD_COLUMNS)


def melt_sheets(
    entries: DataFrame,
    cells: DataFrame,
    join_keys: Sequence[str] = SHEET_KEY,
    staged: bool = False,
) -> MeltResult:
    """Unpivot the sheet for each metadata entry. A sheet listed twice is unpivoted twice.

    `join_keys` identifies a sheet in both inputs. Set `staged` when the result is used more than once.
    """
    columns_df = stage(extract_sheet_columns(entries, cells, join_keys))
    values_df = extract_value_cells(
        columns_df, extract_sheet_lines(cells, join_keys), cells, join_keys
    )
    entry_status_df = columns_df.filter("col_idx <=> leftmost").select(
        *entries.columns, "reason"
    )
    return MeltResult(entry_status_df, stage(values_df) if staged else values_df)


def extract_sheet_columns(
    entries: DataFrame, cells: DataFrame, join_keys: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Return one row per entry and populated sheet column, or one row with a null col_idx for a missing sheet.

    Each row has the entry's columns, the three header cells and `n_values`. Entry-level fields are `leftmost`
    (first column index), `width` (last value column index) and `reason`, the first failure that applies:

    - 'missing_sheet': the sheet has no cells.
    - 'bad_layout': a layout row index is null or out of range.
    - 'short_header': a value lies beyond the last column of the date or metric header.

    Header width is the maximum width of all rows up to and including the row below the header, so a wide
    title adds columns.
    """
    entry_cells_df = lookup(
        cells, entries.select("entry_id", *join_keys, *LAYOUT_ROWS), join_keys, "inner"
    )
    is_header = F.expr("row_idx IN (company_names_row, date_row, metric_row)")
    # Use header cells as grouping keys so the pass over all cells remains a plain hash aggregate.
    partial_agg_df = entry_cells_df.groupBy(
        "entry_id",
        "col_idx",
        *[F.expr(f"row_idx = {row} AS in_{row}") for row in _LABEL_ROWS.values()],
        F.when(is_header, cell.label()).alias("label"),
        F.when(is_header, cell.day()).alias("day"),
    ).agg(
        F.expr("min(row_idx) AS first_row"),
        F.expr("max(row_idx) AS last_row"),
        F.count_if(F.expr("row_idx > data_start_row") & cell.has_value()).alias(
            "n_values"
        ),
    )
    columns_df = partial_agg_df.groupBy("entry_id", "col_idx").agg(
        F.expr("min(first_row) AS first_row"),
        F.expr("max(last_row) AS last_row"),
        F.expr("sum(n_values) AS n_values"),
        *[
            F.expr(f"max(IF(in_{row}, struct(label, day), NULL)) AS {label}_cell")
            for label, row in _LABEL_ROWS.items()
        ],
    )
    return _with_failure_reason(entries.join(columns_df, "entry_id", "left"))


def _with_failure_reason(columns_df: DataFrame) -> DataFrame:
    # Each window partition holds one row per sheet column, regardless of the sheet's row count.
    entry_window = "OVER (PARTITION BY entry_id)"

    def build_width_expr(header_row: str) -> str:
        return f"max(IF(first_row - 1 <= {header_row}, col_idx, -1)) {entry_window}"

    is_valid_layout = " AND ".join(
        f"{row} BETWEEN 1 AND sheet_end" for row in LAYOUT_ROWS
    )
    is_unlabelled = f"n_values > 0 AND col_idx BETWEEN {FIRST_VALUE_COLUMN} AND width AND col_idx > labelled"
    return (
        columns_df.selectExpr(
            "*",
            f"max(last_row) {entry_window} AS sheet_end",
            f"min(col_idx) {entry_window} AS leftmost",
            f"{build_width_expr('company_names_row')} AS width",
            f"least({build_width_expr('date_row')}, {build_width_expr('metric_row')}) AS labelled",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN sheet_end IS NULL THEN 'missing_sheet'
                     WHEN ({is_valid_layout}) IS NOT TRUE THEN 'bad_layout'
                     WHEN bool_or({is_unlabelled}) {entry_window} THEN 'short_header' END AS reason""",
        )
        .drop("first_row", "last_row", "sheet_end", "labelled")
    )


def extract_sheet_lines(
    cells: DataFrame, key_columns: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Return account_number, account_name and is_total for each sheet row with a cell in column 0 or 1."""
    is_number_column = F.expr("col_idx = 0")
    is_name_column = F.expr("col_idx = 1")
    return (
        cells.filter("col_idx IN (0, 1)")
        .groupBy(*key_columns, "row_idx")
        .agg(
            F.max(F.when(is_number_column, cell.whole_number())).alias(
                "account_number"
            ),
            F.max(F.when(is_name_column, cell.label())).alias("account_name"),
            F.expr(
                "count_if(col_idx = 0 AND kind = 'str' AND startswith(v_str, 'Total')) > 0 AS is_total"
            ),
        )
    )


def extract_value_cells(
    columns_df: DataFrame,
    lines_df: DataFrame,
    cells: DataFrame,
    join_keys: Sequence[str] = SHEET_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the value cells of valid entries, joined to their column headers and account details.

    Missing-value markers are excluded. `carry` lists extra columns to pass through from `columns_df` or `lines_df`.
    """
    values_df = cells.filter(
        F.expr(f"col_idx >= {FIRST_VALUE_COLUMN}") & cell.has_value()
    ).select(
        *join_keys,
        "row_idx",
        "col_idx",
        cell.number().alias("cost"),
        "kind",
        cell.display_text().alias("raw_text"),
    )
    valid_columns_df = columns_df.filter("reason IS NULL AND col_idx <= width")
    data_cells_df = lookup(
        values_df, valid_columns_df, [*join_keys, "col_idx"], "inner"
    ).filter("row_idx > data_start_row")
    return lookup(data_cells_df, lines_df, [*join_keys, "row_idx"]).select(
        *(
            "entry_id",
            "file_name",
            "first_col_name",
            "row_idx",
            "col_idx",
            "account_number",
            "account_name",
        ),
        *_label_columns(),
        *("cost", "kind", "raw_text"),
        F.col("date_text_cell.day").alias("typed_date"),
        *carry,
    )


def melt_merged_headers(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Unpivot sheets whose company and date headers are merged across several columns.

    A merged range stores its text only in the first cell, so both header rows are forward-filled from
    left to right. A missing-value marker counts as a cell, so its null label is forward-filled too.
    """
    fill_window = Window.partitionBy("entry_id").orderBy("col_idx")
    merged_headers = ("company_name_cell", "date_text_cell")
    fill_exprs = {
        name: F.last(name, ignorenulls=True).over(fill_window)
        for name in merged_headers
    }
    fill_flags = [
        F.col(f"{name}.label").isNull() & fill_exprs[name]["label"].isNotNull()
        for name in merged_headers
    ]
    columns_df = (
        extract_sheet_columns(entries, cells)
        .filter(f"col_idx >= {FIRST_VALUE_COLUMN}")
        .withColumns({**fill_exprs, "was_filled": fill_flags[0] | fill_flags[1]})
    )
    values_df = extract_value_cells(
        stage(columns_df), extract_sheet_lines(cells), cells, carry=["was_filled"]
    )
    return values_df.filter("cost IS NOT NULL").select(
        "entry_id", "row_idx", "col_idx", *RECORD_COLUMNS, "was_filled"
    )


def extract_column_headers(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the header labels and value count of each value column, for entries with a valid layout.

    Empty columns within the header width are included.
    """
    column_window = Window.partitionBy("entry_id").orderBy("col_idx")
    column_ranges_df = (
        extract_sheet_columns(entries, cells)
        .filter("reason IS NULL OR reason = 'short_header'")
        .filter(f"col_idx BETWEEN {FIRST_VALUE_COLUMN} AND width")
        .select(
            "entry_id",
            F.struct("col_idx", *_label_columns(), "n_values").alias("used"),
            F.lag("col_idx", 1, FIRST_VALUE_COLUMN - 1)
            .over(column_window)
            .alias("previous"),
        )
    )
    return (
        column_ranges_df.selectExpr(
            "entry_id",
            "used",
            "explode(sequence(previous + 1, used.col_idx)) AS col_idx",
        )
        .withColumn("used", F.expr("IF(col_idx = used.col_idx, used, NULL)"))
        .selectExpr(
            "entry_id",
            "col_idx",
            *[f"used.{label}" for label in _LABEL_ROWS],
            "coalesce(used.n_values, 0) AS n_values",
        )
    )


def _label_columns() -> list[Column]:
    return [F.col(f"{label}_cell.label").alias(label) for label in _LABEL_ROWS]
