"""Builders for small test tables, sheets and workbooks."""

import csv
import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import SCHEMAS

Grid = list[list[object]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema: str, rows: list[tuple | dict]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or an input table name. Columns missing from a dict row are null."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_ledger_row(**overrides: object) -> dict:
    """Build a structured or posted ledger row from valid defaults and the given overrides."""
    defaults = {
        "file_name": "january.xlsx",
        "account_number": 50000,
        "account_name": "Rent",
        "company_name": "North",
        "gl_category": "Premises",
        "date_text": "01/31/2024",
        "metric": "MTD",
        "cost": 10.0,
        "received_at": datetime(2024, 2, 5),
    }
    return defaults | overrides


def make_metadata_entry(
    entry_id: int, file_name: str | None, **overrides: object
) -> dict:
    """Build a metadata entry for a sheet with company, date, metric and block header in rows 1 to 4."""
    defaults = {
        "entry_id": entry_id,
        "file_path": "inbox",
        "file_name": file_name,
        "sheet_name": "Balances",
        "company_names_row": 1,
        "date_row": 2,
        "metric_row": 3,
        "data_start_row": 4,
        "first_col_name": "Account_number",
        "second_col_name": "Account_name",
        "output_csv": f"copies/{entry_id}.csv",
    }
    return defaults | overrides


def make_trial_balance(
    *data_rows: list[object], companies: tuple[str | None, ...] = ("North", "South")
) -> Grid:
    """Build a trial balance sheet in the default layout of `make_metadata_entry`."""
    width = len(companies)
    headers = [
        [None, None, *companies],
        [None, None, *["01/31/2024"] * width],
        [None, None, *["MTD"] * width],
    ]
    return [*headers, ["Account", "Name", *["Amount"] * width], *data_rows]


def make_cell_rows(file_name: str, sheet_name: str | None, grid: Grid) -> list[tuple]:
    return [
        (file_name, sheet_name, row_number, column_index, *_to_typed_cell(value))
        for row_number, row in enumerate(grid, start=1)
        for column_index, value in enumerate(row)
        if value is not None
    ]


def _to_typed_cell(value: object) -> tuple:
    if isinstance(value, bool):
        return "bool", "TRUE" if value else "FALSE", None, None
    if isinstance(value, datetime):
        return "date", None, None, value
    return (
        ("str", value, None, None)
        if isinstance(value, str)
        else ("num", None, float(value), None)
    )


def make_csv_bytes(grid: Grid, line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(grid)
    return buffer.getvalue().encode()


def make_xlsx_bytes(
    sheets: dict[str, Grid | str],
    strings: str = "",
    styles: str = "",
    properties: str = "",
) -> bytes:
    """Build an XLSX workbook. Each sheet is a grid or raw row XML; the other arguments are raw XML for those parts."""
    styles = styles or '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="sheet{n}"/>'
        for n, name in enumerate(sheets)
    )
    relationships = {f"sheet{n}": "worksheet" for n in range(len(sheets))} | {
        "texts": "sharedStrings",
        "looks": "styles",
    }
    parts = {
        "_rels/.rels": _relationships_xml({"xl/workbook": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/texts.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>',
        "xl/looks.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    for n, grid in enumerate(sheets.values()):
        rows_xml = (
            grid
            if isinstance(grid, str)
            else "".join(
                _row_xml(row_number, row) for row_number, row in enumerate(grid, 1)
            )
        )
        parts[f"xl/sheet{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _relationships_xml(rel_types: dict[str, str]) -> str:
    elements = [
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{name}.xml"/>'
        for name, rel_type in rel_types.items()
    ]
    return f"<Relationships>{''.join(elements)}</Relationships>"


def _row_xml(row_number: int, row: list[object]) -> str:
    cells = [
        _cell_xml(f"{chr(ord('A') + n)}{row_number}", value)
        for n, value in enumerate(row)
        if value is not None
    ]
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _cell_xml(address: str, value: object) -> str:
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
    if isinstance(value, datetime):
        return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'
