"""Expressions that parse spreadsheet cell values from the kind, v_str, v_num and v_date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.dates import DATE_PATTERN

# Strings that spreadsheet users and tools write to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_IS_TEXT = "v_str NOT IN ({})".format(
    ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
)
_IS_FINITE = "abs(v_num) < double('infinity')"
_DATE_TEXT = f"date_format(date(v_date), '{DATE_PATTERN}')"


def has_value() -> Column:
    """Check that the cell has a value of its kind. False for nulls, non-finite numbers and missing-value markers."""
    return F.expr(f"""CASE kind WHEN 'num' THEN {_IS_FINITE}
                      WHEN 'str' THEN {_IS_TEXT}
                      WHEN 'date' THEN v_date IS NOT NULL
                      WHEN 'bool' THEN v_str IS NOT NULL END IS TRUE""")


def number() -> Column:
    """Return the cell as a double if it is a finite number or a plain decimal string, otherwise null."""
    return F.expr(
        rf"""CASE WHEN kind = 'num' AND {_IS_FINITE} THEN v_num
                  WHEN kind = 'str' AND v_str RLIKE r'\A-?[0-9]++(\.[0-9]++)?\z' THEN double(v_str) END"""
    )


def whole_number() -> Column:
    """Return the cell as a bigint if it is an integer in range, otherwise null. Strings are parsed without rounding."""
    return F.expr(
        r"""CASE WHEN kind = 'num' AND v_num = rint(v_num) THEN try_cast(v_num AS bigint)
                 WHEN kind = 'str' AND v_str RLIKE r'\A-?[0-9]++(\.0++)?\z'
                 THEN try_cast(substring_index(v_str, '.', 1) AS bigint) END"""
    )


def label() -> Column:
    """Format the cell as a label: text unchanged, a date as MM/dd/yyyy, an integer as digits, otherwise null."""
    return F.expr(f"""CASE WHEN kind = 'str' AND {_IS_TEXT} THEN v_str
                 WHEN kind = 'date' THEN {_DATE_TEXT}
                 WHEN kind = 'num' AND v_num = rint(v_num) THEN string(try_cast(v_num AS decimal(38,0)))
            END""")


def day() -> Column:
    """Return the cell's date if it is date-typed in the workbook, otherwise null."""
    return F.expr("IF(kind = 'date', date(v_date), NULL)")


def display_text() -> Column:
    """Return the display text of a non-numeric cell."""
    return F.expr(f"IF(kind = 'date', {_DATE_TEXT}, v_str)")
