"""Filters and normalization for company, account and category names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyloom.session import pickle_module_by_value
from tallyloom.settings import CONSOLIDATED

pickle_module_by_value(__name__)


def is_consolidated(consolidated: str = CONSOLIDATED) -> Column:
    """Return whether a row is a consolidated total. False when company_name is null."""
    return F.col("company_name").eqNullSafe(consolidated)


def is_named_company(consolidated: str = CONSOLIDATED) -> Column:
    """Return a filter for individual companies, excluding consolidated totals and null company names."""
    return F.col("company_name") != consolidated


def normalize_name(column: str) -> Column:
    """Normalize a name for comparison: apply NFC, lowercase, collapse whitespace and trim.

    Spark has no Unicode normalization, so this uses a Python UDF. Apply it to distinct names, not every row.
    """
    normalized = F.arrow_udf(_to_nfc_lowercase, StringType())(column)
    return F.trim(F.regexp_replace(normalized, r"\s+", " "))


def _to_nfc_lowercase(names: pa.Array) -> pa.Array:
    lowercased = [
        name and unicodedata.normalize("NFC", name).lower()
        for name in names.to_pylist()
    ]
    return pa.array(lowercased, pa.string())
