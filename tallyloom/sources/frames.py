"""Load small ledgers prepared by analysts in pandas."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import DATE_PATTERN
from tallyloom.sources.tables import RECORD_COLUMNS


def from_pandas(spark: SparkSession, pdf: pd.DataFrame, file_name: str) -> DataFrame:
    """Convert a pandas DataFrame to a structured ledger.

    The input columns must be account, name, company, date, metric and cost, in that order.
    Missing values become null, never NaN or the string 'nan'. Non-integer accounts, such as 'Total',
    and non-numeric costs also become null.
    """
    records_pdf = pdf.set_axis(RECORD_COLUMNS, axis="columns")
    account_numbers = pd.to_numeric(records_pdf["account_number"], errors="coerce")
    dates = records_pdf["date_text"].map(
        lambda value: value if hasattr(value, "toordinal") else None
    )
    columns = {
        "account_number": account_numbers.where(account_numbers % 1 == 0).astype(
            "Int64"
        ),
        **{name: records_pdf[name].astype("string") for name in RECORD_COLUMNS[1:5]},
        "cost": pd.to_numeric(records_pdf["cost"], errors="coerce").astype("float64"),
    }
    arrays = {
        name: pa.array(values, from_pandas=True) for name, values in columns.items()
    }
    arrays["day"] = pa.array(
        pd.to_datetime(dates).dt.date.astype(object), pa.date32(), from_pandas=True
    )
    return (
        spark.createDataFrame(pa.table(arrays))
        .withColumn(
            "date_text", F.coalesce(F.date_format("day", DATE_PATTERN), "date_text")
        )
        .select(F.lit(file_name).alias("file_name"), *RECORD_COLUMNS)
    )
