"""Add expensive derived columns to large DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown on them. The new columns come last.

    Spark inlines a projected expression into every filter that uses it, so a date would be parsed again for
    each filter. It does not inline a generator's output, and still pushes other filters down to the scan.
    """
    generated = F.inline(
        F.array(
            F.struct(*[value.alias(f"_new_{name}") for name, value in columns.items()])
        )
    )
    passthrough_cols = [name for name in df.columns if name.lower() not in columns]
    return df.select(*passthrough_cols, generated).toDF(*passthrough_cols, *columns)
