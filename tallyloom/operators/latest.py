"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, breaking ties deterministically on the other columns.

    Implemented as an aggregate, so each task reduces its rows to one per key before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    # This aggregate is sort-based, and a leading hash resolves most comparisons without reading string keys.
    latest = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)
