"""Replicate and deduplicate rows while avoiding skew from large numbers of identical rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

# Maximum number of copies a task generates from one row at a time.
COPIES_PER_CHUNK = 100_000


def repeat_rows(
    df: DataFrame, count_col: str, piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`.

    Counts larger than `piece` are split into chunks and distributed across partitions. The input is scanned
    twice, so stage it if it is expensive to compute.
    """
    columns = [name for name in df.columns if name != count_col]
    chunks = (
        df.filter(f"{count_col} > {piece}")
        .selectExpr("*", f"explode(sequence(0L, {count_col} - 1, {piece}L)) AS _made")
        .repartition(get_shuffle_partitions(df.sparkSession), *columns, "_made")
        .selectExpr(*columns, f"least({count_col} - _made, {piece}) AS {count_col}")
    )
    unchunked = df.filter(f"{count_col} <= {piece}")
    copies = unchunked.unionByName(chunks).selectExpr(
        *columns, f"explode(array_repeat(true, int({count_col}))) AS _copy"
    )
    return copies.drop("_copy")


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle. Duplicates across batches remain.

    Batch `distinct` does this map-side deduplication automatically, but streaming `dropDuplicates` does not.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
