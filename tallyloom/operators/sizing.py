"""Size partitions by row count for operations that hold roughly one in-memory entry per row."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyloom.session import scoped_settings, get_shuffle_partitions

ROWS_PER_TASK = 1_000_000

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to at least one task per `ROWS_PER_TASK` input rows.

    Spark partitions scans by size on disk and shuffles by a fixed partition count. A ledger row is about
    twenty times larger in a hash table or sort buffer than in Parquet, so such tasks can exceed their memory.
    This triggers a count of `rows`, which reads no columns for a stored table.
    """
    spark = rows.sparkSession
    n_tasks = rows.count() // ROWS_PER_TASK + 1
    current_settings = {
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
        _MIN_PARTITIONS_SETTING: int(
            spark.conf.get(_MIN_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        ),
    }
    with scoped_settings(
        spark,
        {
            key: str(n_tasks)
            for key, n_partitions in current_settings.items()
            if n_partitions < n_tasks
        },
    ):
        yield
