"""Tests that workbook parsing is distributed across Spark tasks."""

from pyspark import TaskContext

from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.folders import Folder


def test_distinct_paths_are_distributed_across_all_partitions(spark, tmp_path):
    paths_df = spark.range(400).selectExpr("string(id % 200) AS path").distinct()
    partition_ids = (
        Folder(spark, tmp_path)
        .visit(paths_df, lambda *_: [(TaskContext.get().partitionId(),)], "task int")
        .collect()
    )
    assert len(partition_ids) == 200 and len(
        set(partition_ids)
    ) == get_shuffle_partitions(spark)
