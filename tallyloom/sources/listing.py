"""Distributed file listing for directory trees of any size and shape."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sinks.scratch import stage_and_count
from tallyloom.sources.folders import Folder, TaskFileSystem

MAX_ENTRIES_PER_TASK = 5_000


def list_files(
    spark: SparkSession, folder: str, entries_per_walk: int = MAX_ENTRIES_PER_TASK
) -> DataFrame:
    """Return the relative full_path and size_bytes of every file under a folder, regardless of its name.

    No files are opened. After `entries_per_walk` entries, a task defers its unvisited folders to the next pass,
    which redistributes them across all tasks. Small trees take one pass; large subtrees are listed in parallel.
    """
    root = Folder(spark, folder)
    walk = partial(TaskFileSystem.walk, budget=entries_per_walk)
    pending_df = spark.sql("SELECT '' AS full_path")
    n_pending = 1
    file_dfs = []
    while n_pending:
        listing_df = root.visit(pending_df, walk, "full_path string, size_bytes bigint")
        listing_df, n_pending = stage_and_count(listing_df, "size_bytes IS NULL")
        file_dfs.append(listing_df.filter("size_bytes IS NOT NULL"))
        pending_df = listing_df.filter("size_bytes IS NULL").select("full_path")
    return reduce(DataFrame.union, file_dfs)
