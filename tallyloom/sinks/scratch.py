"""Shared scratch storage for intermediate results that are reused by multiple steps."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_application_folder(spark, f"file://{tempfile.gettempdir()}")


def unique_name(prefix: str) -> str:
    """Generate a folder, database or view name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the staging folder of the enclosing `short_lived_stages` block, or the application's default."""
    return _scoped_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )


def stage(rows: DataFrame, scratch: str | None = None, **options: object) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch storage and read it back.

    The staged copy survives executor loss, truncates the lineage, supports Parquet pruning and gives Spark
    a known size for broadcast decisions. It lasts as long as its scratch folder (see `get_scratch_folder`).
    `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{scratch or get_scratch_folder(spark)}/{unique_name('stage')}"
    rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_count(rows: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Stage a DataFrame and return it with the number of rows matching `condition`."""
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, F.expr(f"count_if({condition}) AS n_rows"))
    )
    return staged_df, observation.get["n_rows"]


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit, so it does not accumulate in long-running applications."""
    with Folder(spark, get_shared_folder(spark)).temporary() as folder:
        token = _scoped_folder.set(folder.path)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _get_application_folder(spark: SparkSession, parent_dir: str) -> str:
    cache_key = (spark.sparkContext.applicationId, parent_dir)
    if cache_key not in _application_folders:
        _application_folders.setdefault(
            cache_key, Folder(spark, parent_dir).new_temporary().path
        )
    return _application_folders[cache_key]
