"""Staging of intermediate tables for corpus-scale jobs, where disk space is a tighter limit than run time."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.session import scoped_settings
from tallyloom.sinks.scratch import (
    get_scratch_folder,
    short_lived_stages,
    stage,
    unique_name,
)

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch exist between the JVM and Python, all of them off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(11 * 2**20),
}
# A row can be several megabytes, so the writer must check its buffer sizes often and keep row groups small.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 2,
}


def settle(rows: DataFrame, scratch: str | None = None, **options: object) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and clean up its shuffle files."""
    with scoped_settings(rows.sparkSession, _LOW_FOOTPRINT_SETTINGS):
        return stage(rows, scratch, **_WIDE_ROW_PARQUET_OPTIONS, **options)


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Like `settle`, but write a persistent table to a new path."""
    with scoped_settings(rows.sparkSession, _LOW_FOOTPRINT_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_totals(rows: DataFrame, *exprs: str) -> tuple[Any, ...]:
    """Return the materialized DataFrame followed by the sum of each expression, observed during the write."""
    observation = Observation()
    staged = settle(
        rows.observe(
            observation,
            *[F.expr(f"sum({expr}) AS total_{i}") for i, expr in enumerate(exprs)],
        )
    )
    return staged, *(observation.get[f"total_{i}"] or 0 for i in range(len(exprs)))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables staged in the block on exit. Yields a function to stage results that must outlive it."""
    stage_result = partial(settle, scratch=get_scratch_folder(spark))
    with short_lived_stages(spark):
        yield stage_result


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique output path in the shared scratch folder, valid for the lifetime of the application."""
    return f"{get_scratch_folder(spark)}/{unique_name(purpose)}"
