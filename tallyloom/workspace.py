"""Isolated workspace for a single job run against a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sinks.catalog import overwrite, refresh_and_read
from tallyloom.sinks.scratch import get_shared_folder, unique_name
from tallyloom.sources.tables import read_table

log = logging.getLogger(__name__)


class Workspace:
    """A per-run database and directory in shared storage. Runs are isolated and never modify their inputs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self.database = unique_name("tallyloom")
        self._root = f"{get_shared_folder(spark)}/{self.database}"
        location = f"{self._root}/tables".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{location}'")
        log.info("writing to database %s and folder %s", self.database, self._root)

    def table(self, name: str) -> str:
        """Return the qualified name of a workspace table."""
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        """Return the path of a workspace directory."""
        return f"{self._root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a workspace table."""
        return refresh_and_read(self._spark, self.table(name))

    def source(self, name: str, condition: str = "true") -> str:
        """Register an optionally filtered input table as a temp view, without copying it. Return the view name."""
        return self.view(
            read_table(self._spark, self._data_dir, name).filter(condition)
        )

    def view(self, df: DataFrame) -> str:
        """Register a DataFrame as a uniquely named temp view and return the view name."""
        view_name = unique_name("input")
        df.createTempView(view_name)
        return view_name

    def copy(self, name: str, copy_name: str) -> str:
        """Copy an input table for a job that modifies its target. Return the copy's qualified name."""
        overwrite(read_table(self._spark, self._data_dir, name), self.table(copy_name))
        return self.table(copy_name)
