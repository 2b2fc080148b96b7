"""Run the streaming jobs by replaying a data directory's tables, stopping and restarting between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from tallyloom.sources.tables import ENRICHED_COLUMNS, read_table, read_tables
from tallyloom.star.build import StarTables
from tallyloom.star.refresh import join_fact_to_dimensions
from tallyloom.streaming import jobs
from tallyloom.workspace import Workspace


def _create_stream_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, str, jobs.StreamConfig]:
    workspace = Workspace(spark, data_dir)
    return (
        workspace,
        workspace.folder("inbox"),
        jobs.StreamConfig(workspace.folder("progress")),
    )
