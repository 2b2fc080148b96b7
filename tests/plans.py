"""Helpers for inspecting the physical plans and task counts of Spark jobs."""

import io
import re
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession


def capture_write_plans(job: Callable[[], object]) -> list[str]:
    """Run the job and return the physical plan of each Parquet write, with expression IDs removed."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        with redirect_stdout(io.StringIO()) as output:
            writer._df.explain()
        plans.append(re.sub(r"#\d+L?", "", output.getvalue()))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        job()
    return plans


def get_max_stage_tasks(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the maximum number of tasks in any of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )
