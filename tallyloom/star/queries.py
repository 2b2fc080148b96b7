"""Entry points that run the star schema jobs against a data directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.ledger.loads import append_ledger
from tallyloom.mapping.enrich import enrich
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.star.build import (
    StarTables,
    build_keyed_star,
    build_star,
    write_dimension,
)
from tallyloom.star.model import (
    ACCOUNT,
    COMPANY,
    DATE,
    Dimension,
    compute_join_coverage,
    prepare_star_source,
)
from tallyloom.star.publish import PublishedStar
from tallyloom.star.refresh import count_facts_per_member, refresh_star
from tallyloom.workspace import Workspace


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full star schema from the posted ledger and return the fact table."""
    workspace = Workspace(spark, data_dir)
    build_star(
        spark,
        workspace.source("posted_ledger"),
        StarTables.in_database(workspace.database),
    )
    return workspace.read("fact_ledger")


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account dimension: one member per account and category."""
    return _rebuild_dimension(ACCOUNT, spark, data_dir)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the company dimension: one member per distinct name, without normalization."""
    return _rebuild_dimension(COMPANY, spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension: one member per distinct date in the ledger."""
    return _rebuild_dimension(DATE, spark, data_dir)


def fact_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema with a surrogate-key fact table and return that table."""
    workspace = Workspace(spark, data_dir)
    build_keyed_star(
        spark,
        workspace.source("posted_ledger"),
        StarTables.in_database(workspace.database),
    )
    return workspace.read("fact_ledger").select(
        "account_id", "company_id", "date_id", "cost", "file_name"
    )


def fact_dim_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posted rows that match each dimension in an equi-join on natural keys."""
    return compute_join_coverage(
        prepare_star_source(read_table(spark, data_dir, "posted_ledger"))
    )


def star_refresh_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the structured ledger into the posted ledger's star schema and return the dimension members."""
    workspace = Workspace(spark, data_dir)
    tables = StarTables.in_database(workspace.database)
    build_keyed_star(spark, workspace.source("posted_ledger"), tables)
    batch_df = enrich(*read_tables(spark, data_dir, "structured_ledger", "gl_mapping"))
    return count_facts_per_member(
        spark, tables, refresh_star(batch_df, tables, batch_id=1)
    )


def star_rebuild_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: publish, append rows, interrupt the rebuild before the fact write, then restart it.

    Return the row counts visible to readers during the interruption and after the restart.
    """
    workspace = Workspace(spark, data_dir)
    source_table = workspace.copy("posted_ledger", "enriched_ledger")
    star = PublishedStar(spark, workspace.database)
    star.rebuild(source_table)
    append_ledger(
        *read_tables(spark, data_dir, "structured_ledger", "gl_mapping"), source_table
    )

    next(star.rebuild_steps(source_table))
    counts_by_stage = {"stopped": star.row_counts()}
    star.rebuild(source_table)
    counts_by_stage["restarted"] = star.row_counts()

    records = [
        {"stage": stage, "table_name": table, "n_rows": n_rows}
        for stage, counts in counts_by_stage.items()
        for table, n_rows in counts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def _rebuild_dimension(
    dimension: Dimension, spark: SparkSession, data_dir: str
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    source_df = prepare_star_source(read_table(spark, data_dir, "posted_ledger"))
    write_dimension(dimension, source_df, workspace.table(dimension.table))
    return workspace.read(dimension.table)
