"""Incrementally load ledger rows into a keyed star schema, preserving the surrogate keys that reports use."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup
from tallyloom.session import run_concurrently
from tallyloom.sinks.catalog import append, append_batch, refresh_and_read
from tallyloom.sinks.scratch import short_lived_stages
from tallyloom.star.build import StarTables
from tallyloom.star.model import (
    DIMENSIONS,
    Dimension,
    build_keyed_fact,
    prepare_star_source,
)

_NATURAL_KEYS = [key for dimension in DIMENSIONS for key in dimension.keys]


def refresh_star(
    batch_df: DataFrame, tables: StarTables, batch_id: int, writer: str = "refresh"
) -> dict[str, int]:
    """Insert an enriched batch's new dimension members, then append its facts. Missing tables are created.

    Idempotent per `writer` and `batch_id`, so an interrupted refresh is safe to retry. Facts from the initial
    build and other writers are preserved. Return each dimension's maximum surrogate key before the refresh.
    """
    spark = batch_df.sparkSession
    source_df = prepare_star_source(batch_df)
    insert_tasks = {
        dim.name: partial(_insert_new_members, dim, source_df, tables.of(dim))
        for dim in DIMENSIONS
    }
    with short_lived_stages(spark):
        previous_max_ids = run_concurrently(spark, insert_tasks)
    append_batch(
        build_keyed_fact(source_df, tables.read_dimensions(spark)),
        tables.fact_ledger,
        batch_id,
        writer,
    )
    return previous_max_ids


def count_facts_per_member(
    spark: SparkSession, tables: StarTables, previous_max_ids: Mapping[str, int]
) -> DataFrame:
    """Count facts for every dimension member, flagging surrogate keys above `previous_max_ids` as new."""
    fact_df = refresh_and_read(spark, tables.fact_ledger)
    member_count_dfs = [
        dim_df.join(
            fact_df.groupBy(dimension.id).count(), dimension.id, "left"
        ).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.id} AS member_id",
            *dimension.keys,
            f"{dimension.id} > {previous_max_ids[dimension.name]} AS is_new",
            "coalesce(count, 0) AS n_facts",
        )
        for dimension, dim_df in tables.read_dimensions(spark).items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), member_count_dfs
    )
    return combined_df.select(
        "dimension", "member_id", *_NATURAL_KEYS, "is_new", "n_facts"
    )


def join_fact_to_dimensions(spark: SparkSession, tables: StarTables) -> DataFrame:
    """Join the surrogate-key fact table to its three dimensions to add their natural keys."""
    fact_df = refresh_and_read(spark, tables.fact_ledger)
    for dimension, dim_df in tables.read_dimensions(spark).items():
        fact_df = lookup(fact_df, dim_df, [dimension.id])
    return fact_df.select(
        *[dimension.id for dimension in DIMENSIONS], *_NATURAL_KEYS, "cost", "file_name"
    )


def _insert_new_members(dimension: Dimension, rows: DataFrame, table: str) -> int:
    new_members_df = dimension.members(rows)
    max_id = 0
    if rows.sparkSession.catalog.tableExists(table):
        existing_df = refresh_and_read(rows.sparkSession, table)
        new_members_df = lookup(
            new_members_df, existing_df, dimension.keys, "left_anti"
        )
        max_id = existing_df.agg(F.max(dimension.id)).first()[0] or 0
    append(dimension.numbered(new_members_df, after=max_id), table)
    return max_id
