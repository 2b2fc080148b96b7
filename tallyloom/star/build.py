"""Rebuild the star schema from the enriched ledger. Surrogate keys are contiguous but not stable across builds."""

import logging
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import ControlTotalError
from tallyloom.functions.dates import LEDGER_DATES, DateRule
from tallyloom.session import run_concurrently
from tallyloom.sinks.catalog import (
    BATCH_PARTITION,
    with_batch_columns,
    overwrite,
    refresh_and_read,
)
from tallyloom.sinks.scratch import short_lived_stages
from tallyloom.star.model import (
    DIMENSIONS,
    Dimension,
    build_keyed_fact,
    build_ledger_fact,
    prepare_star_source,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarTables:
    """Names of the four tables in a star schema."""

    dim_account: str
    dim_company: str
    dim_date: str
    fact_ledger: str

    @classmethod
    def in_database(cls, database: str, suffix: str = "") -> "StarTables":
        """Return the default table names, qualified by `database` and with an optional suffix."""
        return cls(*(f"{database}.{field.name}{suffix}" for field in fields(cls)))

    def of(self, dimension: Dimension) -> str:
        return getattr(self, dimension.table)

    def read_dimensions(self, spark: SparkSession) -> dict[Dimension, DataFrame]:
        return {
            dimension: refresh_and_read(spark, self.of(dimension))
            for dimension in DIMENSIONS
        }


def write_dimension(dimension: Dimension, rows: DataFrame, table: str) -> int:
    """Overwrite a dimension table and its schema from `prepare_star_source` output. Return the member count."""
    with short_lived_stages(rows.sparkSession):
        return overwrite(dimension.build(rows), table)


def write_dimensions(rows: DataFrame, tables: StarTables) -> dict[str, int]:
    """Overwrite all three dimension tables concurrently and return their member counts."""
    write_tasks = {
        dim.table: partial(write_dimension, dim, rows, tables.of(dim))
        for dim in DIMENSIONS
    }
    return run_concurrently(rows.sparkSession, write_tasks)


def build_star(
    spark: SparkSession,
    source_table: str,
    tables: StarTables,
    date_rule: DateRule = LEDGER_DATES,
) -> dict[str, int]:
    """Overwrite the dimension and fact tables. Return row counts for the source and all four tables.

    The source is sorted and staged before any table is written, and the dimensions are derived from that
    snapshot. This keeps the tables consistent, and an invalid date fails the build with the old tables intact.
    """
    source_df = refresh_and_read(spark, source_table)
    with short_lived_stages(spark):
        fact_df = build_ledger_fact(prepare_star_source(source_df, date_rule))
        counts = run_concurrently(
            spark,
            {
                "n_source": source_df.count,
                "n_members": partial(write_dimensions, fact_df, tables),
                "n_facts": partial(overwrite, fact_df, tables.fact_ledger),
            },
        )
    return _validate_row_counts(**counts)


def build_keyed_star(
    spark: SparkSession, source_table: str, tables: StarTables
) -> dict[str, int]:
    """Like `build_star`, but the fact table uses surrogate keys and supports incremental and streaming appends."""
    source_df = prepare_star_source(refresh_and_read(spark, source_table))
    counts = run_concurrently(
        spark,
        {
            "n_source": source_df.count,
            "n_members": partial(write_dimensions, source_df, tables),
        },
    )
    fact_df = with_batch_columns(
        build_keyed_fact(source_df, tables.read_dimensions(spark)), 0, writer="build"
    )
    return _validate_row_counts(
        **counts, n_facts=overwrite(fact_df, tables.fact_ledger, BATCH_PARTITION)
    )


def _validate_row_counts(
    n_source: int, n_members: dict[str, int], n_facts: int
) -> dict[str, int]:
    if n_facts != n_source:
        raise ControlTotalError(
            f"the fact has {n_facts} rows, but its source has {n_source}"
        )
    counts = {"source": n_source, **n_members, "fact_ledger": n_facts}
    log.info("star built: %s", counts)
    return counts
