"""Dimension and fact definitions for the star schema. This module does not write tables.

Null is a valid member of every dimension, and names that differ only in case or whitespace are distinct members.
The fact table includes consolidated rows, so summing across all companies double-counts amounts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tallyloom.functions.amounts import cents
from tallyloom.functions.dates import LEDGER_DATES, DateRule
from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_sequential_ids


@dataclass(frozen=True)
class Dimension:
    """A dimension defined by its natural `keys` and SQL expressions for its derived `attributes`."""

    name: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    def members(self, df: DataFrame) -> DataFrame:
        """Return the distinct natural keys in `prepare_star_source` output."""
        return df.select(*self.keys).distinct()

    def numbered(self, members_df: DataFrame, after: int = 0) -> DataFrame:
        """Build dimension rows with contiguous surrogate keys from `after + 1`, in natural key order, nulls first."""
        ranked_df = with_sequential_ids(members_df, self.keys, self.id)
        return ranked_df.selectExpr(
            *self.keys, *self.attributes, f"{self.id} + {after} AS {self.id}"
        )

    def build(self, df: DataFrame) -> DataFrame:
        """Build the full dimension from `prepare_star_source` output, with surrogate keys 1..n."""
        return self.numbered(self.members(df))


ACCOUNT = Dimension("account", ("account_number", "gl_category"))
COMPANY = Dimension("company", ("company_name",))
DATE = Dimension(
    "date",
    ("full_date",),
    tuple(
        f"{part}(full_date) AS {part}" for part in ("year", "quarter", "month", "day")
    ),
)
DIMENSIONS = (ACCOUNT, COMPANY, DATE)


def prepare_star_source(
    ledger_df: DataFrame, date_rule: DateRule = LEDGER_DATES
) -> DataFrame:
    """Add `full_date` to an enriched ledger and round `cost` to cents."""
    return ledger_df.withColumns(
        {"full_date": date_rule.day(ledger_df), "cost": cents()}
    )


def build_ledger_fact(df: DataFrame) -> DataFrame:
    """Build the natural-key fact from all `prepare_star_source` rows, numbered 1..n by account, company and date."""
    columns = ["account_number", "gl_category", "company_name", "full_date", "cost"]
    sort_columns = [
        "account_number",
        "company_name",
        "full_date",
        "gl_category",
        "cost",
    ]
    return with_sequential_ids(df.select(*columns), sort_columns, "ledger_id").select(
        "ledger_id", *columns
    )


def build_keyed_fact(
    df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build the surrogate-key fact. Dimension lookups are null-safe, so no foreign key is null."""
    for dimension, dim_df in dimensions.items():
        df = lookup(df, dim_df.select(*dimension.keys, dimension.id), dimension.keys)
    return df.select(*[dimension.id for dimension in dimensions], "cost", "file_name")


def compute_join_coverage(df: DataFrame) -> DataFrame:
    """Count matched and unmatched `prepare_star_source` rows per dimension for an equi-join on natural keys.

    The dimensions are derived from the same rows, so a row is unmatched exactly when a join key is null.
    `n_unreachable` counts the dimension members that such a join can never match.
    """

    def compute_dimension_coverage(dimension: Dimension) -> DataFrame:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in dimension.keys)
        return (
            df.groupBy(*dimension.keys)
            .count()
            .selectExpr(
                f"'{dimension.name}' AS dimension",
                "count(*) AS n_members",
                f"coalesce(sum(IF({keys_not_null}, count, 0)), 0) AS matched",
                f"coalesce(sum(IF({keys_not_null}, 0, count)), 0) AS unmatched",
                f"count_if(NOT ({keys_not_null})) AS n_unreachable",
            )
        )

    return reduce(DataFrame.union, map(compute_dimension_coverage, DIMENSIONS))
