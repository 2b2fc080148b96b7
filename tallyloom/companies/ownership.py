"""Consolidation over the ownership hierarchy, which may be arbitrarily deep and may contain cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import total, total_or_zero
from tallyloom.operators.graphs import find_ancestors
from tallyloom.operators.joins import lookup
from tallyloom.reports.statements import compute_yearly_totals


def compute_ownership_closure(tree: DataFrame) -> DataFrame:
    """Return every direct and indirect owner of each company, with its depth and effective share.

    The effective share is the product of the shares along the ownership path, or null if any of them is unknown.
    """
    edges = tree.selectExpr(
        "company_name AS node", "parent_name AS target", "owned_share AS weight"
    )
    return find_ancestors(edges).selectExpr(
        "node AS company_name",
        "target AS owner_name",
        "steps AS depth",
        "weight AS effective_share",
    )


def compute_consolidated_totals(tree: DataFrame, postings: DataFrame) -> DataFrame:
    """Roll up yearly totals by category for each owner and all of its direct and indirect subsidiaries.

    Companies are fully consolidated, with no eliminations. The ledger is pre-aggregated per company, so the
    join to owners fans out only those aggregates.
    """
    return (
        lookup(
            compute_yearly_totals(postings, "company_name", "gl_category"),
            _get_consolidation_scopes(tree),
            ["company_name"],
            "inner",
        )
        .groupBy("owner_name", "year", "gl_category")
        .agg(
            total("total").alias("total"),
            total_or_zero(F.expr("IF(company_name = owner_name, total, NULL)")).alias(
                "own_total"
            ),
            F.expr("count(*) AS n_companies"),
        )
    )


def split_by_ownership(tree: DataFrame, postings: DataFrame) -> DataFrame:
    """Split each owner's consolidated yearly total into the owned portion and the minority interest.

    Each company's owned portion is rounded half-up to cents and the minority interest is the remainder, so the
    parts add up exactly. Totals of companies with an unknown effective share are reported as `unallocated`.
    """
    share_sql = "try_cast(effective_share AS decimal(14,12))"
    return (
        lookup(
            compute_yearly_totals(postings, "company_name"),
            _get_consolidation_scopes(tree),
            ["company_name"],
            "inner",
        )
        .withColumn(
            "owned", F.expr(f"round(CAST(total AS decimal(23,2)) * {share_sql}, 2)")
        )
        .groupBy("owner_name", "year")
        .agg(
            total_or_zero("total").alias("total"),
            total_or_zero("owned").alias("owned"),
            total_or_zero(F.expr("total - owned")).alias("minority"),
            total_or_zero(F.expr("IF(owned IS NULL, total, NULL)")).alias(
                "unallocated"
            ),
        )
    )


def _get_consolidation_scopes(tree: DataFrame) -> DataFrame:
    """Return the ownership closure plus a 100% self-ownership row for each owner."""
    self_ownership = (
        tree.filter("parent_name IS NOT NULL")
        .select("parent_name", "parent_name", F.lit(1.0))
        .distinct()
    )
    return compute_ownership_closure(tree).drop("depth").union(self_ownership)
