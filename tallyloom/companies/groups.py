"""Infer company groups from shared workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.names import is_named_company
from tallyloom.operators.graphs import connected_components
from tallyloom.operators.joins import lookup
from tallyloom.settings import CONSOLIDATED
from tallyloom.sinks.scratch import stage


def group_by_shared_files(
    ledger: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Group companies into connected components over shared files, each named after its first company by name.

    Each company in a file gets one edge to that file's first company. This yields the same components as
    connecting every pair, with only one edge per company and file.
    """
    file_companies = stage(
        ledger.filter(is_named_company(consolidated))
        .select("file_name", "company_name")
        .distinct()
    )
    first_companies = file_companies.groupBy("file_name").agg(
        F.min("company_name").alias("first_company")
    )
    edges = stage(
        lookup(file_companies, first_companies, ["file_name"])
        .groupBy("company_name", "first_company")
        .count()
    )
    components = connected_components(
        edges.selectExpr("first_company AS a", "company_name AS b")
    )

    # Attribute each file to its first company so that it is counted only once.
    companies = edges.groupBy("company_name").agg(
        F.expr("sum(IF(company_name = first_company, count, 0)) AS n_led")
    )
    members = lookup(
        companies,
        components.withColumnRenamed("node", "company_name"),
        ["company_name"],
    ).selectExpr("company_name", "coalesce(root, company_name) AS group_name", "n_led")
    members = stage(members)
    group_sizes = members.groupBy("group_name").agg(
        F.expr("count(*) AS n_companies"), F.expr("sum(n_led) AS n_files")
    )
    return lookup(members.drop("n_led"), group_sizes, ["group_name"])
