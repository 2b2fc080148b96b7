"""Fuzzy-match misspelled company names against the company register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.names import normalize_name, is_named_company
from tallyloom.operators.joins import lookup
from tallyloom.operators.spelling import match_within_two_edits
from tallyloom.session import run_concurrently
from tallyloom.settings import CONSOLIDATED
from tallyloom.sinks.scratch import stage


def match_unknown_names(
    ledger: DataFrame, register: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Return each unregistered ledger company with the closest registered name within edit distance 2.

    Names are normalized before comparison, and ties are broken by name. The search has no false negatives.
    """
    name_counts = (
        ledger.filter(is_named_company(consolidated))
        .groupBy("company_name")
        .agg(F.expr("count(*) AS n_rows"))
    )
    registered_names = register.select("company_name", F.lit(True).alias("registered"))
    unmatched_names = name_counts.join(registered_names, "company_name", "left").filter(
        "registered IS NULL"
    )
    normalized_register = register.groupBy(
        normalize_name("company_name").alias("known")
    ).agg(F.min("company_name").alias("name"))
    staged = run_concurrently(
        ledger.sparkSession,
        {
            "unknown": lambda: stage(
                unmatched_names.withColumn("typed", normalize_name("company_name"))
            ),
            "known": lambda: stage(normalized_register),
        },
    )
    unknown_names = staged["unknown"]
    known_names = staged["known"]

    best_matches = match_within_two_edits(
        unknown_names.select("typed").distinct(), known_names
    )
    return lookup(unknown_names, best_matches, ["typed"]).selectExpr(
        "company_name", "n_rows", "name AS matched_name", "distance"
    )
