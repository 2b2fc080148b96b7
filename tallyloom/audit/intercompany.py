"""Detect likely intercompany transactions: offsetting amounts that two companies report on the same workbook line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import cents, total
from tallyloom.functions.names import is_named_company
from tallyloom.operators.joins import tiled_join
from tallyloom.settings import CONSOLIDATED
from tallyloom.sinks.scratch import stage

_LINE_KEY = ["file_name", "date_text", "metric", "account_number"]


def find_offsetting_pairs(
    ledger: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Return all debit/credit company pairs whose amounts offset on a line. A company may be in several pairs."""
    flagged = stage(_flag_debits_and_credits(ledger, consolidated))
    debits = flagged.filter("debited").selectExpr(
        *_LINE_KEY, "amount", "company_name AS debit_company"
    )
    credits = flagged.filter("credited").selectExpr(
        *_LINE_KEY, "amount", "company_name AS credit_company"
    )
    pairs = tiled_join(debits, credits, [*_LINE_KEY, "amount"]).filter(
        "debit_company != credit_company"
    )
    return pairs.select(*_LINE_KEY, "debit_company", "credit_company", "amount")


def compute_eliminations(
    ledger: DataFrame, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Return the count and total amount of one-to-one matches among `find_offsetting_pairs`, per line.

    For each amount, the side with fewer entries can always be fully matched, unless both sides consist of the
    same single company. Counting debits and credits is therefore enough, so the pairs are never generated.
    """
    return (
        _flag_debits_and_credits(ledger, consolidated)
        .groupBy(*_LINE_KEY, "amount")
        .agg(
            F.expr(
                "IF(count(*) = 1, 0, least(count_if(debited), count_if(credited))) AS n_pairs"
            )
        )
        .filter("n_pairs > 0")
        .groupBy(*_LINE_KEY)
        .agg(
            F.expr("sum(n_pairs) AS n_pairs"),
            total(F.expr("n_pairs * amount")).alias("eliminated"),
        )
    )


def _flag_debits_and_credits(ledger: DataFrame, consolidated: str) -> DataFrame:
    """Return one row per line, absolute amount and company, with `debited` and `credited` flags."""
    return (
        ledger.filter(is_named_company(consolidated))
        .dropna(subset=_LINE_KEY)
        .withColumn("amount", F.abs(cents()))
        .filter("amount > 0")
        .groupBy(*_LINE_KEY, "amount", "company_name")
        .agg(
            F.expr("bool_or(cost > 0) AS debited"),
            F.expr("bool_or(cost < 0) AS credited"),
        )
    )
