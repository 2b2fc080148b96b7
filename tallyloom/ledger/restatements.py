"""Track the change history of restated figures and maintain current balances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.amounts import CENTS_TYPE, TOTAL_TYPE, cents
from tallyloom.functions.dates import parse_date_strict
from tallyloom.functions.digests import row_hash
from tallyloom.functions.names import is_consolidated, is_named_company
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.joins import lookup
from tallyloom.operators.latest import get_latest_records
from tallyloom.operators.numbering import with_sequential_ids
from tallyloom.settings import CONSOLIDATED, PROFIT_AND_LOSS, AccountRange
from tallyloom.sinks.catalog import append, refresh_and_read
from tallyloom.sinks.scratch import stage
from tallyloom.sinks.upserts import UpsertTable

# When a figure is reported more than once, use the latest arrival. Break ties by greatest file name, then cost.
DELIVERY_ORDER = ("received_at", "file_name", "cost")

_FIGURE_KEY = ("company_name", "account_number", "date_text", "metric")
_BALANCE_KEY = ("account_number", "company_name", "full_date")


def find_restatements(ledger: DataFrame, consolidated: str = CONSOLIDATED) -> DataFrame:
    """Return every delivery that changed a figure from its previous version, comparing costs to the cent.

    version_no numbers a figure's deliveries in arrival order. Most figures never change, so an
    aggregation by key hash filters them out and only the rest are sorted and numbered.
    """
    rows = (
        ledger.filter(is_named_company(consolidated))
        .select(*_FIGURE_KEY, *DELIVERY_ORDER)
        .dropna()
    )
    rows = rows.withColumn("figure", row_hash(*_FIGURE_KEY))
    candidate_keys = (
        rows.groupBy("figure")
        .agg(F.expr("min(cost) != max(cost) AS differs"))
        .filter("differs")
    )
    deliveries = (
        lookup(rows, stage(candidate_keys), ["figure"], "left_semi")
        .groupBy(*_FIGURE_KEY, "received_at", "file_name")
        .agg(F.max(cents()).alias("cost"))
        .filter("cost IS NOT NULL")
    )
    versions = with_sequential_ids(
        deliveries, ["received_at", "file_name"], "version_no", within=_FIGURE_KEY
    )
    previous = versions.selectExpr(
        *_FIGURE_KEY,
        "version_no + 1 AS version_no",
        "file_name AS previous_file",
        "cost AS previous_cost",
    )
    return (
        versions.join(previous, [*_FIGURE_KEY, "version_no"])
        .filter("cost != previous_cost")
        .selectExpr(
            *_FIGURE_KEY,
            "int(version_no) AS version_no",
            *("file_name", "cost", "previous_file", "previous_cost"),
            f"CAST(cost - previous_cost AS {TOTAL_TYPE}) AS difference",
        )
    )


def initialize_balances(
    posted: DataFrame, table: str, consolidated: str = CONSOLIDATED
) -> None:
    """Initialize a balance table with one posted amount per account, company and date."""
    rows = _with_date_and_amount(posted.filter(~is_consolidated(consolidated))).filter(
        _has_required_fields()
    )
    opening = get_latest_records(
        rows.select(*_BALANCE_KEY, "amount", "file_name"),
        _BALANCE_KEY,
        ["file_name", "amount"],
    )
    _upsert_balances(
        opening.withColumn("cost", F.col("amount")),
        table,
        previous_cost="cost",
        is_opening=True,
    )


def merge_balances(
    ledger: DataFrame,
    table: str,
    quarantine_table: str,
    accounts: AccountRange = PROFIT_AND_LOSS,
    consolidated: str = CONSOLIDATED,
) -> None:
    """Upsert the ledger's latest monthly movements into a balance table without reading or rewriting the table.

    Movements missing an account, company, date or cost go to the quarantine table instead.
    """
    in_scope = accounts.holds() | F.col("account_number").isNull()
    rows = _with_date_and_amount(
        ledger.filter("metric = 'MTD'").filter(
            in_scope & ~is_consolidated(consolidated)
        )
    )
    append(
        rows.filter(~_has_required_fields()).select(*ledger.columns), quarantine_table
    )
    valid_rows = rows.filter(_has_required_fields()).selectExpr(
        *_BALANCE_KEY, "received_at", "file_name", "amount AS cost"
    )
    _upsert_balances(
        get_latest_records(valid_rows, _BALANCE_KEY, DELIVERY_ORDER),
        table,
        previous_cost="NULL",
        is_opening=False,
    )


def read_balances(spark: SparkSession, table: str) -> DataFrame:
    """Read a balance table. previous_cost and outcome describe the latest upsert of each balance.

    The outcome is 'inserted', 'updated' or 'confirmed', or 'kept' if there has been no upsert since initialization.
    """
    outcome = """CASE WHEN is_opening THEN 'kept' WHEN previous_cost IS NULL THEN 'inserted'
                      WHEN previous_cost = cost THEN 'confirmed' ELSE 'updated' END"""
    return (
        refresh_and_read(spark, table)
        .withColumn("outcome", F.expr(outcome))
        .drop("is_opening")
    )


def _upsert_balances(
    balances: DataFrame, table: str, previous_cost: str, is_opening: bool
) -> None:
    audit_columns = (
        f"CAST({previous_cost} AS {CENTS_TYPE}) AS previous_cost",
        f"{is_opening} AS is_opening",
    )
    target = UpsertTable(
        balances.sparkSession, table, _BALANCE_KEY, previous={"previous_cost": "cost"}
    )
    target.upsert(
        balances.selectExpr(*_BALANCE_KEY, "cost", "file_name", *audit_columns)
    )


def _with_date_and_amount(df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(df, full_date=parse_date_strict(), amount=cents())


def _has_required_fields() -> Column:
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*_BALANCE_KEY, "amount"))
    )
