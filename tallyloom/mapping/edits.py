"""Track the mapping over time from a log of edits that set an account's category, drop the account or merge it.

The edit with the latest effective_date takes precedence, with ties broken by the highest edit_id.
Window partitions in this module hold at most one row per account and calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_date_strict
from tallyloom.mapping.enrich import account_categories
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.graphs import find_chain_ends
from tallyloom.operators.joins import lookup
from tallyloom.operators.latest import get_latest_records
from tallyloom.settings import PROFIT_AND_LOSS, AccountRange
from tallyloom.sinks.catalog import refresh_and_read
from tallyloom.sinks.scratch import stage
from tallyloom.sinks.upserts import UpsertTable

_EDIT_ORDER = ("effective_date", "edit_id")


def seed_mapping_table(mapping: DataFrame, table: str) -> None:
    """Seed an editable mapping table with each account's state before any edits."""
    _upsert_states(_initial_states(mapping), table)


def apply_edits(edits: DataFrame, table: str) -> None:
    """Upsert and soft-delete accounts in an editable mapping table.

    Every row, including tombstones, records its latest edit. Applying edits is therefore idempotent and
    independent of batching and order, and a late-arriving 'set' cannot restore an account dropped after it.
    """
    _upsert_states(_edited_states(edits), table)


def read_mapping_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the active accounts of an editable mapping table, each with its category and latest edit."""
    active = refresh_and_read(spark, table).filter("present")
    return active.selectExpr(
        "account_number AS account_no", "gl_category", "edit_id", "effective_date"
    )


def build_category_history(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per account and contiguous period in the same category.

    valid_from is inclusive and valid_to is exclusive; null means the period is unbounded on that side.
    """
    account_window = Window.partitionBy("account_number").orderBy("effective_date")
    state = F.struct("present", "gl_category")
    return (
        _daily_states(mapping, edits)
        .withColumn("unchanged", state.eqNullSafe(F.lag(state).over(account_window)))
        .filter("NOT unchanged")
        .withColumn("valid_to", F.lead("effective_date").over(account_window))
        .filter("present")
        .selectExpr(
            "account_number AS account_no",
            "effective_date AS valid_from",
            "valid_to",
            "gl_category",
        )
    )


def categorize_as_of(
    ledger: DataFrame,
    mapping: DataFrame,
    edits: DataFrame,
    accounts: AccountRange = PROFIT_AND_LOSS,
) -> DataFrame:
    """Return rows in the account range with full_date, the gl_category as of that date, and its edit_id.

    A row without a parseable date gets the category from before any edit. The as-of join runs once
    per distinct account and date, so the ledger itself only needs an equi-join.
    """
    rows = ledger.filter(accounts.holds())
    raw_keys = rows.select("account_number", "date_text").distinct()
    join_keys = (
        with_columns_no_pushdown(raw_keys, full_date=parse_date_strict())
        .select("account_number", "full_date")
        .distinct()
    )
    states = (
        _daily_states(mapping, edits)
        .filter(accounts.holds())
        .selectExpr(
            "account_number",
            "effective_date AS full_date",
            "struct(gl_category, edit_id) AS state",
        )
    )
    as_of_window = Window.partitionBy("account_number").orderBy("full_date")
    categories = (
        states.unionByName(
            join_keys.withColumn("asked", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("state", F.last("state", ignorenulls=True).over(as_of_window))
        .filter("asked")
        .select("account_number", "full_date", "state.*")
    )
    return lookup(
        rows.withColumn("full_date", parse_date_strict()),
        stage(categories),
        ["account_number", "full_date"],
    )


def resolve_final_accounts(edits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Resolve each merged or posted account to the final account in its merge chain.

    final_account and n_steps are null if the chain leads into a cycle. n_rows counts the account's own postings.
    """
    merges = edits.filter("edit_kind = 'merge' AND merged_into IS NOT NULL").selectExpr(
        "account_no AS node", "merged_into AS target", *_EDIT_ORDER
    )
    chain_ends = find_chain_ends(
        get_latest_records(merges, ["node"], _EDIT_ORDER)
    ).withColumn("merged", F.lit(True))
    posting_counts = ledger.groupBy(F.col("account_number").alias("node")).count()
    return posting_counts.join(chain_ends, "node", "full").selectExpr(
        "node AS account_number",
        "IF(merged, end, node) AS final_account",
        "int(IF(merged, steps, 0)) AS n_steps",
        "coalesce(count, 0) AS n_rows",
    )


def _initial_states(mapping: DataFrame) -> DataFrame:
    return account_categories(mapping).selectExpr(
        "account_number",
        "gl_category",
        "true AS present",
        "date(NULL) AS effective_date",
        "bigint(NULL) AS edit_id",
    )


def _edited_states(edits: DataFrame) -> DataFrame:
    return edits.filter("edit_kind IN ('set', 'drop')").selectExpr(
        "account_no AS account_number",
        "IF(edit_kind = 'set', gl_category, NULL) AS gl_category",
        "edit_kind = 'set' AS present",
        *_EDIT_ORDER,
    )


def _daily_states(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    latest_per_day = get_latest_records(
        _edited_states(edits), ["account_number", "effective_date"], ["edit_id"]
    )
    return _initial_states(mapping).unionByName(latest_per_day)


def _upsert_states(states: DataFrame, table: str) -> None:
    key = ["account_number"]
    UpsertTable(states.sparkSession, table, key, _EDIT_ORDER).upsert(
        get_latest_records(states, key, _EDIT_ORDER)
    )
