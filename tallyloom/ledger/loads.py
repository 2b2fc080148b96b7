"""Three ways to load a structured ledger into the enriched table: append, overwrite by file, and validated append."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import finite_or_null
from tallyloom.functions.dates import parse_date_strict
from tallyloom.functions.digests import content_digest
from tallyloom.ledger.compaction import align_to_table
from tallyloom.mapping.enrich import account_categories, enrich
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.joins import lookup
from tallyloom.session import run_concurrently
from tallyloom.settings import PROFIT_AND_LOSS, AccountRange
from tallyloom.sinks.catalog import append
from tallyloom.sinks.logged import CommitLogTable
from tallyloom.sinks.scratch import stage
from tallyloom.sources.tables import ENRICHED_COLUMNS, RECORD_COLUMNS

log = logging.getLogger(__name__)


def append_ledger(
    ledger: DataFrame,
    mapping: DataFrame,
    table: str,
    accounts: AccountRange = PROFIT_AND_LOSS,
) -> int:
    """Enrich and append the ledger. Return the appended row count. Reloading a file duplicates its rows."""
    return append(align_to_table(table, enrich(ledger, mapping, accounts)), table)


def replace_files(
    ledger: DataFrame,
    mapping: DataFrame,
    table: str,
    accounts: AccountRange = PROFIT_AND_LOSS,
) -> int:
    """Enrich the ledger and overwrite each source file's existing rows, even if enrichment leaves it empty.

    Return the written row count.
    """
    return overwrite_file_rows(enrich(ledger, mapping, accounts), table, files=ledger)


def overwrite_file_rows(
    enriched: DataFrame, table: str, files: DataFrame | None = None
) -> int:
    """Overwrite each source file's rows in a `CommitLogTable` with `enriched`. Return the written row count.

    `files` may list additional files, whose rows are deleted. Files whose digest matches the commit log
    are skipped, so rerunning a load writes nothing.
    """
    target = CommitLogTable(enriched.sparkSession, table, "file_name")
    digests = enriched.groupBy("file_name").agg(
        content_digest(*ENRICHED_COLUMNS).alias("digest")
    )
    if files is not None:
        digests = digests.join(
            files.select("file_name").distinct(), "file_name", "full"
        )
    committed = target.finished()
    if committed is None:
        return target.load(enriched, digests)
    changed = stage(lookup(digests, committed, ["file_name", "digest"], "left_anti"))
    if changed.isEmpty():
        log.info("%s already holds these files", table)
        return 0
    return target.load(lookup(enriched, changed, ["file_name"], "left_semi"), changed)


def validate_rows(
    ledger: DataFrame, mapping: DataFrame, accounts: AccountRange = PROFIT_AND_LOSS
) -> DataFrame:
    """Return rows with an in-range or null account, adding gl_category and the rejection `reasons`.

    `reasons` is a comma-separated list of failed rules, and is empty for rows that are valid for the star schema.
    """
    rows = ledger.filter(accounts.holds() | F.col("account_number").isNull())
    categorized = lookup(
        rows, account_categories(mapping).filter(accounts.holds()), ["account_number"]
    )
    violations = [
        F.when(is_violated, name)
        for name, is_violated in _build_validation_rules().items()
    ]
    return with_columns_no_pushdown(categorized, reasons=F.concat_ws(",", *violations))


def load_validated(
    ledger: DataFrame,
    mapping: DataFrame,
    table: str,
    quarantine_table: str,
    accounts: AccountRange = PROFIT_AND_LOSS,
) -> dict[str, int]:
    """Append valid rows to the enriched table and invalid rows, unchanged, to the quarantine table.

    Return the row counts 'accepted', 'quarantined' and 'ignored' (outside the account range).
    """
    validated = validate_rows(ledger, mapping, accounts)
    accepted = validated.filter("reasons = ''").select(*ENRICHED_COLUMNS)
    rejected = validated.filter("reasons != ''").select(
        "file_name", *RECORD_COLUMNS, "reasons"
    )
    counts = run_concurrently(
        ledger.sparkSession,
        {
            "accepted": lambda: append(align_to_table(table, accepted), table),
            "quarantined": lambda: append(rejected, quarantine_table),
            "ignored": ledger.filter(~accounts.holds()).count,
        },
    )
    log.info("validated load: %s", counts)
    return counts


def _build_validation_rules() -> dict[str, Column]:
    return {
        "no_account": F.expr("account_number IS NULL"),
        "no_category": F.expr("account_number IS NOT NULL AND gl_category IS NULL"),
        "no_company": F.expr("company_name IS NULL OR trim(company_name) = ''"),
        "bad_date": parse_date_strict().isNull(),
        "no_cost": finite_or_null().isNull(),
    }
