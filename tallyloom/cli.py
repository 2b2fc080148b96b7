"""Command-line interface for scheduled jobs. Each prints its row counts as JSON."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyloom.functions.dates import DATE_PATTERN, DateRule
from tallyloom.plans.close import close_period, resume_close
from tallyloom.plans.ingest import (
    IngestTables,
    WorkbookFiles,
    ingest_sheets,
    ingest_workbooks,
    read_entries,
)
from tallyloom.plans.preview import profile_listed_sheets
from tallyloom.quality.profile import store_profile
from tallyloom.session import build_session
from tallyloom.settings import CONSOLIDATED, PROFIT_AND_LOSS, AccountRange
from tallyloom.sinks.catalog import overwrite
from tallyloom.sources.mapping_csv import load_mapping_files
from tallyloom.star.build import StarTables, build_star

_OPTIONS = {
    "--metadata": {
        "required": True,
        "help": "table that lists the sheets and their layouts",
    },
    "--cells": {"required": True, "help": "table of decoded cells"},
    "--folder": {
        "required": True,
        "help": "folder of the input files, or where their relative paths start",
    },
    "--mapping": {"required": True, "help": "table of accounts and their categories"},
    "--source": {"required": True, "help": "ledger table to read"},
    "--database": {
        "required": True,
        "help": "database for the tables that the job writes",
    },
    "--copies": {"required": True, "help": "folder for the sheets' CSV copies"},
    "--accounts": {
        "nargs": 2,
        "type": int,
        "default": (PROFIT_AND_LOSS.low, PROFIT_AND_LOSS.high),
        "metavar": ("LOW", "HIGH"),
        "help": "account numbers to keep",
    },
    "--consolidated": {
        "default": CONSOLIDATED,
        "help": "company name of a group's sum",
    },
    "--waves": {
        "type": int,
        "default": 1,
        "help": "steps in which the entries are committed",
    },
    "--date-column": {"default": "date_text", "help": "the source's date column"},
    "--date-pattern": {
        "default": DATE_PATTERN,
        "help": "how that column writes dates, if it is text",
    },
    "--fail-on-bad-date": {
        "action": "store_true",
        "help": "stop instead of storing a null date",
    },
}


def load_mapping(spark: SparkSession, given: argparse.Namespace) -> dict[str, int]:
    """Load a folder of mapping CSV files."""
    return load_mapping_files(
        spark,
        given.folder,
        f"{given.database}.gl_mapping",
        f"{given.database}.gl_bad_lines",
    )


def ingest_files(spark: SparkSession, given: argparse.Namespace) -> dict[str, int]:
    """Ingest the listed XLSX and CSV workbooks."""
    accounts = AccountRange(*given.accounts)
    return ingest_workbooks(
        spark,
        given.metadata,
        given.folder,
        given.mapping,
        *_get_ingest_targets(given),
        accounts,
    ).counts


def ingest_cells(spark: SparkSession, given: argparse.Namespace) -> dict[str, int]:
    """Ingest the listed sheets from a cell table."""
    accounts = AccountRange(*given.accounts)
    return ingest_sheets(
        spark,
        given.metadata,
        given.cells,
        given.mapping,
        *_get_ingest_targets(given),
        accounts,
    ).counts


def profile(spark: SparkSession, given: argparse.Namespace) -> dict[str, int]:
    """Write a data quality report for a ledger."""
    return {
        "items": store_profile(
            spark, given.source, f"{given.database}.profile", given.consolidated
        )
    }


def profile_files(spark: SparkSession, given: argparse.Namespace) -> dict[str, int]:
    """Write a data quality report for each listed workbook without ingesting it."""
    reports = profile_listed_sheets(
        read_entries(spark, given.metadata),
        WorkbookFiles(given.folder),
        given.consolidated,
    )
    return {"items": overwrite(reports, f"{given.database}.workbook_profiles")}


def star(spark: SparkSession, given: argparse.Namespace) -> dict[str, int]:
    """Rebuild the star schema from an enriched ledger."""
    date_rule = DateRule(given.date_column, given.date_pattern, given.fail_on_bad_date)
    return build_star(
        spark, given.source, StarTables.in_database(given.database), date_rule
    )


def close(spark: SparkSession, given: argparse.Namespace) -> dict[str, int]:
    """Ingest, profile, rebuild the star schema and write its control totals."""
    totals = close_period(
        spark, given.metadata, given.cells, *_get_close_settings(given)
    )
    return {"control_totals": overwrite(totals, f"{given.database}.control_totals")}


def close_files(spark: SparkSession, given: argparse.Namespace) -> dict[str, int]:
    """Run the period close from the listed workbooks. If interrupted, rerun to resume with the pending entries."""
    totals = resume_close(
        spark,
        given.metadata,
        WorkbookFiles(given.folder),
        *_get_close_settings(given),
        given.waves,
    )
    return {"control_totals": overwrite(totals, f"{given.database}.control_totals")}


_COMMANDS = {
    load_mapping: "--folder --database",
    ingest_files: "--metadata --folder --mapping --database --copies --accounts",
    ingest_cells: "--metadata --cells --mapping --database --copies --accounts",
    profile: "--source --database --consolidated",
    profile_files: "--metadata --folder --database --consolidated",
    star: "--source --database --date-column --date-pattern --fail-on-bad-date",
    close: "--metadata --cells --mapping --database --copies --accounts --consolidated",
    close_files: "--metadata --folder --mapping --database --copies --accounts --consolidated --waves",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    print(
        json.dumps(args.job(SparkSession.getActiveSession() or build_session(), args))
    )


def _get_ingest_targets(given: argparse.Namespace) -> tuple[IngestTables, str]:
    return IngestTables.in_database(given.database), given.copies


def _get_close_settings(given: argparse.Namespace) -> tuple:
    outputs = (
        *_get_ingest_targets(given),
        f"{given.database}.profile",
        StarTables.in_database(given.database),
    )
    return given.mapping, *outputs, AccountRange(*given.accounts), given.consolidated
