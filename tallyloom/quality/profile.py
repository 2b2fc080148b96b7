"""Data quality profiling at the ledger, file and sheet level.

A report has the columns section, item, num_value and date_value. Its sections are missing_values, missing_percent,
duplicate_records, account_number_stats, cost_stats, negative_costs_count, date_range, consolidation_mismatches
(per account, or a single 'warning' item if the consolidated company is absent) and debits_vs_credits (per
company).

Building a report takes four scans. Only the duplicate count shuffles full rows; the other scans read a few
columns and aggregate them map-side. NaN and infinite costs are always treated as missing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.amounts import exact, exact_total, finite_or_null, percent
from tallyloom.functions.dates import LEDGER_DATES
from tallyloom.functions.names import is_consolidated
from tallyloom.operators.sizing import tasks_sized_for
from tallyloom.quality.balancing import (
    consolidation_difference,
    is_break,
    sum_consolidation_sides,
)
from tallyloom.settings import CONSOLIDATED
from tallyloom.sheets.melt import MeltResult
from tallyloom.sinks.catalog import overwrite, refresh_and_read
from tallyloom.sources.tables import RECORD_COLUMNS

# Maps each scalar statistic to its (section, item) in the report.
_REPORT_ITEMS = {
    "min_account": ("account_number_stats", "min"),
    "max_account": ("account_number_stats", "max"),
    "min_cost": ("cost_stats", "min"),
    "max_cost": ("cost_stats", "max"),
    "mean_cost": ("cost_stats", "mean"),
    "std_cost": ("cost_stats", "std_dev"),
    "n_negative": ("negative_costs_count", "count"),
}
_COUNT_SECTIONS = (
    "missing_values",
    "duplicate_records",
    "account_number_stats",
    "negative_costs_count",
)
_WARNINGS = {
    "consolidation_mismatches": "the consolidated company never occurs",
    "date_range": "the dates are text",
}
_DEFAULT_DATE_COLUMNS = ("full_date", "date", "date_text")
_RECORD_NAMES = {name: name for name in RECORD_COLUMNS}


@dataclass(frozen=True)
class LedgerColumns:
    """Case-insensitive names of the columns to profile. If `date` is unset, common date column names are tried."""

    account: str = "account_number"
    company: str = "company_name"
    cost: str = "cost"
    date: str | None = None


def profile_ledger(ledger: DataFrame, consolidated: str = CONSOLIDATED) -> DataFrame:
    """Profile the six record columns of a structured ledger. The date range covers only parseable dates."""
    records = ledger.withColumns(
        {"cost": finite_or_null(), "day": LEDGER_DATES.day(ledger)}
    )
    return _build_report(records, _RECORD_NAMES, consolidated, has_dates="true")


def profile_frame(
    ledger: DataFrame,
    consolidated: str = CONSOLIDATED,
    columns: LedgerColumns = LedgerColumns(),
) -> DataFrame:
    """Profile a ledger with an arbitrary schema. Missing value and duplicate checks cover all columns.

    A date or timestamp column yields a date range, while a string date column yields a 'warning' item.
    """
    column_names = {
        f"column_{index}": name for index, name in enumerate(ledger.columns)
    }
    aliased = ledger.toDF(*column_names)
    dtypes = dict(aliased.dtypes)

    def resolve_column(*candidates: str) -> str:
        matches = [
            column
            for candidate in candidates
            for column, name in column_names.items()
            if name.lower() == candidate.lower()
        ]
        if not matches:
            raise ValueError(f"the ledger has no column {' or '.join(candidates)}")
        return matches[0]

    cost_col = resolve_column(columns.cost)
    date_col = (
        resolve_column(columns.date)
        if columns.date
        else resolve_column(*_DEFAULT_DATE_COLUMNS)
    )
    has_dates = dtypes[date_col] in ("date", "timestamp", "timestamp_ntz")
    records = (
        aliased.withColumns(
            {
                column: finite_or_null(column)
                for column, dtype in dtypes.items()
                if dtype in ("float", "double")
            }
        )
        .selectExpr(
            "*",
            f"try_cast({resolve_column(columns.account)} AS bigint) AS account_number",
            f"string({resolve_column(columns.company)}) AS company_name",
            f"try_cast({cost_col} AS double) AS cost",
            f"date({date_col if has_dates else 'NULL'}) AS day",
        )
        .withColumn("cost", finite_or_null())
    )
    return _build_report(records, column_names, consolidated, has_dates=str(has_dates))


def build_entry_reports(
    melt: MeltResult, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Build a report for each entry with melted rows, including a date range if all its date labels are date-typed."""
    records = melt.costs.withColumns(
        {"cost": finite_or_null(), "day": F.col("typed_date")}
    )
    return _build_report(
        records,
        _RECORD_NAMES,
        consolidated,
        "count(day) = greatest(count(date_text), 1)",
        by=["entry_id"],
    )


def store_profile(
    spark: SparkSession,
    source_table: str,
    report_table: str,
    consolidated: str = CONSOLIDATED,
) -> int:
    """Profile a ledger table of any schema, overwrite the report table and return the number of items written."""
    ledger = refresh_and_read(spark, source_table)
    profile_fn = (
        profile_ledger if set(RECORD_COLUMNS) <= set(ledger.columns) else profile_frame
    )
    with tasks_sized_for(ledger):
        return overwrite(profile_fn(ledger, consolidated), report_table)


def report_as_dict(report: DataFrame, max_items: int = 100_000) -> dict[str, object]:
    """Collect a report into nested dictionaries for notebook use. Single-count sections become scalars.

    Report size grows with the number of accounts and companies, so exceeding `max_items` raises a ValueError.
    """
    rows = report.take(max_items + 1)
    if len(rows) > max_items:
        raise ValueError(
            f"the report has more than {max_items} items; query it as a table"
        )
    sections: dict[str, object] = {
        "consolidation_mismatches": {},
        "debits_vs_credits": {},
    }
    for section, item, num_value, date_value in rows:
        value = (
            int(num_value)
            if section in _COUNT_SECTIONS and num_value is not None
            else num_value
        )
        if section in ("duplicate_records", "negative_costs_count"):
            sections[section] = value
        elif item == "warning" and section in _WARNINGS:
            sections[section] = _WARNINGS[section]
        else:
            sections.setdefault(section, {})[item] = (
                date_value.isoformat() if date_value else value
            )
    return sections


def profile_file_columns(ledger: DataFrame) -> DataFrame:
    """Return row, missing and distinct counts for each file and column. Blank strings do not count as missing."""
    file_stats = (
        ledger.withColumn("cost", finite_or_null())
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS n_rows"),
            *_missing_counts(),
            *[
                F.expr(f"count(DISTINCT {name}) AS distinct_{name}")
                for name in RECORD_COLUMNS
            ],
        )
    )
    stack_args = ", ".join(
        f"'{name}', missing_{name}, distinct_{name}" for name in RECORD_COLUMNS
    )
    unpivoted = file_stats.selectExpr(
        "file_name",
        "n_rows",
        f"stack({len(RECORD_COLUMNS)}, {stack_args}) AS (column_name, missing_count, distinct_count)",
    )
    missing_percent = percent("missing_count", "n_rows").alias("missing_percent")
    return unpivoted.select(
        "file_name",
        "column_name",
        "n_rows",
        "missing_count",
        missing_percent,
        "distinct_count",
    )


def build_sheet_profiles(
    melt: MeltResult, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Build one profile row per entry with melted rows, to assess a submission before it is loaded.

    The date range is null unless all date labels are date-typed in the workbook. `n_mismatches` is null
    for a sheet without a consolidated column.
    """
    records = melt.costs.withColumn("cost", finite_or_null())
    all_dates_typed = "count(typed_date) = count(date_text)"
    entry_stats = records.groupBy("entry_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(account_number IS NULL) AS missing_accounts"),
        F.expr("count_if(company_name IS NULL) AS missing_companies"),
        *_min_max_aggregates(),
        F.expr(f"IF({all_dates_typed}, min(typed_date), NULL) AS min_date"),
        F.expr(f"IF({all_dates_typed}, max(typed_date), NULL) AS max_date"),
    )
    duplicate_counts = (
        records.groupBy("entry_id", *RECORD_COLUMNS)
        .count()
        .groupBy("entry_id")
        .agg(_duplicate_count())
    )
    n_breaks = F.count_if(F.isnotnull("account_number") & is_break())
    account_stats = (
        sum_consolidation_sides(
            records, "entry_id", "account_number", consolidated=consolidated
        )
        .groupBy("entry_id")
        .agg(
            F.expr("count(account_number) AS n_accounts"),
            F.when(F.count("consolidated") > 0, n_breaks).alias("n_mismatches"),
        )
    )
    return (
        entry_stats.join(duplicate_counts, "entry_id")
        .join(account_stats, "entry_id")
        .select(
            *(
                "entry_id",
                "n_rows",
                "missing_accounts",
                "missing_companies",
                "duplicate_records",
            ),
            *(
                "min_account",
                "max_account",
                "n_accounts",
                "min_cost",
                "max_cost",
                "mean_cost",
                "std_cost",
            ),
            *("n_negative", "min_date", "max_date", "n_mismatches"),
        )
    )


def _missing_counts(columns: Sequence[str] = RECORD_COLUMNS) -> list[Column]:
    return [F.expr(f"count_if({name} IS NULL) AS missing_{name}") for name in columns]


def _min_max_aggregates() -> list[Column]:
    return [
        F.expr("min(account_number) AS min_account"),
        F.expr("max(account_number) AS max_account"),
        F.expr("min(cost) AS min_cost"),
        F.expr("max(cost) AS max_cost"),
        F.try_divide(F.sum(exact()).cast("double"), F.count("cost")).alias("mean_cost"),
        F.expr("stddev_samp(cost) AS std_cost"),
        F.expr("count_if(cost < 0) AS n_negative"),
    ]


def _duplicate_count() -> Column:
    return F.expr("coalesce(sum(count - 1), 0) AS duplicate_records")


def _build_report(
    records: DataFrame,
    column_names: Mapping[str, str],
    consolidated: str,
    has_dates: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a report for each `by` group. `records` must have account_number, company_name, cost and day columns.

    `column_names` maps each record column to its display name in the report. `has_dates` is a SQL aggregate expression.
    """
    summary_stats = records.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        *_missing_counts(list(column_names)),
        *_min_max_aggregates(),
        *[F.expr(f"{bound}(day) AS {bound}_date") for bound in ("min", "max")],
        F.expr(f"{has_dates} AS has_dates"),
        F.count_if(is_consolidated(consolidated)).alias("n_consolidated"),
    )
    summary_items = F.array(
        *[
            _report_item("missing_values", name, F.col(f"missing_{column}"))
            for column, name in column_names.items()
        ],
        *[
            _report_item(
                "missing_percent", name, percent(f"missing_{column}", "n_rows")
            )
            for column, name in column_names.items()
        ],
        *[
            _report_item(*report_key, F.col(stat_col))
            for stat_col, report_key in _REPORT_ITEMS.items()
        ],
        *[
            F.when(
                F.col("has_dates"), _report_item("date_range", bound, day=F.col(bound))
            )
            for bound in ("min_date", "max_date")
        ],
        F.when(~F.col("has_dates"), _report_item("date_range", "warning")),
        F.when(
            F.col("n_consolidated") == 0,
            _report_item("consolidation_mismatches", "warning"),
        ),
    )
    duplicate_counts = (
        records.groupBy(*by, *column_names).count().groupBy(*by).agg(_duplicate_count())
    )
    by_company = records.filter("company_name IS NOT NULL").groupBy(*by, "company_name")
    mismatch_item = _report_item(
        "consolidation_mismatches", F.col("account_number"), consolidation_difference()
    )
    report_parts = [
        (
            summary_stats,
            F.array_append(
                summary_items, _report_item("account_number_stats", "unique_count", 0)
            ),
        ),
        (
            duplicate_counts,
            F.array(
                _report_item("duplicate_records", "count", F.col("duplicate_records"))
            ),
        ),
        (
            sum_consolidation_sides(
                records.filter("account_number IS NOT NULL"),
                *by,
                "account_number",
                consolidated=consolidated,
            ),
            F.array(
                _report_item("account_number_stats", "unique_count", 1),
                F.when(is_break(), mismatch_item),
            ),
        ),
        (
            by_company.agg(exact_total(exact()).alias("total")),
            F.array(
                _report_item("debits_vs_credits", F.col("company_name"), F.col("total"))
            ),
        ),
    ]
    items = reduce(
        DataFrame.union,
        [df.select(*by, F.inline(item_array)) for df, item_array in report_parts],
    )
    # Each account contributes 1 to unique_count. All other items occur once, so aggregation leaves them unchanged.
    grouped = items.filter("section IS NOT NULL").groupBy(*by, "section", "item")
    return grouped.agg(
        F.sum("num_value").alias("num_value"), F.max("date_value").alias("date_value")
    )


def _report_item(
    section: str,
    item: str | Column,
    num_value: Column | int | None = None,
    day: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(item).cast("string").alias("item"),
        F.lit(num_value).cast("double").alias("num_value"),
        F.lit(day).cast("date").alias("date_value"),
    )
