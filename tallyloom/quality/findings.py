"""Reports of issues to fix in the source data: duplicate records, unparseable dates and spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import finite_or_null
from tallyloom.functions.dates import parse_date_lenient, parse_date_strict
from tallyloom.functions.digests import row_hash
from tallyloom.functions.names import normalize_name
from tallyloom.operators.joins import lookup, apply_bloom_filter
from tallyloom.operators.sizing import tasks_sized_for
from tallyloom.sinks.scratch import stage
from tallyloom.sources.tables import RECORD_COLUMNS


def find_duplicate_records(ledger: DataFrame) -> DataFrame:
    """Return duplicated records with their occurrence count, file count and earliest received file.

    Most records are unique, so a Bloom filter of repeated hashes prunes them before the shuffle. Only the
    remaining candidates are shuffled and compared in full.
    """
    hashed = ledger.withColumn("cost", finite_or_null()).withColumn(
        "record", row_hash(*RECORD_COLUMNS)
    )
    with tasks_sized_for(ledger):
        return stage(
            apply_bloom_filter(
                hashed, hashed.groupBy("record").count().filter("count > 1"), "record"
            )
            .groupBy("record", *RECORD_COLUMNS, "file_name")
            .agg(
                F.expr("count(*) AS n_copies"),
                F.expr("min(received_at) AS received_at"),
            )
            .groupBy("record", *RECORD_COLUMNS)
            .agg(
                F.expr("sum(n_copies) AS n_copies"),
                F.expr("count(*) AS n_files"),
                F.expr("min(struct(received_at, file_name)).file_name AS first_file"),
            )
            .filter("n_copies > 1")
            .drop("record")
        )


def audit_date_parsing(df: DataFrame) -> DataFrame:
    """Return the strict and lenient parse results, row count and file count for each distinct `date_text`."""
    date_counts = df.groupBy("date_text").agg(
        F.expr("count(*) AS n_rows"), F.expr("count(DISTINCT file_name) AS n_files")
    )
    return date_counts.select(
        "date_text",
        parse_date_strict().alias("parsed_date"),
        parse_date_lenient().alias("repaired_date"),
        "n_rows",
        "n_files",
    )


def find_spelling_variants(
    ledger: DataFrame, columns: tuple[str, ...] = ("company_name", "gl_category")
) -> DataFrame:
    """Return values that differ from another in the same column only by case, whitespace or Unicode form.

    Each variant would become a separate dimension member. `preferred` is the most frequent spelling.
    """
    spelling_counts = stage(
        ledger.groupBy(*columns)
        .count()
        .unpivot("count", list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.expr("sum(count) AS n_rows"))
        .withColumn("folded", normalize_name("spelling"))
    )
    variant_groups = (
        spelling_counts.groupBy("column_name", "folded")
        .agg(
            F.expr("count(*) AS n_spellings"),
            F.expr("min(struct(-n_rows, spelling)).spelling AS preferred"),
        )
        .filter("n_spellings > 1")
    )
    return lookup(
        spelling_counts, variant_groups, ["column_name", "folded"], "inner"
    ).select("column_name", "spelling", "folded", "n_rows", "preferred")
