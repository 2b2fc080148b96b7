"""Tests for the physical plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pytest

from tallyloom.audit import intercompany
from tallyloom.mapping import queries as mapping
from tallyloom.mapping.enrich import enrich
from tallyloom.operators import joins
from tallyloom.operators.repeats import deduplicate_locally
from tallyloom.plans import queries as plans
from tallyloom.quality import queries as quality
from tallyloom.quality.profile import profile_ledger
from tallyloom.reports import queries as reports
from tallyloom.session import scoped_settings
from tallyloom.sheets.melt import extract_sheet_columns
from tallyloom.sinks.scratch import stage
from tallyloom.sources.tables import read_table
from tallyloom.star.model import build_ledger_fact, prepare_star_source
from tests.builders import make_metadata_entry, make_df

# Simulate cluster scale: disable broadcast joins and lower the skewed partition threshold to a few kilobytes.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_plan(df), re.MULTILINE)


def test_enrich_pushes_account_range_to_both_scans_and_prunes_columns(
    spark, sample_dir
):
    plan = get_plan(mapping.enrich_ledger(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(account_number,40000)" in plan
        and "LessThanOrEqual(account_no,100000)" in plan
    )
    assert "gl_name" not in plan and "account_name" not in plan
    assert "BroadcastHashJoin" in plan


def test_skewed_account_uses_skew_join_when_mapping_is_not_broadcast(spark, sample_dir):
    text_exprs = [
        f"'text' AS {name}" for name in ("company_name", "date_text", "file_name")
    ]
    ledger_df = spark.range(90_000, numPartitions=9).selectExpr(
        "IF(id % 3 = 0, 50000, 40000 + id % 60000) AS account_number",
        "sin(id) AS cost",
        *text_exprs,
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        enriched_df = enrich(ledger_df, read_table(spark, sample_dir, "gl_mapping"))
        totals_df = enriched_df.groupBy("account_number", "gl_category").sum("cost")
        totals_df.collect()
        assert "SortMergeJoin(skew=true)" in get_plan(totals_df)


def test_large_sheet_uses_skew_join_when_metadata_is_not_broadcast(spark):
    cells_df = spark.range(90_000, numPartitions=9).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 500)) AS file_name",
        *(
            "'Balances' AS sheet_name",
            "int(id DIV 7) AS row_idx",
            "int(id % 7) AS col_idx",
            "'num' AS kind",
        ),
        *(
            "string(NULL) AS v_str",
            "sin(id) AS v_num",
            "CAST(NULL AS timestamp_ntz) AS v_date",
        ),
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        columns_df = extract_sheet_columns(
            make_df(
                spark,
                "sheet_metadata",
                [make_metadata_entry(n, str(n)) for n in range(500)],
            ),
            cells_df,
        )
        columns_df.collect()
        assert "SortMergeJoin(skew=true)" in get_plan(columns_df)


def test_ledger_fact_plan_has_no_window_or_shuffle(spark, sample_dir):
    fact_df = build_ledger_fact(
        prepare_star_source(read_table(spark, sample_dir, "posted_ledger"))
    )
    assert not {"Window", "Exchange"} & set(get_plan_operators(fact_df))


@pytest.mark.parametrize(
    "job", [quality.consolidation_mismatch, quality.approx_column_profile]
)
def test_aggregate_only_check_scans_once_and_shuffles_once(spark, sample_dir, job):
    operators = get_plan_operators(job(spark, sample_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_profile_scans_ledger_four_times(spark, sample_dir):
    assert (
        get_plan_operators(
            profile_ledger(read_table(spark, sample_dir, "structured_ledger"))
        ).count("Scan")
        == 4
    )


def test_find_offsetting_pairs_scans_ledger_once(spark, sample_dir, monkeypatch):
    captured_dfs = []
    for module in (intercompany, joins):
        monkeypatch.setattr(
            module, "stage", lambda df: captured_dfs.append(df) or stage(df)
        )
    captured_dfs.append(
        intercompany.find_offsetting_pairs(
            read_table(spark, sample_dir, "structured_ledger")
        )
    )
    assert (
        sum(get_plan(df).count("structured_ledger.parquet") for df in captured_dfs) == 1
    )


def test_top_accounts_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_plan(
        reports.top_accounts(spark, sample_dir)
    )


def test_date_used_in_filter_is_parsed_once(spark, sample_dir):
    assert get_plan(reports.monthly_statement(spark, sample_dir)).count("RLIKE") == 1


def test_names_are_deduplicated_before_python_udf(spark, sample_dir):
    operators = get_plan_operators(mapping.account_name_check(spark, sample_dir))
    assert {
        operators[index - 1]
        for index, operator in enumerate(operators)
        if operator == "ArrowEvalPython"
    } == {"HashAggregate"}


def test_local_deduplication_drops_most_duplicates_before_shuffle(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "IF(id < 30000, NULL, id) AS value"
    )
    deduplicated_df = deduplicate_locally(df)
    assert (
        deduplicated_df.distinct().count() == 60_001
        and deduplicated_df.count() < 60_010
    )
