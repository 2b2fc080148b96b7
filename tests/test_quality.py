from bisect import bisect_left, bisect_right
from datetime import datetime
from math import nan

import pytest

from tallyloom.functions.sql import (
    FINITE,
    MONTH,
    NAMED_COMPANY,
    NOT_CONSOLIDATED,
    RECORD,
)
from tallyloom.quality import queries
from tallyloom.quality.balancing import find_account_mismatches
from tallyloom.quality.profile import (
    LedgerColumns,
    profile_frame,
    profile_ledger,
    report_as_dict,
)
from tallyloom.quality.sql import FINITE_LEDGER
from tests.builders import make_df, make_ledger_row
from tests.compare import run_sql


def is_near(estimate, true):
    return abs(estimate - true) <= max(2, 0.05 * true)


def test_profile_report_has_nine_sections(spark):
    rows = [
        *[make_ledger_row(company_name=None, cost=-1.0)] * 2,
        make_ledger_row(company_name="Group", cost=2.0, date_text="02/29/2024"),
        make_ledger_row(account_number=60000, cost=nan, date_text="1/1/2020"),
    ]
    none_missing = dict.fromkeys(
        ["account_number", "account_name", "date_text", "metric"], 0
    )
    assert report_as_dict(
        profile_ledger(make_df(spark, "structured_ledger", rows), consolidated="Group")
    ) == {
        "missing_values": none_missing | {"company_name": 2, "cost": 1},
        "missing_percent": none_missing | {"company_name": 50.0, "cost": 25.0},
        "duplicate_records": 1,
        "account_number_stats": {"min": 50000, "max": 60000, "unique_count": 2},
        "cost_stats": {
            "min": -1.0,
            "max": 2.0,
            "mean": 0.0,
            "std_dev": pytest.approx(3**0.5),
        },
        "negative_costs_count": 2,
        "date_range": {"min_date": "2024-01-31", "max_date": "2024-02-29"},
        "consolidation_mismatches": {"50000": 4.0},
        "debits_vs_credits": {"Group": 2.0, "North": 0.0},
    }


def test_profile_supports_custom_ledger_schema(spark):
    rows = [
        (1, "North", 2.5, datetime(2024, 1, 31, 23), value)
        for value in (nan, None, 7.0)
    ]
    ledger = make_df(
        spark, "a int, b string, c double, d timestamp_ntz, e double", rows
    )
    ledger = ledger.toDF("No.", "Company_name", "Cost", "Date", "it's `odd`")
    report = report_as_dict(profile_frame(ledger, columns=LedgerColumns(account="no.")))
    assert report["missing_values"] == dict(zip(ledger.columns, [0, 0, 0, 0, 2]))
    assert (report["duplicate_records"], report["debits_vs_credits"]) == (
        1,
        {"North": 7.5},
    )
    assert report["date_range"] == {"min_date": "2024-01-31", "max_date": "2024-01-31"}
    with pytest.raises(ValueError, match="no column account_number"):
        profile_frame(ledger)


def test_empty_ledger_report_has_null_statistics(spark):
    report = profile_ledger(make_df(spark, "structured_ledger", []))
    sections = report_as_dict(report)
    assert (
        set(sections["cost_stats"].values())
        == set(sections["missing_percent"].values())
        == {None}
    )
    assert sections["duplicate_records"] == 0
    assert "never occurs" in sections["consolidation_mismatches"]
    with pytest.raises(ValueError, match="query it as a table"):
        report_as_dict(report, max_items=3)


def test_rounding_error_on_large_account_is_not_a_mismatch(spark):
    detail_df = spark.range(60_000, numPartitions=7).selectExpr(
        "'North' AS company_name", "(id * 7919 + 1) / 100 AS cost"
    )
    total_cents = sum(range(1, 7919 * 60_000, 7919))
    consolidated_df = make_df(
        spark,
        "company_name string, cost double",
        [("All Locations", total_cents / 100)],
    )
    assert find_account_mismatches(
        detail_df.union(consolidated_df).selectExpr("*", "1 AS account_number")
    ).isEmpty()


def test_missing_consolidated_company_logs_warning(spark, caplog):
    assert find_account_mismatches(
        make_df(spark, "structured_ledger", [make_ledger_row()])
    ).isEmpty()
    assert "never occurs" in caplog.text


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    columns = run_sql(f"SELECT {RECORD} FROM {FINITE_LEDGER}", data_dir).to_pydict()
    records = list(zip(*columns.values()))
    expected = {
        name: (values.count(None), len(set(values) - {None}))
        for name, values in columns.items()
    }
    expected["record"] = (sum(None in record for record in records), len(set(records)))
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(expected)
    for name, n_rows, n_missing, estimate in profile:
        assert (n_rows, n_missing) == (len(records), expected[name][0]) and is_near(
            estimate, expected[name][1]
        )


def test_approx_quantiles_are_observed_costs_within_rank_tolerance(spark, data_dir):
    costs_sql = f"SELECT gl_category, list({FINITE}) AS costs FROM posted_ledger WHERE {NOT_CONSOLIDATED} GROUP BY 1"
    costs_by_category = {
        row["gl_category"]: row["costs"]
        for row in run_sql(costs_sql, data_dir).to_pylist()
    }
    quantiles = queries.approx_cost_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 7 * len(costs_by_category)
    for category, pct, n_rows, estimate in quantiles:
        costs = sorted(cost for cost in costs_by_category[category] if cost is not None)
        tolerance = 0.001 * len(costs) + 1
        assert n_rows == len(costs_by_category[category]) and estimate in costs
        min_rank = bisect_left(costs, estimate) + 1
        max_rank = bisect_right(costs, estimate)
        assert min_rank - tolerance <= pct / 100 * len(costs) <= max_rank + tolerance


def test_merged_monthly_sketches_count_distinct_values_per_period(spark, data_dir):
    counts_sql = f"""
        SELECT grain, CAST(date_trunc(grain, month_start) AS DATE) AS period_start, count(*) AS n_rows,
               count(DISTINCT account_number), count(DISTINCT company_name),
               count(DISTINCT (account_number, company_name))
        FROM (SELECT *, {MONTH} AS month_start, unnest(['month', 'quarter', 'year']) AS grain FROM posted_ledger)
        WHERE {NAMED_COMPANY} AND month_start IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    expected = [
        tuple(row.values()) for row in run_sql(counts_sql, data_dir).to_pylist()
    ]
    estimated = sorted(queries.approx_activity_rollup(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert all(
        all(map(is_near, row[3:], exact[3:])) for row, exact in zip(estimated, expected)
    )
