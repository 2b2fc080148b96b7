"""Test that anomaly scoring keeps each company in one partition unless the company is large."""

import re

import pytest

from tallyloom.models import anomalies
from tests.builders import make_df, make_ledger_row
from tests.plans import capture_write_plans


def test_repartitions_by_company_and_scores_match_large_company_path(
    spark, monkeypatch
):
    rows = [
        make_ledger_row(
            company_name=company,
            date_text=f"{month:02d}/28/2024",
            cost=100.0 * n_months + month**2,
        )
        for company, n_months in (("North", 12), (None, 9), ("", 5), ("South", 3))
        for month in range(1, n_months + 1)
    ]
    inputs = (
        make_df(spark, "structured_ledger", rows),
        make_df(spark, "gl_mapping", [(50000, "Rent", "Rent")]),
    )
    results = []
    plans = capture_write_plans(
        lambda: results.append(anomalies.score_anomalies(*inputs))
    )
    assert any(
        re.search(r"hashpartitioning\(company_name, \d+\), REPARTITION", plan)
        for plan in plans
    )
    monkeypatch.setattr(anomalies, "COMPANY_ROWS_PER_TASK", 6)
    results.append(anomalies.score_anomalies(*inputs))
    colocated_scores, split_scores = (
        {row.cost: row.score for row in df.collect()} for df in results
    )
    assert len(colocated_scores) == results[1].count() == len(
        rows
    ) and split_scores == pytest.approx(colocated_scores, abs=2e-6)
