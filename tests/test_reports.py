"""Check reports and audit screens against hand-calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallyloom.audit.intercompany import compute_eliminations, find_offsetting_pairs
from tallyloom.audit.screens import draw_monetary_unit_sample, find_outliers
from tallyloom.companies.ownership import split_by_ownership
from tallyloom.reports.periods import (
    compute_comparatives,
    derive_movements,
    find_reporting_gaps,
    fit_trends,
)
from tallyloom.reports.statements import compute_subtotals
from tests.builders import make_df, make_ledger_row
from tests.compare import to_multiset


def make_dated_ledger(spark, costs, table="posted_ledger", **overrides):
    return make_df(
        spark,
        table,
        [
            make_ledger_row(date_text=day, cost=cost, **overrides)
            for day, cost in costs.items()
        ],
    )


def test_comparatives_use_calendar_months_not_row_offsets(spark):
    ledger = make_dated_ledger(
        spark,
        {"02/28/2023": -4.0, "03/31/2023": 1.0, "01/31/2024": 10.0, "02/29/2024": 2.0},
    )
    assert compute_comparatives(ledger).orderBy("month_start").tail(1)[0][2:] == (
        date(2024, 2, 1),
        2,
        12,
        13,
        -4,
        1.5,
    )
    assert to_multiset(find_reporting_gaps(ledger)) == Counter(
        [("North", date(2023, 4, 1), date(2023, 12, 1), 9)]
    )


def test_movements_reset_in_january_and_otherwise_require_prior_month(spark):
    balances = {
        "12/31/2023": 90.0,
        "01/31/2024": 5.0,
        "02/29/2024": 12.0,
        "04/30/2024": 20.0,
    }
    reported = make_dated_ledger(
        spark, {"01/31/2024": 5.01, "02/29/2024": 7.02}, "structured_ledger"
    )
    movements = derive_movements(
        make_dated_ledger(spark, balances, "structured_ledger", metric="YTD").union(
            reported
        )
    )
    expected = [(90, None, None), (5, 5, True), (12, 7, False), (20, None, None)]
    assert to_multiset(movements, "ytd", "movement", "agrees") == Counter(expected)


@pytest.mark.parametrize("step, r_squared", [(0.01, pytest.approx(1)), (0, None)])
def test_fit_trends_keeps_cent_precision_on_large_amounts(spark, step, r_squared):
    ledger = make_dated_ledger(
        spark,
        {
            f"{month + 1:02d}/28/2024": 1e12 + month * step
            for month in (0, 1, 2, 5, 8, 11)
        },
    )
    assert fit_trends(ledger).first()[2:] == (6, step, 1e12, r_squared)


def test_depth_distinguishes_subtotals_from_null_groups(spark):
    rows = [
        make_ledger_row(company_name=None),
        make_ledger_row(),
        make_ledger_row(company_name="All Locations"),
    ]
    without_company = compute_subtotals(make_df(spark, "posted_ledger", rows)).filter(
        "company_name IS NULL"
    )
    assert to_multiset(without_company, "depth", "total") == Counter(
        [(4, 10), (3, 20), (2, 20), (1, 20), (0, 20)]
    )


@pytest.mark.parametrize("interval", [250_000, 2_000_000_000])
def test_sampling_selects_first_row_whose_running_total_reaches_sample_point(
    spark, interval
):
    costs = [interval / 2 - 0.01, -0.01, 0.0, interval - 0.01, 2.0 * interval]
    rows = [
        make_ledger_row(account_number=index, cost=cost)
        for index, cost in enumerate(costs)
    ]
    sample = draw_monetary_unit_sample(
        make_df(spark, "posted_ledger", rows), interval, interval // 2
    )
    assert to_multiset(sample, "account_number", "n_hits") == Counter([(1, 1), (4, 2)])


def test_sampling_is_exact_when_totals_exceed_bigint_range(spark):
    sample = draw_monetary_unit_sample(
        make_df(spark, "posted_ledger", [make_ledger_row(cost=9e15)] * 1100)
    )
    assert to_multiset(sample, "n_hits") == Counter({(36_000_000_000,): 1100})


@pytest.mark.parametrize("sign", [1, -1])
def test_outliers_are_strictly_more_than_six_mads_from_median(spark, sign):
    rows = [
        make_ledger_row(cost=sign * cost) for cost in (4, 9, 9, 10, 10, 11, 11, 16.01)
    ]
    outliers = find_outliers(make_df(spark, "posted_ledger", rows))
    assert to_multiset(outliers, "cost", "median_cost", "spread") == Counter(
        [(sign * Decimal("16.01"), sign * 10, 1)]
    )


def test_amount_with_multiple_offsets_is_eliminated_once(spark):
    amounts = [
        ("A", 5.0),
        ("A", 5.0),
        ("B", -5.0),
        ("C", -5.001),
        ("D", 7.0),
        ("D", -7.0),
        ("A", 0.0),
        ("B", -0.0),
    ]
    ledger = make_df(
        spark,
        "structured_ledger",
        [make_ledger_row(company_name=name, cost=cost) for name, cost in amounts],
    )
    assert to_multiset(
        find_offsetting_pairs(ledger), "debit_company", "credit_company"
    ) == Counter([("A", "B"), ("A", "C")])
    assert to_multiset(
        compute_eliminations(ledger), "n_pairs", "eliminated"
    ) == Counter([(1, 5)])


def test_minority_interest_is_remainder_after_effective_ownership(spark):
    tree = make_df(
        spark,
        "company_tree",
        [("Child", "Top", 0.5), ("Grandchild", "Child", 0.5), ("Unknown", "Top", None)],
    )
    rows = [
        make_ledger_row(company_name=name, cost=100.0)
        for name in ("Top", "Child", "Grandchild", "Unknown")
    ]
    expected = [("Top", 2024, 400, 175, 125, 100), ("Child", 2024, 200, 150, 50, 0)]
    assert to_multiset(
        split_by_ownership(tree, make_df(spark, "posted_ledger", rows))
    ) == Counter(expected)
