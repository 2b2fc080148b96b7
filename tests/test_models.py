import math
import random
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.functions.sql import CENTS, FINITE, IN_RANGE, MONTH, NAMED_COMPANY
from tallyloom.mapping.sql import CATEGORIES
from tallyloom.models import queries
from tallyloom.models.anomalies import score_anomalies
from tallyloom.models.categories import predict_categories
from tallyloom.models.forecast import forecast_movements
from tallyloom.models.layouts import detect_layouts
from tallyloom.models.peers import cluster_companies
from tallyloom.sheets.melt import LAYOUT_ROWS
from tallyloom.sources.tables import read_table
from tests.builders import (
    make_cell_rows,
    make_metadata_entry,
    make_df,
    make_ledger_row,
    make_trial_balance,
)
from tests.compare import assert_same_rows, run_sql


def test_category_classifier_meets_holdout_accuracy_threshold(spark, sample_dir):
    accounts_sql = f"""
        SELECT account_number, gl_category FROM
        (SELECT account_number FROM structured_ledger UNION SELECT account_no FROM gl_mapping)
        LEFT JOIN {CATEGORIES} USING (account_number) WHERE account_number IS NOT NULL ORDER BY 1"""
    rows = sorted(queries.category_classifier(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        tuple(row.values()) for row in run_sql(accounts_sql, sample_dir).to_pylist()
    ]
    assert {row.predicted_category for row in rows} <= {
        row.known_category for row in rows if row.split == "train"
    }
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert (
        statistics.mean(
            row.predicted_category == row.known_category
            for row in rows
            if row.split == "test"
        )
        >= 0.75
    )


def test_category_classifier_ignores_holdout_labels_and_scores_unnamed_accounts(
    spark, tmp_path
):
    mapped = [
        (41001, "Office rent", "Premises"),
        (81001, "Wages", ""),
        (41005, "Office rent", "Only held out"),
    ]
    unmapped = [
        make_ledger_row(account_number=5, account_name=" WAGES "),
        make_ledger_row(account_number=41002, account_name=None),
    ]
    mapping = make_df(spark, "gl_mapping", mapped)
    ledger = make_df(spark, "structured_ledger", unmapped)
    predictions = predict_categories(mapping, ledger, f"{tmp_path}/m")
    assert {
        row.account_number: (row.split, row.predicted_category)
        for row in predictions.collect()
    } == {
        41001: ("train", "Premises"),
        81001: ("train", ""),
        41005: ("test", "Premises"),
        5: ("suggest", ""),
        41002: ("suggest", "Premises"),
    }


def test_layout_detection_meets_holdout_accuracy_threshold(spark, sample_dir):
    in_bounds = " AND ".join(f"{name} BETWEEN 1 AND last_row" for name in LAYOUT_ROWS)
    labels_sql = f"""
        FROM (SELECT file_name, sheet_name, max(row_idx) AS last_row FROM sheet_cells GROUP BY ALL)
        JOIN sheet_metadata USING (file_name, sheet_name) WHERE {in_bounds}
        QUALIFY entry_id = min(entry_id) OVER (PARTITION BY file_name, sheet_name) AND entry_id % 5 = 0"""
    labels = {
        (row["file_name"], row["sheet_name"]): tuple(row[name] for name in LAYOUT_ROWS)
        for row in run_sql(labels_sql, sample_dir).to_pylist()
    }
    held_out = queries.sheet_layout_detection(spark, sample_dir).where("split = 'test'")
    predictions = {row[:2]: row[3:] for row in held_out.collect()}
    assert predictions.keys() == labels.keys() and len(labels) >= 10
    assert (
        statistics.mean(predictions[sheet] == labels[sheet] for sheet in labels) >= 0.8
    )


def test_layout_detection_handles_reordered_headers_and_cover_sheets(spark, tmp_path):
    companies, dates, metrics, *body = training_sheet = make_trial_balance(
        *[[40000 + n, "Rent paid", n, n] for n in range(9)]
    )
    reordered_sheet = [["Some title"], [], metrics, companies, dates, [], *body]
    sheets = {
        "known": training_sheet,
        "new": reordered_sheet,
        "cover": [["Signed off"]],
    }
    cells = make_df(
        spark,
        "sheet_cells",
        [
            row
            for name in sheets
            for row in make_cell_rows(name, "Balances", sheets[name])
        ],
    )
    layouts = detect_layouts(
        cells,
        make_df(spark, "sheet_metadata", [make_metadata_entry(1, "known")]),
        f"{tmp_path}/m",
    )
    assert {row.file_name: row[2:] for row in layouts.collect()} == {
        "known": ("train", 1, 2, 3, 4),
        "new": ("suggest", 4, 5, 3, 7),
        "cover": ("suggest", None, None, None, None),
    }
    untrained_layouts = detect_layouts(
        cells, make_df(spark, "sheet_metadata", []), f"{tmp_path}/none"
    )
    assert {row[2:] for row in untrained_layouts.collect()} == {
        ("suggest", None, None, None, None)
    }


def test_forecasts_cover_every_series_with_enough_history(spark, data_dir):
    series_sql = f"""
        WITH monthly AS (
            SELECT company_name, account_number, {MONTH} AS month_start, avg({FINITE}) AS actual FROM structured_ledger
            WHERE metric = 'MTD' AND {IN_RANGE} AND {NAMED_COMPANY} AND isfinite(cost) GROUP BY ALL)
        SELECT company_name, account_number, month_start, actual, baseline
        FROM (SELECT company_name, account_number, arg_max(actual, m.month_start) AS baseline,
                     unnest([DATE '2024-10-01', DATE '2024-11-01', DATE '2024-12-01']) AS month_start
              FROM monthly m WHERE m.month_start < '2024-10-01' GROUP BY 1, 2 HAVING count(*) >= 12)
        LEFT JOIN monthly USING (company_name, account_number, month_start)"""
    forecasts = queries.cost_forecast(spark, data_dir).toArrow()
    assert_same_rows(forecasts.drop_columns("forecast"), run_sql(series_sql, data_dir))
    assert forecasts.num_rows and all(
        map(math.isfinite, forecasts["forecast"].to_pylist())
    )


def test_forecasts_beat_naive_baseline_without_data_leakage(spark, sample_dir):
    ledger = read_table(spark, sample_dir, "structured_ledger")
    forecasts = forecast_movements(ledger, date(2024, 10, 1))
    rows = forecasts.where("actual IS NOT NULL").collect()
    assert (
        statistics.median(
            abs(row.forecast / row.actual - 1) for row in rows if row.actual
        )
        <= 0.25
    )
    assert sum(abs(row.forecast - row.actual) for row in rows) < sum(
        abs(row.baseline - row.actual) for row in rows
    )
    without_holdout = forecast_movements(
        ledger.where(~F.col("date_text").like("1_/__/2024")), date(2024, 10, 1)
    )
    assert_same_rows(
        without_holdout.drop("actual").toArrow(), forecasts.drop("actual").toArrow()
    )


def test_forecasts_capture_strong_seasonality_and_growth(spark):
    rng = random.Random(2)
    patterns = {
        50000: lambda month: (3 if month % 12 == 0 else 1) * rng.uniform(0.98, 1.02),
        50001: lambda month: rng.uniform(0.98, 1.02)
        * (100 if month == 12 and rng.random() < 0.3 else 1),
        50002: lambda month: rng.uniform(0.98, 1.02),
        60000: lambda month: 20 if month % 12 == 0 else 1,
        70000: lambda month: 2.5 ** (month / 12) * rng.uniform(0.98, 1.02),
    }
    rows = [
        make_ledger_row(
            company_name=name,
            account_number=account,
            date_text=f"{month:02d}/28/{2023 + year}",
            cost=cost,
        )
        for name in "ABCDEFG"
        for account, pattern in patterns.items()
        for year in (0, 1)
        for month in range(1, 13)
        for cost in [100.0 * pattern(12 * year + month)]
    ]
    forecasts = forecast_movements(
        make_df(spark, "structured_ledger", rows), date(2024, 10, 1)
    ).collect()
    assert len(forecasts) == 7 * 5 * 3
    assert [row for row in forecasts if abs(row.forecast / row.actual - 1) > 0.1] == []


def test_companies_are_assigned_to_nearest_stored_centroid(spark, space, data_dir):
    amounts_sql = f"""
        SELECT company_name, gl_category, CAST(sum(abs({CENTS})) AS DOUBLE) AS amount FROM posted_ledger
        WHERE {NAMED_COMPANY} AND gl_category IS NOT NULL GROUP BY ALL HAVING amount > 0"""
    wide = (
        run_sql(amounts_sql, data_dir)
        .to_pandas()
        .pivot(index="company_name", columns="gl_category", values="amount")
    )
    profiles = wide.fillna(0).div(wide.sum(axis=1), axis=0)
    actual = cluster_companies(
        read_table(spark, data_dir, "posted_ledger"), space.table("means")
    ).toPandas()
    assert sorted(actual.company_name) == sorted(profiles.index) and set(
        actual.cluster_id
    ) <= set(range(6))
    actual = actual.set_index("company_name").loc[profiles.index]

    centroids = profiles.groupby(actual.cluster_id).mean()
    stored = (
        space.read("means")
        .toPandas()
        .pivot(index="cluster_id", columns="gl_category", values="mean_share")
    )
    assert np.allclose(stored, centroids) and np.allclose(
        actual.gross.astype(float), wide.sum(axis=1)
    )
    assert np.allclose(
        actual.distance,
        np.linalg.norm(
            profiles.values - centroids.loc[actual.cluster_id].values, axis=1
        ),
    )
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert np.mean(actual.distance <= min_distances + 1e-9) >= 0.95
    assert (actual.distance**2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("december", [3, 20])
def test_injected_anomalies_rank_first_with_correct_reasons(spark, december):
    # The anomalies are synthetic: a 100x amount, a flipped sign and an account used only once.
    rng = random.Random(5)
    rows = [
        make_ledger_row(
            company_name=name,
            date_text=f"{month:02d}/28/{year}",
            cost=base_cost * seasonality * rng.uniform(0.9, 1.1),
        )
        for name, base_cost in zip("ABCDEFGH", [10, 1e6, 300, 45, 7e3, 80, 2e4, 600])
        for year in (2023, 2024)
        for month, seasonality in enumerate([1] * 11 + [december], start=1)
    ]
    rows[3] |= {"cost": rows[3]["cost"] * 100, "file_name": "size"}
    rows[30] |= {"cost": -rows[30]["cost"], "file_name": "sign"}
    rows += [
        make_ledger_row(company_name="A", account_number=77777, file_name="rarity")
    ]
    unscorable = [
        make_ledger_row(cost=None),
        make_ledger_row(cost=0.0),
        make_ledger_row(cost=math.nan),
        make_ledger_row(account_number=None),
    ]
    mapping = make_df(spark, "gl_mapping", [(50000, "Rent", "Premises")])
    ranked = sorted(
        score_anomalies(
            make_df(spark, "structured_ledger", rows + unscorable), mapping
        ).collect()
    )
    assert {(row.file_name, row.reason) for row in ranked[:3]} == {
        (name, name) for name in ("size", "sign", "rarity")
    }
    assert [(row.score, row.reason) for row in ranked[-4:]] == [(0, None)] * 4
    assert all(
        row.expected_cost == pytest.approx(row.cost, rel=0.2)
        for row in ranked
        if row.date_text[:2] == "12"
    )


def test_anomaly_ranking_meets_recall_threshold_on_sample_ledger(spark, sample_dir):
    # The anomalies are synthetic: about 1 in 500 company rows gets a flipped sign, and another a 100x cost.
    bucket = f"IF({NAMED_COMPANY} AND {IN_RANGE} AND cost != 0, pmod(hash(file_name, cost), 500), NULL)"
    ledger = read_table(spark, sample_dir, "structured_ledger").withColumns(
        {
            "file_name": F.expr(
                f"CASE {bucket} WHEN 0 THEN 'sign' WHEN 1 THEN 'size' ELSE file_name END"
            ),
            "cost": F.expr(
                f"cost * CASE {bucket} WHEN 0 THEN -1 WHEN 1 THEN 100 ELSE 1 END"
            ),
        }
    )
    ranked = score_anomalies(ledger, read_table(spark, sample_dir, "gl_mapping"))
    is_detected = F.expr(
        f"int(review_rank <= {ledger.count() // 50} AND reason = file_name)"
    )
    recall = dict(
        ranked.where("file_name IN ('sign', 'size')")
        .groupBy("file_name")
        .agg(F.avg(is_detected))
        .collect()
    )
    assert recall["sign"] >= 0.9 and recall["size"] >= 0.9


def test_every_ledger_row_gets_a_finite_score_and_a_rank(spark, awkward_dir):
    ranked = sorted(queries.ledger_anomaly_scores(spark, awkward_dir).collect())
    n_rows = read_table(spark, awkward_dir, "structured_ledger").count()
    assert [row.review_rank for row in ranked] == list(range(1, n_rows + 1))
    scores = [row.score for row in ranked]
    assert (
        scores == sorted(scores, reverse=True)
        and scores[-1] == pytest.approx(0)
        and math.isfinite(scores[0])
    )
