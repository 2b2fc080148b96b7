import random
from collections import Counter
from datetime import date, datetime
from math import inf, nan

import pytest

from tallyloom.errors import ControlTotalError
from tallyloom.ledger import compaction, repairs
from tallyloom.ledger.compaction import compact_ledger
from tallyloom.ledger.loads import (
    append_ledger,
    load_validated,
    replace_files,
    overwrite_file_rows,
)
from tallyloom.ledger.repairs import recategorize, remove_repeated_loads
from tallyloom.ledger.restatements import (
    merge_balances,
    initialize_balances,
    read_balances,
    find_restatements,
)
from tallyloom.mapping import sql as mapping_sql
from tallyloom.mapping.edits import (
    apply_edits,
    build_category_history,
    read_mapping_table,
    seed_mapping_table,
)
from tallyloom.mapping.enrich import enrich
from tallyloom.settings import AccountRange
from tallyloom.sinks.catalog import append
from tallyloom.sources.tables import read_table, read_tables
from tests.builders import make_df, make_ledger_row
from tests.compare import assert_same_rows, to_multiset, run_sql


@pytest.fixture
def mapping(spark):
    rows = [
        (40000, "Rent", "b"),
        (40000, "Rent", "B"),
        (100000, "Tax", "A"),
        (100000, "Tax", None),
        (None, "?", "C"),
    ]
    return make_df(spark, "gl_mapping", rows)


def test_enrich_includes_range_bounds_and_does_not_duplicate_rows(spark, mapping):
    accounts = [None, 39999, 40000, 50000, 100000, 100001]
    ledger = make_df(
        spark,
        "structured_ledger",
        [make_ledger_row(account_number=account) for account in accounts],
    )
    enriched = to_multiset(enrich(ledger, mapping), "account_number", "gl_category")
    assert enriched == Counter([(40000, "B"), (50000, None), (100000, None)])


def test_account_range_is_configurable(spark, space, mapping):
    ledger = make_df(
        spark,
        "structured_ledger",
        [make_ledger_row(account_number=account) for account in (1, 2, 40000)],
    )
    assert (
        append_ledger(ledger, mapping, space.table("ledger"), AccountRange(1, 2)) == 2
    )
    with pytest.raises(ValueError, match="is empty"):
        AccountRange(2, 1)


def test_replace_files_overwrites_resent_files_and_skips_unchanged_files(
    spark, space, mapping
):
    table = space.table("ledger")
    overwrite_file_rows(
        make_df(
            spark, "posted_ledger", [make_ledger_row(file_name=name) for name in "aabc"]
        ),
        table,
    )
    resent = [make_ledger_row(file_name="b", cost=2.0)] * 2 + [
        make_ledger_row(file_name="c", account_number=1)
    ]
    rows_written = [
        replace_files(make_df(spark, "structured_ledger", resent), mapping, table)
        for _ in range(2)
    ]
    assert rows_written == [2, 0]
    assert to_multiset(space.read("ledger"), "file_name", "cost") == Counter(
        {("a", 10.0): 2, ("b", 2.0): 2}
    )


def test_validated_load_accepts_quarantines_or_ignores_every_row(
    spark, space, awkward_dir
):
    ledger, mapping = read_tables(spark, awkward_dir, "structured_ledger", "gl_mapping")
    counts = load_validated(
        ledger, mapping, space.table("ledger"), space.table("quarantine")
    )
    assert sum(counts.values()) == ledger.count()
    assert 0 < counts["accepted"] == space.read("ledger").dropna().count()


def test_category_backfill_is_idempotent(spark, space, awkward_dir):
    table = space.copy("posted_ledger", "ledger")
    mapping = read_table(spark, awkward_dir, "gl_mapping")
    assert not recategorize(spark, table, mapping).isEmpty()
    assert recategorize(spark, table, mapping).isEmpty()
    expected = run_sql("SELECT * EXCLUDE (gl_category) FROM posted_ledger", awkward_dir)
    assert_same_rows(space.read("ledger").drop("gl_category").toArrow(), expected)


def test_backfill_that_would_add_rows_leaves_table_unchanged(
    spark, space, mapping, monkeypatch
):
    table = space.copy("posted_ledger", "ledger")
    files_before = space.read("ledger").inputFiles()
    conflicting_mapping = mapping.withColumnRenamed("account_no", "account_number")
    monkeypatch.setattr(repairs, "account_categories", lambda _: conflicting_mapping)
    with pytest.raises(ControlTotalError):
        recategorize(spark, table, mapping)
    assert space.read("ledger").inputFiles() == files_before


def test_cleanup_removes_duplicate_loads_but_keeps_duplicates_within_a_file(spark):
    copies = {
        ("thrice", 1.0): 6,
        ("thrice", 2.0): 9,
        ("once", 1.0): 144,
        ("once", 2.0): 233,
    }
    rows = [
        make_ledger_row(file_name=name, cost=cost)
        for name, cost in Counter(copies).elements()
    ]
    cleanup = remove_repeated_loads(make_df(spark, "posted_ledger", rows))
    assert to_multiset(cleanup.summary) == Counter(
        [("thrice", 3, 15, 5, 8), ("once", 1, 377, 377, 610)]
    )
    assert to_multiset(cleanup.rows, "file_name", "cost") == Counter(
        copies | {("thrice", 1.0): 2, ("thrice", 2.0): 3}
    )


def test_cleanup_preserves_non_finite_costs(spark):
    costs = [inf, -inf, nan, 1.0]
    cleanup = remove_repeated_loads(
        make_df(
            spark, "posted_ledger", [make_ledger_row(cost=cost) for cost in costs * 2]
        )
    )
    assert sorted(str(row.cost) for row in cleanup.rows.collect()) == sorted(
        map(str, costs)
    )


def test_compaction_scales_file_count_with_partition_size(spark, space, mapping):
    table = space.table("ledger")
    rng = random.Random(3)
    row_counts = {"01/31/2024": 6000, "02/29/2024": 30, "never": 30}
    rows = [
        make_ledger_row(date_text=day, cost=rng.random())
        for day in Counter(row_counts).elements()
    ]
    append(make_df(spark, "posted_ledger", rows).repartition(20), table)
    rows_before = to_multiset(space.read("ledger"))
    counts = compact_ledger(spark, table, target_file_bytes=15_000)
    files_per_month = Counter(
        path.split("/")[-2] for path in space.read("ledger").inputFiles()
    )
    assert counts == {"files_before": 20, "files_after": 6} and sorted(
        files_per_month.values()
    ) == [1, 1, 4]
    assert compact_ledger(spark, table) == {"files_before": 6, "files_after": 3}
    assert to_multiset(space.read("ledger").drop("month_start")) == rows_before
    append_ledger(
        make_df(spark, "structured_ledger", [make_ledger_row()]), mapping, table
    )
    assert space.read("ledger").filter("month_start = '2024-01-01'").count() == 6001


def test_compaction_that_would_drop_undated_rows_leaves_table_unchanged(
    spark, space, monkeypatch
):
    table = space.copy("posted_ledger", "ledger")
    files_before = space.read("ledger").inputFiles()
    monkeypatch.setattr(
        compaction, "lookup", lambda df, layout, on: df.join(layout, on)
    )
    with pytest.raises(ControlTotalError):
        compact_ledger(spark, table)
    assert space.read("ledger").inputFiles() == files_before


def test_restatements_count_every_version_but_list_only_changes(spark):
    costs = {1: 10.0, 2: 10.001, 3: 12.0, 4: 10.0}
    rows = [
        make_ledger_row(
            file_name=f"v{day}", received_at=datetime(2024, 2, day), cost=costs[day]
        )
        for day in costs
    ]
    actual = find_restatements(make_df(spark, "structured_ledger", rows))
    assert to_multiset(actual, "version_no", "previous_file", "difference") == Counter(
        [(3, "v2", 2), (4, "v3", -2)]
    )


def test_repeated_merge_leaves_balances_unchanged(spark, space):
    table = space.table("balances")
    initialize_balances(
        make_df(
            spark,
            "posted_ledger",
            [make_ledger_row(company_name=name) for name in "ABC"],
        ),
        table,
    )
    costs = {"B": 10.0, "C": 11.0, "D": 12.0, None: 13.0, "E": None}
    changes = make_df(
        spark,
        "structured_ledger",
        [make_ledger_row(company_name=name, cost=costs[name]) for name in costs],
    )
    merge_balances(changes, table, space.table("quarantine"))
    first_run = to_multiset(
        read_balances(spark, table), "company_name", "cost", "outcome"
    )
    assert first_run == Counter(
        [
            ("A", 10, "kept"),
            ("B", 10, "confirmed"),
            ("C", 11, "updated"),
            ("D", 12, "inserted"),
        ]
    )
    assert to_multiset(space.read("quarantine"), "company_name") == Counter(
        [(None,), ("E",)]
    )
    merge_balances(changes, table, space.table("quarantine"))
    assert to_multiset(read_balances(spark, table), "company_name", "cost") == Counter(
        row[:2] for row in first_run
    )


def test_apply_edits_is_independent_of_batching_and_order(spark, space, awkward_dir):
    mapping, edits = read_tables(spark, awkward_dir, "gl_mapping", "mapping_edits")
    seed_mapping_table(mapping, space.table("mapping"))
    for batch_filter in (
        "edit_kind = 'drop'",
        "year(effective_date) > 2023",
        "year(effective_date) < 2025",
    ):
        apply_edits(edits.filter(batch_filter), space.table("mapping"))
    stored = read_mapping_table(spark, space.table("mapping"))
    assert_same_rows(stored.toArrow(), run_sql(mapping_sql.EDITED_MAPPING, awkward_dir))


def test_history_splits_intervals_only_on_category_change_or_deletion(spark, mapping):
    days = [date(2024, month, 1) for month in (1, 2, 3, 3)]
    changes = [
        ("set", "B"),
        ("drop", None),
        ("set", "overruled that day"),
        ("set", "B"),
    ]
    edits = [
        (edit_id, 40000, *change, None, day)
        for edit_id, (change, day) in enumerate(zip(changes, days))
    ]
    assert to_multiset(
        build_category_history(mapping, make_df(spark, "mapping_edits", edits))
    ) == Counter(
        [
            (40000, None, days[1], "B"),
            (40000, days[2], None, "B"),
            (100000, None, None, None),
        ]
    )
