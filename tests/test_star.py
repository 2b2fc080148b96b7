from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.dates import DateRule
from tallyloom.sinks.catalog import append, overwrite
from tallyloom.star.build import StarTables, build_keyed_star, build_star
from tallyloom.star.publish import PublishedStar
from tallyloom.star.refresh import join_fact_to_dimensions, refresh_star
from tests.builders import make_df, make_ledger_row
from tests.compare import to_multiset

ROWS = [
    make_ledger_row(cost=1.005),
    make_ledger_row(cost=1.005),
    make_ledger_row(company_name=None, date_text="1/5/2024"),
]


@pytest.fixture
def tables(space):
    return StarTables.in_database(space.database)


@pytest.fixture
def source(spark, space):
    overwrite(make_df(spark, "posted_ledger", ROWS), space.table("source"))
    return space.table("source")


def test_build_overwrites_existing_tables_and_returns_row_counts(spark, source, tables):
    overwrite(spark.range(5), tables.dim_date)
    counts = build_star(spark, source, tables)
    assert counts == {
        "source": 3,
        "dim_account": 1,
        "dim_company": 2,
        "dim_date": 2,
        "fact_ledger": 3,
    }
    assert to_multiset(spark.table(tables.dim_date)) == Counter(
        [(*[None] * 5, 1), (date(2024, 1, 31), 2024, 1, 1, 31, 2)]
    )
    assert to_multiset(
        spark.table(tables.fact_ledger), "ledger_id", "company_name", "cost"
    ) == Counter(
        [(1, None, 10), (2, "North", Decimal("1.01")), (3, "North", Decimal("1.01"))]
    )


def test_unparseable_date_fails_strict_build_before_any_table_is_written(
    spark, source, tables
):
    with pytest.raises(Exception, match="unreadable date: 1/5/2024"):
        build_star(spark, source, tables, DateRule(fail_if_unreadable=True))
    assert not any(map(spark.catalog.tableExists, vars(tables).values()))


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz", "string"])
def test_build_supports_other_date_types_and_formats(spark, space, tables, kind):
    ledger_df = make_df(spark, "posted_ledger", ROWS).drop("date_text")
    overwrite(
        ledger_df.withColumn("Date", F.lit("2024-03-31 23:30").cast(kind)),
        space.table("typed"),
    )
    build_star(
        spark,
        space.table("typed"),
        tables,
        DateRule("Date", "yyyy-MM-dd HH:mm", fail_if_unreadable=True),
    )
    assert to_multiset(spark.table(tables.dim_date), "full_date") == Counter(
        [(date(2024, 3, 31),)]
    )


def test_refresh_preserves_surrogate_keys_and_is_idempotent(spark, source, tables):
    build_keyed_star(spark, source, tables)
    batch_df = make_df(
        spark,
        "posted_ledger",
        [make_ledger_row(company_name=name) for name in ("South", "East", None)],
    )
    assert refresh_star(batch_df, tables, 1) == {"account": 1, "company": 2, "date": 2}
    refresh_star(batch_df, tables, 1)
    assert to_multiset(spark.table(tables.dim_company)) == Counter(
        [(None, 1), ("North", 2), ("East", 3), ("South", 4)]
    )
    assert to_multiset(join_fact_to_dimensions(spark, tables), "company_id") == Counter(
        {(1,): 2, (2,): 2, (3,): 1, (4,): 1}
    )


def test_readers_see_previous_version_until_resumed_rebuild_publishes(
    spark, space, source
):
    star = PublishedStar(spark, space.database)
    with pytest.raises(LookupError):
        star.tables()
    assert star.rebuild(source) == ["dimensions", "published"]
    initial_counts = star.row_counts()
    append(
        make_df(spark, "posted_ledger", [make_ledger_row(company_name="South")]), source
    )
    next(star.rebuild_steps(source))
    assert star.row_counts() == initial_counts
    assert star.rebuild(source) == ["published"]
    assert star.row_counts() == initial_counts | {"dim_company": 3, "fact_ledger": 4}


def test_interrupted_rebuild_restarts_from_scratch_if_source_changed(
    spark, space, source
):
    star = PublishedStar(spark, space.database)
    next(star.rebuild_steps(source))
    append(
        make_df(spark, "posted_ledger", [make_ledger_row(company_name="South")]), source
    )
    assert star.rebuild(source) == ["dimensions", "published"]
    assert star.row_counts()["dim_company"] == 3
