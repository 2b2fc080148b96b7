"""Check that duplicate detection avoids shuffling the whole ledger."""

import pytest

from tallyloom.operators import joins
from tallyloom.quality.findings import find_duplicate_records
from tallyloom.session import scoped_settings
from tallyloom.sinks.scratch import stage
from tests.builders import make_df, make_ledger_row
from tests.plans import capture_write_plans


def test_duplicate_detection_avoids_sort_merge_join_without_auto_broadcast(spark):
    ledger = make_df(
        spark,
        "structured_ledger",
        [make_ledger_row(cost=float(n % 15)) for n in range(20)],
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not any(
            "SortMergeJoin" in plan
            for plan in capture_write_plans(
                lambda: stage(find_duplicate_records(ledger))
            )
        )


@pytest.mark.parametrize(("max_words", "most_passed"), [(2**22, 2_000), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_passed
):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS record")
    passed_ids = [
        row.id
        for row in joins.apply_bloom_filter(
            df, df.filter("id < 1000"), "record", max_words
        ).collect()
    ]
    assert (
        set(range(1000)) <= set(passed_ids)
        and len(set(passed_ids)) == len(passed_ids) <= most_passed
    )
