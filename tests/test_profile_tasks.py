"""Check that the number of profiling tasks scales with the row count."""

from tallyloom.operators import sizing
from tallyloom.quality.profile import store_profile
from tallyloom.session import scoped_settings, get_shuffle_partitions
from tests.builders import make_df, make_ledger_row
from tests.plans import get_max_stage_tasks


def test_profile_task_count_scales_with_row_count(spark, space, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    ledger = space.view(
        make_df(
            spark,
            "structured_ledger",
            [make_ledger_row(cost=float(n)) for n in range(300)],
        )
    )
    partitions_before = get_shuffle_partitions(spark)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            get_max_stage_tasks(
                spark, lambda: store_profile(spark, ledger, space.table("profile"))
            )
            >= 30
        )
    assert get_shuffle_partitions(spark) == partitions_before
