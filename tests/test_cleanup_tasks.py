"""Test that the number of tasks used to deduplicate loads scales with the row count."""

from tallyloom.ledger.repairs import remove_repeated_loads
from tallyloom.operators import sizing
from tallyloom.session import scoped_settings
from tests.builders import make_df, make_ledger_row
from tests.plans import get_max_stage_tasks


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    posted_df = make_df(
        spark, "posted_ledger", [make_ledger_row(cost=float(n)) for n in range(300)]
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            get_max_stage_tasks(spark, lambda: remove_repeated_loads(posted_df)) >= 30
        )
