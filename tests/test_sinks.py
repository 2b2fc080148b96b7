from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyloom.session import run_concurrently
from tallyloom.sinks import catalog, logged
from tallyloom.sinks.catalog import (
    append,
    append_batch,
    count_batches,
    overwrite,
    refresh_and_read,
    rewriting,
)
from tallyloom.sinks.logged import CommitLogTable
from tallyloom.sinks.scratch import get_shared_folder, short_lived_stages, stage
from tallyloom.sinks.upserts import UpsertTable
from tallyloom.sources.folders import Folder
from tests.builders import make_df
from tests.compare import to_multiset


def test_append_creates_table_then_matches_columns_by_name(spark, space):
    assert (
        append(make_df(spark, "a string, b string", [("a1", "b1")]), space.table("t"))
        == 1
    )
    assert (
        append(
            make_df(spark, "B string, a string", [("b2", "a2")] * 2), space.table("t")
        )
        == 2
    )
    assert to_multiset(space.read("t")) == Counter({("a1", "b1"): 1, ("a2", "b2"): 2})


def test_append_rejects_missing_columns(spark, space):
    append(make_df(spark, "a string, b string", [("a1", "b1")]), space.table("t"))
    with pytest.raises(ValueError, match="differ in the columns b"):
        append(make_df(spark, "a string", [("a2",)]), space.table("t"))
    assert space.read("t").count() == 1


def test_parquet_path_can_be_read_as_table(spark, awkward_dir):
    mapping_df = refresh_and_read(spark, f"parquet.`{awkward_dir}/gl_mapping.parquet`")
    assert mapping_df.columns == ["account_no", "gl_name", "gl_category"]


def test_overwrite_replaces_schema(spark, space):
    overwrite(make_df(spark, "old string", [("x",)]), space.table("t"))
    assert overwrite(make_df(spark, "new int", []), space.table("t")) == 0
    assert space.read("t").dtypes == [("new", "int")]


def test_replayed_batch_overwrites_only_its_own_rows(spark, space):
    for value, writer, batch_id in [
        (1, "a", 0),
        (2, "a", 1),
        (3, "a", 1),
        (4, "it's b", 0),
    ]:
        append_batch(
            make_df(spark, "value int", [(value,)]), space.table("t"), batch_id, writer
        )
    assert to_multiset(space.read("t")) == Counter(
        [(1, "a", 0), (3, "a", 1), (4, "it's b", 0)]
    )


def test_upsert_appends_only_changes_until_log_is_compacted(spark, space):
    table = UpsertTable(
        spark, space.table("t"), ["key"], shown="value > 0", compact_after=2
    )
    table.upsert(make_df(spark, "key int, value int", [(1, 1), (2, 2), (None, 3)]))
    initial_files = set(space.read("t").inputFiles())
    table.upsert(make_df(spark, "key int, value int", [(None, 4)]))
    assert (
        initial_files < set(space.read("t").inputFiles())
        and space.read("t_changes_a").count() == 4
    )
    for value in (5, 6, 0):
        table.upsert(make_df(spark, "key int, value int", [(2, value)]))
        assert to_multiset(space.read("t")) == Counter(
            [(1, 1), (None, 4), (2, value)][: 3 if value else 2]
        )
    assert (
        count_batches(spark, space.table("t_changes_a")) == 1
        and space.read("t_changes_a").count() == 2
    )


def test_upsert_is_atomic_on_task_failure(spark, space):
    table = UpsertTable(spark, space.table("t"), ["id"])
    table.upsert(spark.range(4).selectExpr("id", "'old' AS value"))
    with pytest.raises(Exception, match="stopped midway"):
        table.upsert(
            spark.range(4).selectExpr(
                "id", "IF(id = 3, raise_error('stopped midway'), 'new') AS value"
            )
        )
    assert to_multiset(space.read("t"), "value") == Counter({("old",): 4})


def test_rewrite_interrupted_between_renames_is_readable_and_recovers_on_next_write(
    spark, space, monkeypatch
):
    overwrite(spark.range(3), space.table("t"))
    with monkeypatch.context() as patcher, rewriting(
        spark, space.table("t")
    ) as write_staging:
        write_staging(spark.range(10, 13), [])
        assert to_multiset(space.read("t")) == to_multiset(spark.range(3))
        patcher.setattr(catalog, "_finish_switch", lambda *_: None)
    assert to_multiset(space.read("t")) == to_multiset(spark.range(10, 13))
    append(spark.range(13, 14), space.table("t"))
    assert to_multiset(spark.table(space.table("t"))) == to_multiset(
        spark.range(10, 14)
    )


def test_load_interrupted_before_commit_never_becomes_visible(
    spark, space, monkeypatch
):
    table = CommitLogTable(spark, space.table("t"), "unit")

    def load_rows(*rows):
        df = make_df(spark, "unit string, value int", list(rows))
        table.load(df, df.select("unit").distinct())

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    load_rows(("a", 1), ("b", 1))
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(logged, "append", raise_interrupt)
        load_rows(("a", 2), ("c", 2))
    assert to_multiset(space.read("t")) == Counter([("a", 1), ("b", 1)])
    load_rows(("a", 3), ("a", 3))
    assert to_multiset(space.read("t")) == Counter([("a", 3), ("a", 3), ("b", 1)])


def test_stage_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri) for path in stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session)


def test_staging_scope_cleans_up_only_its_own_files_across_threads(spark):
    outer_df = stage(spark.range(3))
    with short_lived_stages(spark):
        scoped_df = run_concurrently(spark, {"rows": lambda: stage(spark.range(3))})[
            "rows"
        ]
        assert scoped_df.count() == 3
    assert not any(Folder(spark, path).exists() for path in scoped_df.inputFiles())
    assert outer_df.count() == stage(outer_df).count() == 3


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"sound": spark.range(1).count, "broken": lambda: 1 / 0}
        )
