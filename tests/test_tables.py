"""Tests for batch tables, keyed tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from docsync.session import create_small_df
from docsync.workspace import scratch_scope, get_shared_dir, stage
from tests.support import assert_same_rows, physical_plan

SCHEMA = "key string, value int"


@pytest.fixture
def table(warehouse):
    return warehouse.keyed_table("pairs", SCHEMA, ["key"], deleted="value IS NULL")


@pytest.fixture
def pairs(spark):
    return lambda **values: create_small_df(spark, values.items(), SCHEMA)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert table.read().isEmpty() and table.progress() == {}


def test_upsert_applies_latest_update_or_delete_per_key(table, pairs):
    table.upsert(pairs(a=1, b=1, c=1))
    table.upsert(pairs(b=2, d=2))
    table.upsert(pairs(c=None, d=3))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("d", 3)])
    assert "SortMergeJoin" not in physical_plan(table.read())


def test_reopening_table_preserves_data_and_rejects_schema_mismatch(
    warehouse, table, pairs
):
    table.upsert(pairs(a=1))
    assert_same_rows(warehouse.keyed_table("pairs", SCHEMA, ["key"]).read(), [("a", 1)])
    with pytest.raises(ValueError, match="exists as"):
        warehouse.keyed_table("pairs", "key string", ["key"])


def test_batch_is_invisible_until_committed_with_progress(table, pairs):
    batch = table.write(pairs(a=1))
    assert table.read().isEmpty()
    table.commit(batch, progress={"mine": 1})
    table.upsert(pairs(), progress={"yours": 2})
    assert_same_rows(table.read(), [("a", 1)])
    assert table.progress() == {"mine": 1, "yours": 2}


def test_only_first_concurrent_writer_commits(table, pairs):
    first_batch = table.write(pairs(a=1))
    second_batch = table.write(pairs(a=2))
    table.commit(first_batch)
    with pytest.raises(FileExistsError):
        table.commit(second_batch)
    assert_same_rows(table.read(), [("a", 1)])


def test_replace_preserves_snapshot_for_existing_readers(table, pairs):
    table.upsert(pairs(a=1))
    snapshot_df = table.read()
    table.replace(pairs(b=2))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(), [("b", 2)])


def test_unused_folders_lists_replaced_and_abandoned_batches(table, pairs):
    assert table.unused_folders() == []
    replaced_commit = table.upsert(pairs(a=1))
    abandoned_batch = table.write(pairs(b=2))
    table.replace(pairs(c=3))
    table.write(pairs(still_being_written=4))
    unused_folders = [path.rpartition("/")[2] for path in table.unused_folders()]
    assert unused_folders == [*replaced_commit.folders, abandoned_batch.folder]


def test_compaction_preserves_rows_and_skips_large_first_batch(table, pairs):
    expected = {f"k{n}": 0 for n in range(50)}
    first_commit = table.upsert(pairs(**expected), progress={"cursor": 0})
    for n in range(1, 7):
        update = {f"k{n}": n, "k0": n, f"k{n + 20}": None}
        table.upsert(pairs(**update))
        table.compact(max_commits=3)
        expected |= update
        assert len(table.live_commits()) <= 3
    assert_same_rows(
        table.read(), [pair for pair in expected.items() if pair[1] is not None]
    )
    assert table.live_commits()[0] == first_commit and table.progress() == {"cursor": 0}


def test_scratch_scope_removes_only_data_staged_in_scope(spark, pairs):
    outer_df = stage(pairs(a=1))
    shared_dir = Path(get_shared_dir(spark))
    initial_paths = set(shared_dir.iterdir())
    with scratch_scope(spark):
        stage(pairs(b=2))
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths
    assert_same_rows(outer_df, [("a", 1)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
