"""Tests that builds, syncs and repairs shuffle and copy only the required rows across all steps."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from uuid import UUID

import pytest
from pyspark.sql import DataFrameWriter

from docsync.functions.ids import pack_id, unpack_id
from docsync.jobs.sync import replay_safe_commit
from docsync.operators import nesting, selection
from docsync.operators.validation import validate
from docsync.plans.films import MOVIES, PEOPLE, genre_query
from docsync.plans.sync import IndexSync
from docsync.session import create_small_df
from docsync.sources import catalog
from docsync.streaming.documents import merge_changes
from docsync.workspace import stage
from tests import odd_catalog
from tests.odd_catalog import at
from tests.support import (
    assert_same_rows,
    run_reference_query,
    physical_plan,
    collect_rows,
    setting,
    measure_shuffle_bytes,
)

NUM_ROWS = 300
ROW_WIDTH = 4000
FILM_BYTES = NUM_ROWS * ROW_WIDTH
UUIDS = [str(UUID(int=n)) for n in range(NUM_ROWS)]


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(selection, "SMALL_BYTES", 0)
    monkeypatch.setattr(catalog, "RESCAN_BYTES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@contextmanager
def traffic():
    """Sum shuffle bytes (`shuffled`) and row counts (`rows`) for Parquet writes in the block."""
    metrics = Counter()
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, *args, **options):
        original_write(writer, path, *args, **options)
        metrics.update(
            shuffled=measure_shuffle_bytes(writer._df), rows=len(writer._df.collect())
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        yield metrics


@pytest.fixture
def source(spark, tmp_path):
    """Return a factory for catalogs of films with long titles, one genre and one actor each."""

    def make_catalog(**overrides):
        tables = {
            "filmwork": [
                (str(n), "t" * ROW_WIDTH, None, None, at(n)) for n in range(NUM_ROWS)
            ],
            "genre": [("g", "Drama", None, at(0))],
            "person": [(str(n), "Old", at(n)) for n in range(NUM_ROWS)],
            "genre_filmwork": [(str(n), "g") for n in range(NUM_ROWS)],
            "person_filmwork": [(str(n), str(n), "actor") for n in range(NUM_ROWS)],
        }
        return catalog.ParquetCatalog(
            spark, odd_catalog.write(tmp_path / "in", tables | overrides)
        )

    return make_catalog


def test_merge_changes_shuffles_only_embedded_films(source, warehouse):
    tables = source(person_changes=[(1, 1, at(NUM_ROWS), "7", "New", at(NUM_ROWS))])
    target = warehouse.target(PEOPLE.model)
    with traffic() as metrics:
        merge_changes(PEOPLE, tables, target, tables["person_changes"], {})
    assert 0 < metrics["shuffled"] < FILM_BYTES / 10
    assert collect_rows(target.documents(), "id", "fullname", "film_ids.id") == [
        ("7", "New", ["7"])
    ]


def test_replayed_batch_commits_documents_and_rejects_once(source, warehouse):
    updates = [("7", "New"), ("7", None), ("7", None), ("8", None)]
    tables = source(
        person_changes=[(n, 1, at(9), *row, at(n)) for n, row in enumerate(updates)]
    )
    target = warehouse.target(PEOPLE.model)
    for _ in range(2):
        merge_changes(PEOPLE, tables, target, tables["person_changes"], {})
    assert collect_rows(target.documents(), "id", "fullname") == [("7", "New")]
    assert sorted(collect_rows(target.rejects(), "_version")) == [(1,), (2,), (3,)]
    assert [commit.counts for commit in target.commits()] == [
        {"rows": 4, "loaded": 1, "rejected": 3, "records": 1},
        {"rows": 0, "loaded": 0, "rejected": 0, "records": 0},
    ]


def test_list_parts_stay_distributed_when_broadcast_is_disabled(spark):
    links = create_small_df(
        spark, [("hot", key) for key in UUIDS], "id string, child_id string"
    )
    parents = create_small_df(spark, [("hot",)], "id string")
    children = links.select("child_id")
    nested_df = nesting.nest_in_parts(
        parents, links, children, "items", {"key": "child_id"}, 10
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        parts = collect_rows(
            nested_df.filter("_split"), "spark_partition_id()", "_offset", "items.key"
        )
    assert max(Counter(part[0] for part in parts).values()) < len(parts) / 2
    assert sorted(part[1:] for part in parts) == [
        (n, UUIDS[n:][:10]) for n in range(0, NUM_ROWS, 10)
    ]


def test_replay_safe_commit_shuffles_all_people_only_for_two_full_loads(spark, source):
    changes = [
        (n, n, at(NUM_ROWS), str(n), "New", None, None, at(NUM_ROWS + n))
        for n in (1, 2)
    ]
    source_dir = source(
        filmwork=[(str(n), "Old", None, None, at(n)) for n in range(NUM_ROWS)],
        person=[
            ("1", "Credited", at(0)),
            *((key, "n" * ROW_WIDTH, at(0)) for key in UUIDS),
        ],
        filmwork_changes=changes,
    ).folder
    with traffic() as metrics:
        cycles = replay_safe_commit(spark, source_dir)
    assert 0 < metrics["shuffled"] < 3 * NUM_ROWS * ROW_WIDTH
    assert_same_rows(cycles, run_reference_query(source_dir, "replay_safe_commit"))


@pytest.mark.parametrize("spec", [MOVIES, PEOPLE])
def test_links_are_partitioned_by_stored_columns(source, spec):
    keys = re.findall(
        r"Exchange hashpartitioning\(([^,]*),", physical_plan(spec.build(source()))
    )
    assert keys and all(re.fullmatch(r"\w+#\d+", key) for key in keys)


def test_uuids_are_unpacked_without_slicing_bytes(spark):
    packed_df = stage(
        create_small_df(spark, zip(UUIDS), "id string").select(
            pack_id("id").alias("id")
        )
    )
    unpacked_df = packed_df.select(unpack_id("id").alias("id"))
    assert "hex(substr" not in physical_plan(unpacked_df)
    assert_same_rows(unpacked_df, zip(UUIDS))


def test_ids_of_unchanged_documents_are_not_shuffled(spark, warehouse):
    target = warehouse.target(PEOPLE.model)
    ids = [str(n).ljust(ROW_WIDTH) for n in range(NUM_ROWS)]
    for name, upsert_ids in (("a", ids), ("b", ids[:2]), ("c", ids[:1])):
        people = create_small_df(
            spark, [(key, name) for key in upsert_ids], "id string, fullname string"
        )
        target.upsert(validate(people, PEOPLE.model))
    current_df = target.documents().select("id", "fullname")
    assert 0 < measure_shuffle_bytes(current_df) < NUM_ROWS * ROW_WIDTH / 10
    assert_same_rows(current_df, zip(ids, "cb".ljust(NUM_ROWS, "a"), strict=True))


def test_long_lists_reuse_join_shuffle_for_sorting(source):
    tables = source()
    with traffic() as metrics:
        nested_df = genre_query(tables["genre"], tables, part_records=100)
    assert 0 < metrics["shuffled"] < 1.5 * FILM_BYTES
    ids = sorted(map(str, range(NUM_ROWS)))
    expected_parts = [(n, ids[n : n + 100]) for n in range(0, NUM_ROWS, 100)]
    assert sorted(collect_rows(nested_df, "_offset", "film_ids.id")) == expected_parts


@pytest.mark.parametrize("columns", [("child_id", "rank"), ("rank", "child_id")])
def test_long_lists_with_mixed_ids_are_sorted_across_partitions(spark, columns):
    ids = [*UUIDS[:40], *map(str, range(40)), *(f"я{n:020}" for n in range(40))]
    rows = [(key, n % 7) for n, key in enumerate(ids)]
    children = create_small_df(spark, rows, "child_id string, rank int")
    parents = create_small_df(spark, [("a",), ("b",)], "id string")
    links = parents.crossJoin(
        create_small_df(spark, zip([*ids, *ids, "gone"]), "child_id string")
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        struct_fields = {column: column for column in columns}
        nested_df = nesting.nest_in_parts(
            parents, links, children, "items", struct_fields, 25
        )
    records = nesting.explode_records(nested_df, "items", "id").select(
        "id", "item", "record.*"
    )
    sorted_rows = sorted(collect_rows(children, *columns))
    assert_same_rows(
        records, [(key, n, *row) for key in "ab" for n, row in enumerate(sorted_rows)]
    )


def test_linked_rows_of_live_source_are_staged_without_shuffling_films(source):
    live_catalog = source()
    live_catalog.repeatable = False
    with traffic() as metrics:
        linked_catalog = PEOPLE.narrow(live_catalog, live_catalog["person"])
    assert 0 < metrics["shuffled"] < FILM_BYTES / 10
    assert metrics["rows"] == 2 * NUM_ROWS
    result_df = PEOPLE.build(linked_catalog).selectExpr("id", "explode(film_ids.id)")
    assert_same_rows(result_df, [(str(n), str(n)) for n in range(NUM_ROWS)])


@pytest.mark.parametrize(("buckets", "limit"), [(nesting.COUNT_BUCKETS, 0.1), (1, 1.1)])
def test_hot_keys_are_detected_without_shuffling_all_parents(
    spark, monkeypatch, buckets, limit
):
    monkeypatch.setattr(nesting, "COUNT_BUCKETS", buckets)
    pairs = [(str(n).ljust(ROW_WIDTH), n) for n in range(NUM_ROWS)] + [
        ("hot", n) for n in range(11)
    ]
    links = create_small_df(spark, pairs, "id string, child_id bigint")
    parents = create_small_df(spark, zip(dict(pairs)), "id string")
    children = spark.range(NUM_ROWS).toDF("child_id")
    with traffic() as metrics:
        nested_df = nesting.nest_in_parts(
            parents, links, children, "items", {"n": "child_id"}, 10
        )
    assert 0 < metrics["shuffled"] < NUM_ROWS * ROW_WIDTH * limit
    assert_same_rows(
        nested_df.filter("_split").select("id", "_offset"), [("hot", 0), ("hot", 10)]
    )
    assert_same_rows(nested_df.selectExpr("id", "explode(items.n)"), pairs)


def test_short_lists_do_not_shuffle_films_of_long_lists(source):
    tables = source(
        genre=[("g", "Drama", None, at(0)), ("rare", "Noir", None, at(0))],
        genre_filmwork=[("7", "rare"), *((str(n), "g") for n in range(NUM_ROWS))],
    )
    unsplit_df = genre_query(tables["genre"], tables, part_records=100).filter(
        "NOT _split"
    )
    assert 0 < measure_shuffle_bytes(unsplit_df) < FILM_BYTES / 10
    assert collect_rows(unsplit_df, "id", "film_ids.id") == [("rare", ["7"])]


def test_cycle_with_lookback_shuffles_only_linked_people(source, warehouse):
    tables = source(
        filmwork=[(str(n), "Old", None, None, at(n)) for n in range(NUM_ROWS)],
        person=[(str(n), "n" * ROW_WIDTH, at(0)) for n in range(NUM_ROWS)],
        filmwork_changes=[
            (1, 1, at(NUM_ROWS), "7", "Late", None, None, at(NUM_ROWS - 2))
        ],
    )
    sync = IndexSync(MOVIES, warehouse, lookback=timedelta(minutes=15))
    sync.run_cycle(tables, 0)
    with traffic() as metrics:
        sync.run_cycle(tables, 1)
    assert 0 < metrics["shuffled"] < NUM_ROWS * ROW_WIDTH / 10
    late_df = sync.target.documents().filter("_batch_no = 1")
    assert collect_rows(late_df, "id", "title", "actors.id") == [("7", "Late", ["7"])]
