"""Tests for incremental sync: cursors, pagination, failures and replays."""

from datetime import datetime, timedelta

import pytest

from docsync import (
    Cursor,
    IndexSpec,
    IndexSync,
    Model,
    ParquetCatalog,
    SyncService,
    Warehouse,
)
from docsync.jobs.sync import sync_catalog
from docsync.operators.cursor import read_saved_cursors
from docsync.operators.versions import upsert
from docsync.plans.films import ID_FIELD, MOVIES, NAME_FIELD
from docsync.session import create_small_df
from docsync.sources.catalog import SCHEMAS
from tests.odd_catalog import EPOCH, at
from tests.support import assert_same_rows, physical_plan, collect_rows

VALID_TIMESTAMPED_FILMS = ["", "f1", "f2", "f4", "f8"]


def with_updated_films(catalog, *films):
    updates = create_small_df(catalog.spark, films, SCHEMAS["filmwork"])
    return catalog.with_tables(filmwork=upsert(catalog["filmwork"], updates))


def ids(df):
    return sorted(key for (key,) in collect_rows(df, "_id"))


def test_saved_cursor_timestamps_parse_as_utc_or_default_to_epoch(spark):
    expected = {
        "2022-05-09 04:00:00": datetime(2022, 5, 9, 4),
        "2022-05-09 04:00:00.5+03:00": datetime(2022, 5, 9, 1, 0, 0, 500_000),
        "2022-05-09T04:00:00.000120-03:30": datetime(2022, 5, 9, 7, 30, 0, 120),
        "2022-05-09 04:00:00+03": datetime(2022, 5, 9, 1),
        "2022-05-09 04:00:00Z": datetime(2022, 5, 9, 4),
        "2022-05-09": datetime(2022, 5, 9),
        "2022-13-09 04:00:00": EPOCH,
        "now": EPOCH,
        "": EPOCH,
    }
    state_df = create_small_df(
        spark, [(text, text, None) for text in expected], SCHEMAS["sync_state"]
    )
    cursors = read_saved_cursors(state_df, [*expected, "absent"])
    assert {key: cursor.time for key, cursor in cursors.items()} == {
        **expected,
        "absent": EPOCH,
    }


def test_cursor_filter_is_pushed_down(odd):
    plan = physical_plan(odd["filmwork"].filter(Cursor(at(2), "f2").is_pending()))
    assert "GreaterThanOrEqual(updated_at" in plan.split("PushedFilters")[1]


def test_extracted_rows_are_loaded_or_rejected_and_rerun_is_noop(odd, warehouse):
    sync = IndexSync(MOVIES, warehouse)
    report = sync.run(odd)
    assert (report.extracted, report.loaded, report.rejected) == (8, 5, 3)
    assert ids(sync.target.documents()) == VALID_TIMESTAMPED_FILMS
    assert ids(sync.target.rejects()) == ["f3", "f5", "f9"]

    resumed_sync = IndexSync(MOVIES, warehouse)
    assert resumed_sync.cursor() == Cursor(at(4), "f9")
    assert resumed_sync.run(odd).extracted == 0 and resumed_sync.reports() == [report]


def test_updates_replace_whole_documents_unless_rejected_or_late(odd, warehouse):
    sync = IndexSync(MOVIES, warehouse)
    sync.run(odd)
    updates = [
        ("f1", "New", None, 1.0, at(9)),
        ("f2", None, "x", 1.0, at(9)),
        ("f4", "Late", "x", 1.0, at(3)),
    ]
    assert sync.run(with_updated_films(odd, *updates)).cursor == Cursor(at(9), "f2")
    assert_same_rows(
        sync.target.documents()
        .filter("id IN ('f1', 'f2', 'f4')")
        .select("title", "description"),
        [("New", None), ("Войны и книги", None), (" Tie \tbreak ", "")],
    )


def test_pagination_resumes_within_tied_timestamps_without_data_loss(odd, warehouse):
    first_page = next(IndexSync(MOVIES, warehouse).drain(odd, page_size=3))
    resumed_sync = IndexSync(MOVIES, warehouse)
    pages = [first_page, *resumed_sync.drain(odd, page_size=3)]
    page_boundaries = [
        (page.cursor.last_id, remaining_rows) for page, remaining_rows in pages
    ]
    assert page_boundaries == [("f2", 5), ("f3", 2), ("f9", 0)]
    assert ids(resumed_sync.target.documents()) == VALID_TIMESTAMPED_FILMS


def test_paginated_sync_report_matches_single_batch(spark, odd, warehouse):
    service = SyncService([MOVIES], odd, warehouse, page_size=5)
    assert service.poll() == {"movies": IndexSync(MOVIES, Warehouse(spark)).run(odd)}
    assert [page.extracted for page in service.syncs[0].reports()] == [5, 3]


def test_indexes_table_outside_film_catalog(spark, warehouse, tmp_path):
    ddl = "id string, name string, updated_at timestamp_ntz"
    studios = create_small_df(spark, [("s1", "North", at(1)), ("s2", None, at(2))], ddl)
    studios.write.parquet(str(tmp_path / "studio.parquet"))
    spec = IndexSpec(
        "studio",
        lambda df, _: df,
        Model("studios", (ID_FIELD, NAME_FIELD)),
        "studio_cursor",
    )

    report = IndexSync(spec, warehouse).run(
        ParquetCatalog(spark, tmp_path, {"studio": ddl})
    )
    assert (report.loaded, report.rejected, report.cursor) == (
        1,
        1,
        Cursor(at(2), "s2"),
    )


def test_failure_before_commit_leaves_target_and_cursor_unchanged(odd, warehouse):
    def fail(target, batch):
        raise OSError("disk full")

    with pytest.raises(OSError):
        IndexSync(MOVIES, warehouse, before_commit=fail).run(odd)
    sync = IndexSync(MOVIES, warehouse)
    assert sync.cursor() == Cursor() and sync.target.documents().isEmpty()

    sync.run(odd)
    assert sync.target.unused_folders() == []
    assert ids(sync.target.versions()) == VALID_TIMESTAMPED_FILMS
    assert ids(sync.target.rejects()) == ["f3", "f5", "f9"]


def test_lookback_loads_late_commit_once_without_moving_cursor(odd, warehouse):
    sync = IndexSync(MOVIES, warehouse, lookback=timedelta(seconds=1))
    cursor = sync.run(odd).cursor
    updated_catalog = with_updated_films(
        odd, ("f4", "In time", None, 1.0, at(3)), ("f2", "Too late", None, 1.0, at(2.9))
    )

    report = sync.run(updated_catalog)
    assert (report.extracted, report.loaded, report.cursor) == (1, 1, cursor)
    assert sync.run(updated_catalog).extracted == 0
    assert collect_rows(sync.target.documents().filter("id = 'f4'"), "title") == [
        ("In time",)
    ]


def test_sync_catalog_preserves_unrelated_state_and_is_idempotent(
    spark, odd_dir, warehouse
):
    sync_catalog(spark, odd_dir, warehouse.path)
    assert (
        collect_rows(sync_catalog(spark, odd_dir, warehouse.path), "extracted")
        == [(0,)] * 3
    )
    assert_same_rows(
        warehouse.table("sync_state", SCHEMAS["sync_state"]).read(),
        [
            ("film_work_updated_at", "2022-03-13 02:00:04.000000", "f9"),
            ("genre_updated_at", "2022-03-13 02:00:02.000000", "g5"),
            ("person_updated_at", "2022-03-13 02:00:05.000000", "p6"),
            ("studio_updated_at", "2022-05-09 04:00:00", None),
        ],
    )
