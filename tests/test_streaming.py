"""Tests that streams reach the same state regardless of order, batching, replays and restarts."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from docsync import ParquetCatalog
from docsync.jobs.custom import tidy_texts
from docsync.operators.analysis import Analyzer
from docsync.plans.films import MOVIE_MODEL, MOVIES
from docsync.session import create_small_df
from docsync.sources.catalog import SCHEMAS
from docsync.streaming import documents
from docsync.streaming.aggregates import NameLists, TermCounts
from docsync.streaming.documents import (
    merge_changes,
)
from tests.odd_catalog import TABLES, at
from tests.support import physical_plan, collect_rows, setting


def test_merge_with_mapping_validates_each_version_independently(spark, odd, warehouse):
    titles = ["A", " B", " "]
    changes = [
        (n, 1, at(9), "f1", title, None, 1.0, at(n)) for n, title in enumerate(titles)
    ]
    target = warehouse.target(MOVIE_MODEL)
    batch_df = create_small_df(spark, changes, SCHEMAS[MOVIES.changes])
    merge_changes(
        replace(MOVIES, mapping=tidy_texts), odd, target, batch_df, progress={}
    )
    assert collect_rows(target.documents(), "title") == [("B",)]
    assert collect_rows(target.rejects(), "_version") == [(2,)]


def test_term_counts_recover_from_failure_between_commits(
    spark, warehouse, monkeypatch
):
    def make_change_df(change_id, title):
        row = (change_id, 1, at(9), "f1", title, None, None, at(change_id))
        return create_small_df(spark, [row], SCHEMAS[MOVIES.changes])

    def interrupt(*args):
        raise InterruptedError

    term_counts = TermCounts(Analyzer([], []), warehouse)
    term_counts.apply(make_change_df(1, "old wars"), {"stream": 0})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(term_counts.versions, "upsert", interrupt)
        term_counts.apply(make_change_df(2, "war wars"), {"stream": 1})
    term_counts.apply(make_change_df(2, "war wars"), {"stream": 1})
    term_counts.apply(make_change_df(0, "too old"), {"stream": 2})
    assert collect_rows(term_counts.counts.read()) == [("title", "war", 1, 2)]


def test_merge_skips_nesting_stale_versions_and_pushes_down_filters(
    spark, odd, warehouse, monkeypatch
):
    target = warehouse.target(MOVIE_MODEL)
    nested_change_ids = []
    plans = []

    def query_spy(films, catalog):
        nested_change_ids.extend(collect_rows(films, "change_id"))
        return MOVIES.query(films, catalog)

    def merge_batch(*changes):
        rows = [
            (n, 1, at(9), film_id, title, None, 1.0, at(n))
            for n, film_id, title in changes
        ]
        batch_df = create_small_df(spark, rows, SCHEMAS[MOVIES.changes])
        merge_changes(
            replace(MOVIES, query=query_spy), odd, target, batch_df, progress={}
        )

    def capture_plans(write):
        return lambda df, *args: plans.append(physical_plan(df)) or write(df, *args)

    merge_batch((5, "f1", "Stored"), (6, "f2", None))
    monkeypatch.setattr(documents, "stage", capture_plans(documents.stage))
    monkeypatch.setattr(target, "upsert", capture_plans(target.upsert))
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        merge_batch((2, "f1", None), (3, "f1", "Stale"), (4, "f2", "Fresh"))

    assert sorted(nested_change_ids) == [(2,), (4,), (5,), (6,)]
    assert sorted(collect_rows(target.rejects(), "_version")) == [(2,), (6,)]
    for pushed_filter in (
        "GreaterThanOrEqual(_updated_at,2022",
        "GreaterThanOrEqual(_version,2)",
    ):
        assert pushed_filter in "".join(plans)


def test_replayed_person_changes_do_not_rebuild_name_lists(odd, warehouse):
    name_lists = NameLists(odd, warehouse)
    for batch_id in range(2):
        name_lists.apply(odd["person_changes"], {"stream": batch_id})
    assert [bool(commit.counts["rows"]) for commit in name_lists.lists.commits()] == [
        True,
        False,
    ]
