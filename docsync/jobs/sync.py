"""Cursor-based incremental sync jobs."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsync.functions.timestamps import format_cursor_time
from docsync.jobs.views import flatten_genres, flatten_movies, flatten_persons
from docsync.operators.cursor import Cursor, read_saved_cursors
from docsync.plans.films import GENRES, MOVIES, PEOPLE, SPECS
from docsync.plans.spec import IndexSpec
from docsync.plans.sync import (
    IndexSync,
    build_report_table,
    build_state_table,
    sync_all,
)
from docsync.session import create_small_df
from docsync.sinks.tables import Batch
from docsync.sinks.targets import Target, Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog

LOOKBACK = timedelta(minutes=15)
BACKLOG_PAGES = 5

_BATCH_NO_EXPR = "_batch_no AS batch_no"


def read_source_cursors(catalog: Catalog) -> dict[str, Cursor]:
    """Read each index's cursor from the `sync_state` table, keyed by cursor key."""
    return read_saved_cursors(
        catalog["sync_state"], [spec.cursor_key for spec in SPECS]
    )


def sync_catalog(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one incremental sync of films, genres and people; report counts and new cursors.

    A target that has no cursor yet resumes from the source's `sync_state` table. That table is
    republished with the updated cursors, leaving the state of other jobs unchanged.
    """
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    reports = sync_all(SPECS, catalog, warehouse, read_source_cursors(catalog))
    warehouse.publish(
        "sync_state", build_state_table(SPECS, warehouse, catalog["sync_state"])
    )
    return build_report_table(spark, reports).select(
        "index_name",
        "extracted",
        "loaded",
        "rejected",
        "n_records",
        format_cursor_time(F.col("cursor_updated_at")).alias("cursor_text"),
        "cursor_id",
    )


def _replay_polling_cycles(
    spec: IndexSpec, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    sync = IndexSync(spec, Warehouse(spark, output_dir))
    sync.run_cycles(ParquetCatalog(spark, source_dir))
    return sync.target.documents()


def sync_movies(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the recorded film polling cycles and return the movies with their batch numbers."""
    return flatten_movies(
        _replay_polling_cycles(MOVIES, spark, source_dir, output_dir), _BATCH_NO_EXPR
    )


def sync_genres(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the recorded genre polling cycles and return the genres with their batch numbers."""
    return flatten_genres(
        _replay_polling_cycles(GENRES, spark, source_dir, output_dir), _BATCH_NO_EXPR
    )


def sync_persons(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the recorded person polling cycles and return the people with their batch numbers."""
    return flatten_persons(
        _replay_polling_cycles(PEOPLE, spark, source_dir, output_dir), _BATCH_NO_EXPR
    )


def sync_with_lookback(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Replay the film cycles with a lookback window before the cursor to catch late commits.

    `recovered` flags the stored movies that a sync without the lookback would have missed.
    """
    sync = IndexSync(MOVIES, Warehouse(spark, output_dir), lookback=lookback)
    sync.run_cycles(ParquetCatalog(spark, source_dir))
    batch_window = Window.partitionBy("index_name").orderBy("batch_no")
    start_cursors = build_report_table(spark, sync.reports()).select(
        F.col("batch_no").alias("_batch_no"),
        F.lag(F.struct("cursor_updated_at", "cursor_id"))
        .over(batch_window)
        .alias("start"),
    )
    return (
        sync.target.documents()
        .join(start_cursors, "_batch_no", "left")
        .selectExpr(
            "id",
            "title",
            "description",
            "imdb_rating",
            "_updated_at AS updated_at",
            _BATCH_NO_EXPR,
            "coalesce((_updated_at, id) <= start, false) AS recovered",
        )
    )


def drain_backlog(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Process the film backlog in separately committed pages; return one report row per page.

    A failure loses at most one page of progress. The default page size is a fifth of the
    backlog or the index's configured page size, whichever is larger.
    """
    catalog = ParquetCatalog(spark, source_dir)
    start_cursor = read_source_cursors(catalog)[MOVIES.cursor_key]
    sync = IndexSync(MOVIES, Warehouse(spark, output_dir), start_cursor)
    if page_size is None:
        page_size = max(
            MOVIES.page_size, ceil(sync.backlog(catalog).count() / BACKLOG_PAGES)
        )
    return create_small_df(
        spark,
        (
            (page_no, page.extracted, page.loaded, page.rejected)
            + (page.cursor.time, page.cursor.last_id, remaining_rows)
            for page_no, (page, remaining_rows) in enumerate(
                sync.drain(catalog, page_size), start=1
            )
        ),
        "page_no int, extracted bigint, loaded bigint, rejected bigint,"
        " cursor_updated_at timestamp_ntz, cursor_id string, backlog_after bigint",
    )


class SimulatedCrash(BaseException):
    """Aborts a sync to test recovery. Subclasses `BaseException` to bypass error handlers."""


def replay_safe_commit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate film sync crashes before and after a commit, and report what was stored.

    The first run crashes after writing cycle 0, before saving its cursor. The second crashes right
    after saving the cursor of the last cycle, so the third replays that cycle. Every run resumes
    from persisted state only, and the result matches that of an uninterrupted sync.
    """
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)

    def simulate_crash(target: Target, batch: Batch) -> None:
        raise SimulatedCrash(f"{batch.folder} is written but not committed")

    with suppress(SimulatedCrash):
        IndexSync(MOVIES, warehouse, before_commit=simulate_crash).run_cycle(catalog, 0)
    with suppress(SimulatedCrash):
        last_cycle = IndexSync(MOVIES, warehouse).run_cycles(catalog)[-1].batch_no
        raise SimulatedCrash(f"cycle {last_cycle} is committed but not acknowledged")
    sync = IndexSync(MOVIES, warehouse)
    sync.run_cycle(catalog, last_cycle)

    first_writes = (
        sync.target.versions().groupBy("_id").agg(F.min("_batch_no").alias("batch_no"))
    )
    insert_counts = first_writes.groupBy("batch_no").count()
    cumulative_window = Window.partitionBy("index_name").orderBy("batch_no")
    return (
        build_report_table(spark, sync.reports())
        .join(insert_counts, "batch_no", "left")
        .select(
            "batch_no",
            "cursor_updated_at",
            "cursor_id",
            F.col("loaded").alias("written"),
            "rejected",
            F.sum(F.coalesce("count", F.lit(0)))
            .over(cumulative_window)
            .alias("target_size"),
        )
    )
