"""Jobs that run the streaming loaders over the recorded change tables.

Each job replays its tables in several chunks and restarts the query between them. To consume a
live source, pass its stream to the loader that the job uses. If `delivery` is set, each micro-batch
is sent to a search server before its progress is committed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docsync.functions.lists import item_count
from docsync.jobs.views import (
    flatten_movies,
    flatten_persons,
    summarize_stored_documents,
)
from docsync.operators.analysis import Analyzer
from docsync.operators.versions import union_all
from docsync.plans.feed import FeedLoader
from docsync.plans.films import MODELS, MOVIE_MODEL, MOVIES, PEOPLE, SPECS
from docsync.plans.spec import IndexSpec
from docsync.plans.sync import sync_all
from docsync.session import run_in_parallel
from docsync.sinks.bulk import parse_lines
from docsync.sinks.delivery import Delivery
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog
from docsync.streaming.aggregates import ChangeRates, NameLists, TermCounts
from docsync.streaming.documents import (
    open_action_log,
    export_changes,
    follow_changes,
    ingest_writes,
)
from docsync.streaming.replay import replay
from docsync.streaming.runner import Trigger


def _replay_changes(catalog: Catalog, warehouse: Warehouse, spec: IndexSpec) -> None:
    start_query = partial(
        follow_changes, spec=spec, catalog=catalog, warehouse=warehouse
    )
    replay(catalog, warehouse, [spec.changes], start_query)


def stream_sync_movies(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    delivery: Delivery | None = None,
) -> DataFrame:
    """Sync movies from the film change stream and return them with their versions."""
    warehouse = Warehouse(spark, output_dir, delivery)
    _replay_changes(ParquetCatalog(spark, source_dir), warehouse, MOVIES)
    movies = warehouse.target(MOVIE_MODEL).documents()
    return flatten_movies(movies, "_version AS change_id", "_updated_at AS updated_at")


def stream_sync_people(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    delivery: Delivery | None = None,
) -> DataFrame:
    """Sync people from the person change stream and return them with all their credits."""
    warehouse = Warehouse(spark, output_dir, delivery)
    _replay_changes(ParquetCatalog(spark, source_dir), warehouse, PEOPLE)
    return flatten_persons(
        warehouse.target(PEOPLE.model).documents(), "_version AS change_id"
    )


def stream_sync_catalog(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    delivery: Delivery | None = None,
) -> DataFrame:
    """Load the catalog, consume its three change streams in parallel and return the documents."""
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir, delivery)
    sync_all(SPECS, catalog, warehouse)
    run_in_parallel(spark, partial(_replay_changes, catalog, warehouse), SPECS)
    return summarize_stored_documents(
        warehouse, "_updated_at AS updated_at", "_version AS change_id"
    )


def stream_ingest_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the stream of raw writes with strict mappings and return each write's outcome.

    The outcome is unreadable, invalid, undeclared, stored, or superseded by a later write.
    """
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    loader = FeedLoader(warehouse, MODELS, strict=True)
    replay(catalog, warehouse, ["document_feed"], partial(ingest_writes, loader=loader))

    stored_writes = union_all(
        target.heads().selectExpr("_version AS write_id", "'stored' AS fate")
        for target in loader.targets
    )
    return (
        loader.intake.read()
        .select("write_id", "index_name", "id", "verdict")
        .distinct()
        .join(stored_writes, "write_id", "left")
        .selectExpr(
            "write_id",
            "index_name",
            "id",
            "IF(verdict = 'accepted', coalesce(fate, 'superseded'), verdict) AS outcome",
        )
    )


def stream_bulk_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one bulk action per valid film change and return the parsed actions."""
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    start_query = partial(
        export_changes, spec=MOVIES, catalog=catalog, warehouse=warehouse
    )
    replay(catalog, warehouse, [MOVIES.changes], start_query)
    actions = open_action_log(MOVIES, warehouse).read().filter("NOT rejected")
    return parse_lines(actions, MOVIE_MODEL.ddl).select(
        "change_id",
        "updated_at",
        F.col("action._id").alias("id"),
        "source.title",
        "source.imdb_rating",
        item_count("source.actors").alias("n_actors"),
    )


def stream_rename_fanout(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate streamed person changes to the name lists of the films that credit each person."""
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    name_lists = NameLists(catalog, warehouse)
    replay(catalog, warehouse, ["person_changes"], name_lists.follow)
    return name_lists.as_text()


def stream_term_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain term statistics from the film change stream, counting only the latest versions."""
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    term_stats = TermCounts(Analyzer.from_table(catalog["stop_words"]), warehouse)
    replay(catalog, warehouse, ["filmwork_changes"], term_stats.follow)
    return term_stats.counts.read()


def stream_change_rates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the three change streams into a per-minute metrics table."""
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    rates = ChangeRates(warehouse)

    def start_query(*streams: DataFrame, trigger: Trigger) -> StreamingQuery:
        return rates.follow(dict(zip(SPECS, streams, strict=True)), trigger)

    replay(catalog, warehouse, [spec.changes for spec in SPECS], start_query)
    return rates.metrics.read()
