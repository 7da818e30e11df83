"""Jobs that export documents to a search server as bulk files or bulk requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.lists import item_count
from docsync.jobs.feed import fill_from_feed
from docsync.jobs.views import union_per_index
from docsync.operators.nesting import merge_parts
from docsync.operators.validation import filter_valid
from docsync.operators.versions import union_all
from docsync.plans.films import MOVIE_MODEL, MOVIES
from docsync.sinks import bulk
from docsync.sinks.recording import Recording
from docsync.sinks.senders import Backoff, Sender
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import ParquetCatalog
from docsync.workspace import make_scratch_path, scratch_scope

log = logging.getLogger(__name__)


def bulk_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    documents_per_file: int = bulk.DOCUMENTS_PER_FILE,
) -> DataFrame:
    """Write all valid movies as bulk files to a new `output_dir` and return the parsed output."""
    export_dir = output_dir or make_scratch_path(spark, "bulk")
    movies = filter_valid(MOVIES.build(ParquetCatalog(spark, source_dir)))
    bulk.write_files(
        bulk.build_index_actions(movies, MOVIE_MODEL), export_dir, documents_per_file
    )

    null_fields = [
        F.when(F.col(f"source.{name}").isNull(), name)
        for name in sorted(MOVIE_MODEL.names)
    ]
    return bulk.parse_lines(bulk.read_files(spark, export_dir), MOVIE_MODEL.ddl).select(
        F.col("action._id").alias("id"),
        "action_line",
        "source_line",
        "source.title",
        "source.description",
        "source.imdb_rating",
        item_count("source.actors").alias("n_actors"),
        F.concat_ws(",", *null_fields).alias("null_fields"),
    )


def bulk_delivery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    sender: Sender | None = None,
    backoff: Backoff = Backoff(),
) -> DataFrame:
    """Send the feed's final documents via `sender` and return each with a request that delivered it.

    Refused requests are retried, and the job fails if any remains undelivered. Without a sender,
    a stub refuses some first attempts. Acknowledged counts are logged per index.
    """
    warehouse = Warehouse(spark, output_dir)
    targets = fill_from_feed(ParquetCatalog(spark, source_dir), warehouse)
    recording = Recording(spark, warehouse.path)
    actions = (
        bulk.build_index_actions(merge_parts(t.documents(), t.model), t.model)
        for t in targets
    )
    with scratch_scope(spark):
        receipts = recording.delivery(sender, backoff).send(union_all(actions))
        log.info(
            "Acknowledged: %s; refused: %d", receipts.acknowledged(), receipts.refused
        )
    return union_per_index(
        lambda spec: recording.documents(spec.model).selectExpr(
            "_id AS id", f"{spec.model.label} AS label", "request_id", "request_size"
        )
    )
