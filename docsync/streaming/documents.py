"""Streaming document loaders: upsert root changes, export bulk actions and ingest raw JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docsync.functions.timestamps import has_valid_timestamp, timestamp_literal
from docsync.operators.nesting import merge_parts
from docsync.operators.validation import ERRORS_TYPE
from docsync.operators.versions import (
    VERSION_ORDER,
    get_latest_records,
    filter_newer_records,
)
from docsync.plans.feed import FeedLoader
from docsync.plans.spec import IndexSpec, identity, lineage_columns_sql
from docsync.sinks.bulk import action_sql, source_sql
from docsync.sinks.tables import BatchTable
from docsync.sinks.targets import Target, Warehouse
from docsync.sources.catalog import Catalog
from docsync.streaming.runner import EVERY_MINUTE, Progress, Trigger, start_loader
from docsync.workspace import stage, stage_with_metrics

_STORED_VERSION_ORDER = ("_updated_at", "_version")
_VALIDATION_COLUMNS = ("_id", "_offset", "_errors", "_rejected")


def _distinct_ids(changes: DataFrame) -> DataFrame:
    return changes.select("id").distinct()


def merge_changes(
    spec: IndexSpec,
    catalog: Catalog,
    target: Target,
    changes: DataFrame,
    progress: Progress,
) -> None:
    """Upsert the latest valid version per id unless a newer one is stored; reject invalid ones.

    Target scans start at the batch's minimum timestamp and minimum change id.
    """
    spec, versions = spec.for_model(target.model), changes.filter(has_valid_timestamp())

    # An id can have many versions, and building them all would duplicate its lists for each one.
    # Group versions guaranteed to have the same validation result and build only the latest.
    label_only_validation = spec.root_label and spec.mapping is identity
    validation_class_sql = (
        f"{spec.root_label} IS NULL" if label_only_validation else "change_id"
    )
    versions = versions.selectExpr("*", f"{validation_class_sql} AS _class")
    latest_version = F.max_by(F.struct(*versions.columns), F.struct(*VERSION_ORDER))
    latest_per_class, metrics = stage_with_metrics(
        versions.groupBy("id", "_class")
        .agg(latest_version.alias("newest"), F.min("change_id").alias("first_change"))
        .select("newest.*", "first_change"),
        oldest=F.min("updated_at"),
        first=F.min("first_change"),
    )
    if not metrics["rows"]:
        target.append(versions.select("id"), progress)
        return
    stored = target.versions().filter(
        F.col("_updated_at") >= timestamp_literal(metrics["oldest"])
    )

    def get_new_rejects(rejected: DataFrame) -> DataFrame:
        existing_rejects = target.rejects().filter(
            F.col("_version") >= metrics["first"]
        )
        return (
            versions.selectExpr("id", "_class", *lineage_columns_sql(versions))
            .join(
                rejected.select("id", "_class", *_VALIDATION_COLUMNS), ["id", "_class"]
            )
            .join(existing_rejects, "_version", "left_anti")
            .distinct()
        )

    if label_only_validation:
        # Skip labelled versions older than a stored one: they can be neither upserted nor rejected.
        existing = stored.selectExpr(
            "id", "_updated_at AS updated_at", "_version AS change_id"
        )
        if target.last_commit():
            newer = filter_newer_records(
                latest_per_class.filter("NOT _class"), existing, "id", VERSION_ORDER
            )
            latest_per_class = stage(newer.union(latest_per_class.filter("_class")))
        batch, rejected = target.write_valid(spec.build_some(catalog, latest_per_class))
        classes = latest_per_class.selectExpr(
            "id AS _root", "change_id AS _change", "_class"
        )
        rejected = rejected.join(classes, F.expr("id = _root AND _version <=> _change"))
        target.upsert(get_new_rejects(rejected), progress, batch)
    else:
        validated = stage(
            spec.build(
                spec.narrow(catalog, _distinct_ids(latest_per_class)), latest_per_class
            )
        )
        candidates = validated.filter("NOT _rejected").select(
            "_id", *_STORED_VERSION_ORDER
        )
        latest_valid = get_latest_records(candidates, ["_id"], _STORED_VERSION_ORDER)
        versions_to_upsert = filter_newer_records(
            latest_valid, stored, "_id", _STORED_VERSION_ORDER
        )
        documents = validated.join(versions_to_upsert, "_version", "left_semi")
        rejected = validated.filter("_rejected AND _offset = 0")
        target.upsert(
            documents.unionByName(get_new_rejects(rejected), allowMissingColumns=True),
            progress,
        )


def follow_changes(
    changes: DataFrame,
    spec: IndexSpec,
    catalog: Catalog,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Merge a stream of root changes into the index's target, with no limit on late arrivals.

    Each micro-batch re-reads the linked tables and writes to the target currently serving the
    index. The merge is idempotent, so it is safe to run across a migration.
    """
    target = warehouse.target(spec.model)

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        active_target = warehouse.target(spec.model)
        merge_changes(spec, catalog.refreshed(), active_target, batch, progress)
        active_target.compact()

    return start_loader(changes, spec.changes, target, process_batch, trigger)


def open_action_log(spec: IndexSpec, warehouse: Warehouse) -> BatchTable:
    """Return the append-only bulk action table for `export_changes`, partitioned by `rejected`."""
    return warehouse.table(
        f"{spec.name}_actions",
        "change_id bigint, updated_at timestamp_ntz, action_line string, source_line string,"
        f" errors {ERRORS_TYPE}, rejected boolean",
        partition_by=["rejected"],
    )


def export_changes(
    changes: DataFrame,
    spec: IndexSpec,
    catalog: Catalog,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Append exactly one bulk action per valid change, no matter how late duplicates arrive.

    Changes are deduplicated against the action log, which avoids unbounded streaming state.
    """
    action_log = open_action_log(spec, warehouse)

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        incoming, metrics = stage_with_metrics(
            batch.distinct(), low=F.min("change_id"), high=F.max("change_id")
        )
        exported = action_log.read().filter(
            F.col("change_id").between(metrics["low"], metrics["high"])
        )
        new_changes = incoming.join(exported, "change_id", "left_anti")
        document_parts = spec.build(
            spec.narrow(catalog.refreshed(), _distinct_ids(incoming)), new_changes
        )
        actions = merge_parts(document_parts, spec.model).selectExpr(
            "_version AS change_id",
            "_updated_at AS updated_at",
            f"IF(_rejected, NULL, {action_sql('index', spec.model)}) AS action_line",
            f"{source_sql(spec.model)} AS source_line",
            "_errors AS errors",
            "_rejected AS rejected",
        )
        action_log.append(actions, progress)

    return start_loader(changes, spec.changes, action_log, process_batch, trigger)


def ingest_writes(
    writes: DataFrame, loader: FeedLoader, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Load a stream of raw JSON writes, quarantining invalid payloads without failing the query."""
    return start_loader(writes, "document_feed", loader.intake, loader.load, trigger)
