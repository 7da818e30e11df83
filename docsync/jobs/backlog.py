"""Reports on the sync backlog and on rows missed by polling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsync.functions.timestamps import (
    has_valid_timestamp,
    micros_between,
    timestamp_literal,
)
from docsync.jobs.sync import read_source_cursors
from docsync.jobs.views import union_per_index
from docsync.operators.cursor import CURSOR_ORDER, high_water_mark, get_next_page
from docsync.operators.paging import assign_pages
from docsync.operators.time_paging import find_skipped_rows
from docsync.operators.versions import VERSION_ORDER, get_latest_records
from docsync.plans.faults import find_link_errors
from docsync.plans.spec import IndexSpec
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog
from docsync.workspace import stage

DEFAULT_PAGE_SIZE = 250


def backlog_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each index's pending rows, and rows incremental runs miss due to invalid timestamps."""
    catalog = ParquetCatalog(spark, source_dir)
    cursors = read_source_cursors(catalog)

    def count_backlog(spec: IndexSpec) -> DataFrame:
        cursor = cursors[spec.cursor_key]
        pending_time = F.when(cursor.is_pending(), F.col("updated_at"))
        return catalog[spec.root].agg(
            timestamp_literal(cursor.time).alias("cursor_time"),
            F.count("*").alias("total_rows"),
            F.count(pending_time).alias("pending_rows"),
            (F.count("*") - F.count_if(has_valid_timestamp())).alias("unstamped_rows"),
            F.min(pending_time).alias("oldest_pending"),
            F.max(pending_time).alias("newest_pending"),
        )

    return union_per_index(count_backlog)


def incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paginate pending rows, oldest first, using each index's page size."""
    catalog = ParquetCatalog(spark, source_dir)
    cursors = read_source_cursors(catalog)
    pending = union_per_index(
        lambda spec: catalog[spec.root]
        .filter(cursors[spec.cursor_key].is_pending())
        .selectExpr("id", "updated_at", f"{spec.page_size} AS page_size")
    )
    pages = assign_pages(pending, "index_name", F.col("page_size"))
    return pages.selectExpr(
        "index_name", "id", "updated_at", "page_no", "int(row_no) AS row_no"
    )


def oldest_changes(
    spark: SparkSession, source_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the next page of oldest pending rows for each index."""
    catalog = ParquetCatalog(spark, source_dir)
    cursors = read_source_cursors(catalog)

    def get_page(spec: IndexSpec) -> DataFrame:
        pending = catalog[spec.root].filter(cursors[spec.cursor_key].is_pending())
        rows = pending.selectExpr(*CURSOR_ORDER, f"{spec.root_label} AS label")
        return get_next_page(rows, page_size)

    row_no = F.row_number().over(
        Window.partitionBy("index_name").orderBy(*CURSOR_ORDER)
    )
    return union_per_index(get_page).select(
        "index_name", row_no.alias("row_no"), "id", "label"
    )


def lookup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each change table id in the root table; return a match flag and its timestamp."""
    catalog = ParquetCatalog(spark, source_dir)

    def lookup_changed_ids(spec: IndexSpec) -> DataFrame:
        keys = catalog[spec.changes].select("id").distinct()
        roots = catalog[spec.root].selectExpr("id", "true AS found", "updated_at")
        joined = keys.join(roots, "id", "left")
        return joined.selectExpr("id", "found IS NOT NULL AS found", "updated_at")

    return union_per_index(lookup_changed_ids)


def tied_cursor_losses(
    spark: SparkSession, source_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """List rows skipped by timestamp-only pagination so they can be backfilled."""
    catalog = ParquetCatalog(spark, source_dir)
    rows = union_per_index(lambda spec: catalog[spec.root].select("id", "updated_at"))
    return find_skipped_rows(
        rows.filter(has_valid_timestamp()), "index_name", page_size
    )


def _get_polled_rows(spec: IndexSpec, catalog: Catalog) -> DataFrame:
    """Return all polled rows: the root rows as cycle 0, plus the deduplicated changes."""
    columns = ["id", "updated_at", f"{spec.root_label} IS NULL AS unlabelled"]
    roots = catalog[spec.root].selectExpr(
        "bigint(NULL) AS change_id", "0 AS batch_no", *columns
    )
    changes = catalog[spec.changes].selectExpr("change_id", "batch_no", *columns)
    return roots.unionByName(changes.distinct())


def _compute_cycle_cursors(catalog: Catalog) -> DataFrame:
    """Return each cycle's starting cursor as (index_name, batch_no, cursor).

    The cursor is null until an earlier cycle has a valid timestamp. Rejected rows also advance it,
    so it can be computed as a running maximum without replaying the cycles. Staging the result
    gives the optimizer its small size, so joins against it avoid a shuffle by cycle.
    """

    def select_cursor_columns(spec: IndexSpec) -> DataFrame:
        roots = catalog[spec.root].selectExpr("0 AS batch_no", *CURSOR_ORDER)
        return roots.unionByName(
            catalog[spec.changes].select("batch_no", *CURSOR_ORDER)
        )

    prior_cycles = Window.partitionBy("index_name").orderBy("batch_no")
    prior_cycles = prior_cycles.rowsBetween(Window.unboundedPreceding, -1)
    return stage(
        union_per_index(select_cursor_columns)
        .groupBy("index_name", "batch_no")
        .agg(high_water_mark(where=has_valid_timestamp()).alias("last"))
        .select(
            "index_name", "batch_no", F.max("last").over(prior_cycles).alias("cursor")
        )
    )


def late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List changes missed by polling: invalid timestamp, behind the cursor, or tied with it."""
    catalog = ParquetCatalog(spark, source_dir)
    columns = ["change_id", "batch_no", "id", "updated_at"]
    changes = union_per_index(lambda spec: catalog[spec.changes].select(*columns))
    reason = (
        F.when(~has_valid_timestamp().eqNullSafe(True), "unstamped")
        .when(F.expr("updated_at < cursor.updated_at"), "behind")
        .when(F.expr("(updated_at, id) <= cursor"), "tie")
    )
    lag = F.when(
        has_valid_timestamp(),
        micros_between(F.col("updated_at"), F.col("cursor.updated_at")),
    )
    return (
        changes.join(_compute_cycle_cursors(catalog), ["index_name", "batch_no"])
        .select(
            "index_name", *columns, reason.alias("reason"), lag.alias("behind_micros")
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )


def load_metrics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows by outcome for each polling cycle and write the counts to a metrics table.

    Each received row counts as unstamped (no valid timestamp), superseded within its cycle, late,
    rejected, inserted or replaced. All cycles are computed together, without building documents.
    """
    catalog = ParquetCatalog(spark, source_dir)
    cycle_keys = ["index_name", "batch_no"]
    received = union_per_index(lambda spec: _get_polled_rows(spec, catalog))
    timestamped = received.filter(has_valid_timestamp())
    candidates = timestamped.filter("change_id IS NULL").unionByName(
        get_latest_records(
            timestamped.filter("change_id IS NOT NULL"),
            ["id", *cycle_keys],
            VERSION_ORDER,
        )
    )

    def find_link_error_ids(spec: IndexSpec) -> DataFrame:
        ids = catalog[spec.root].select("id").union(catalog[spec.changes].select("id"))
        return find_link_errors(spec, catalog, ids).selectExpr("id", "true AS spoiled")

    # Each id has at most one candidate row per cycle, so window partitions stay small.
    first_stored_batch = F.min(F.expr("IF(fate = 'stored', batch_no, NULL)")).over(
        Window.partitionBy("id", "index_name")
    )
    outcome_counts = (
        candidates.join(_compute_cycle_cursors(catalog), cycle_keys)
        .join(
            union_per_index(find_link_error_ids).distinct(),
            ["index_name", "id"],
            "left",
        )
        .selectExpr(
            *cycle_keys,
            "id",
            "CASE WHEN (updated_at, id) <= cursor THEN 'late'"
            " WHEN unlabelled OR spoiled THEN 'rejected' ELSE 'stored' END AS fate",
        )
        .withColumn("is_first", F.col("batch_no") == first_stored_batch)
        .groupBy(*cycle_keys)
        .agg(
            F.expr("count(*) AS offered"),
            F.expr("count_if(fate = 'late') AS late"),
            F.expr("count_if(fate = 'rejected') AS rejected"),
            F.expr("count_if(fate = 'stored' AND is_first) AS inserted"),
            F.expr("count_if(fate = 'stored' AND NOT is_first) AS replaced"),
        )
    )
    metrics = (
        received.groupBy(*cycle_keys)
        .agg(
            F.count("*").alias("received"),
            F.count_if(has_valid_timestamp()).alias("stamped"),
        )
        .join(outcome_counts, cycle_keys, "left")
        .fillna(0)
        .selectExpr(
            *cycle_keys,
            "received",
            "received - stamped AS unstamped",
            "stamped - offered AS superseded",
            "late",
            "rejected",
            "inserted",
            "replaced",
        )
    )
    return Warehouse(spark, output_dir).publish("load_metrics", metrics)
