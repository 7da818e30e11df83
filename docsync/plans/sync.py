"""Incremental sync: extract rows after the cursor, build, write, then advance the cursor."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.timestamps import has_valid_timestamp, timestamp_literal
from docsync.operators.cursor import Cursor, high_water_mark
from docsync.operators.paging import get_page_boundaries
from docsync.operators.versions import (
    VERSION_ORDER,
    get_batch_numbers,
    get_latest_records,
    filter_newer_records,
    upsert,
)
from docsync.plans.spec import IndexSpec
from docsync.session import create_small_df
from docsync.sinks.tables import Commit
from docsync.sinks.targets import PreCommitHook, Warehouse
from docsync.sources.catalog import SCHEMAS, Catalog
from docsync.workspace import scratch_scope, stage, stage_with_metrics

log = logging.getLogger(__name__)

_METRIC_NAMES = ("extracted", "loaded", "rejected", "records")


@dataclass(frozen=True)
class SyncReport:
    """Metrics and resulting cursor for one batch. `records` counts the loaded nested records."""

    index_name: str
    cursor: Cursor
    batch_no: int | None = None
    extracted: int = 0
    loaded: int = 0
    rejected: int = 0
    records: int = 0

    def followed_by(self, next_report: SyncReport) -> SyncReport:
        """Merge with a later report, summing the metrics and keeping the later cursor."""
        totals = {
            name: getattr(self, name) + getattr(next_report, name)
            for name in _METRIC_NAMES
        }
        return replace(next_report, **totals)


class IndexSync:
    """Incrementally syncs the target of one specification. All state is stored in the target.

    start:          the initial cursor, used until the target has a saved one.
    lookback:       also extract rows updated up to this long before the cursor, unless the target
                    has the same or a newer version. This catches late-committing transactions.
    before_commit:  called between the write and the commit, for example to deliver the batch. If it
                    raises, the cursor does not advance and the next run retries the batch.
    """

    def __init__(
        self,
        spec: IndexSpec,
        warehouse: Warehouse,
        start: Cursor | None = None,
        lookback: timedelta | None = None,
        before_commit: PreCommitHook | None = None,
    ):
        self.spec = spec
        self.target = warehouse.target(spec.model)
        self._warehouse = warehouse
        self._start = start or Cursor()
        self._lookback = lookback
        self._before_commit = before_commit

    def cursor(self) -> Cursor:
        """Return the cursor for the next batch, switching to the new target after a migration."""
        if (model := self._warehouse.resolve(self.spec.model)) != self.target.model:
            self.target = self._warehouse.open(model)
        saved_state = self.target.progress().get(self.spec.cursor_key)
        return Cursor.from_state(saved_state) if saved_state else self._start

    def reports(self) -> list[SyncReport]:
        """Return a report for every batch that this sync has committed."""
        return [
            self._report(c) for c in self.target.commits() if "extracted" in c.counts
        ]

    def backlog(self, catalog: Catalog) -> DataFrame:
        """Return the root rows after the saved cursor."""
        cursor = self.cursor()
        return catalog.changed_since(self.spec.root, cursor.time).filter(
            cursor.is_pending()
        )

    def run(self, catalog: Catalog, until: Cursor | None = None) -> SyncReport:
        """Load the pending root rows as one batch, optionally only those up to `until`."""
        since = self.cursor().time - (self._lookback or timedelta())
        rows = catalog.changed_since(self.spec.root, since)
        if until:
            return self._load(catalog, rows.filter(~until.is_pending()))
        return self._load(catalog, rows, whole_table=True)

    def run_pages(
        self, catalog: Catalog, page_size: int
    ) -> Iterator[tuple[SyncReport, int]]:
        """Load the current backlog in pages, yielding each report and the remaining row count.

        Page boundaries come from one distributed sort, so a page need not fit in a single task.
        """
        boundaries = get_page_boundaries(self.backlog(catalog), page_size)
        for time, last_id, remaining_rows in boundaries.toLocalIterator():
            yield self.run(catalog, until=Cursor(time, last_id)), remaining_rows

    def drain(
        self, catalog: Catalog, page_size: int
    ) -> Iterator[tuple[SyncReport, int]]:
        """Like `run_pages`, but also load newly arriving rows until the backlog is empty."""
        while not self.backlog(catalog).isEmpty():
            yield from self.run_pages(catalog, page_size)
            catalog = catalog.refreshed()

    def cycles(self, catalog: Catalog) -> list[int]:
        """List the recorded polling cycles: 0 for the root table, then those of its change table."""
        return [0, *get_batch_numbers(catalog[self.spec.changes])]

    def run_cycle(self, catalog: Catalog, batch_no: int) -> SyncReport:
        """Load the rows of one recorded polling cycle. This is idempotent."""
        if batch_no == 0:
            roots = catalog[self.spec.root].selectExpr("*", "0 AS batch_no")
            return self._load(catalog, roots, batch_no, whole_table=True)
        changes = catalog[self.spec.changes].filter(f"batch_no = {batch_no}")
        return self._load(
            catalog, get_latest_records(changes, ["id"], VERSION_ORDER), batch_no
        )

    def run_cycles(self, catalog: Catalog) -> list[SyncReport]:
        """Load all recorded cycles in order. Large link tables are scanned once for all changes."""
        root_cycle, *change_cycles = self.cycles(catalog)
        reports = [self.run_cycle(catalog, root_cycle)]
        with scratch_scope(catalog.spark):
            if not all(
                catalog.is_cheap_to_rescan(link.table) for link in self.spec.links
            ):
                changed_ids = catalog[self.spec.changes].select("id").distinct()
                catalog = self.spec.narrow_links(catalog, changed_ids)
            return reports + [
                self.run_cycle(catalog, batch_no) for batch_no in change_cycles
            ]

    def _load(
        self,
        catalog: Catalog,
        candidates: DataFrame,
        batch_no: int | None = None,
        whole_table: bool = False,
    ) -> SyncReport:
        cursor = self.cursor()
        spec = self.spec.for_model(self.target.model)
        is_initial_load = whole_table and cursor == Cursor()
        watermark = high_water_mark(where=cursor.is_pending())
        with scratch_scope(catalog.spark):
            if not catalog.repeatable:
                # Deduplicate: a row updated while a live source is being read may appear twice.
                candidates = get_latest_records(candidates, ["id"], ["updated_at"])
            roots = self._extract(candidates, cursor)
            # Documents and cursor must come from the same rows, so stage a single source read.
            # An initial load from immutable files skips staging to avoid copying the whole table.
            if is_initial_load and catalog.repeatable:
                metrics = roots.agg(
                    F.expr("count(*) AS rows"), watermark.alias("last")
                ).first()
            else:
                roots, metrics = stage_with_metrics(roots, last=watermark)
            if not metrics["rows"]:
                return SyncReport(self.spec.name, cursor, batch_no)

            batch_catalog = (
                _snapshot_linked_tables(spec, catalog)
                if is_initial_load
                else spec.narrow(catalog, roots)
            )
            batch = self.target.write(spec.build(batch_catalog, roots))
            batch = self.target.hand_over(batch, self._before_commit)

        next_cursor = Cursor(*metrics["last"]) if metrics["last"] else cursor
        commit = self.target.commit(
            batch,
            progress={
                self.spec.cursor_key: {**next_cursor.to_state(), "batch_no": batch_no}
            },
            counts={"extracted": metrics["rows"]},
        )
        report = self._report(commit)
        log.info("Committed %s", report)
        self.target.compact()
        return report

    def _extract(self, candidates: DataFrame, cursor: Cursor) -> DataFrame:
        if self._lookback is None or cursor == Cursor():
            return candidates.filter(cursor.is_pending())
        is_recent = F.col("updated_at") >= timestamp_literal(
            cursor.time - self._lookback
        )
        processed = (
            self.target.history()
            .filter("_offset = 0")
            .selectExpr("id", "_updated_at AS updated_at", "_version", "_rejected")
            .filter(is_recent)
        )
        rows = candidates.filter(is_recent & has_valid_timestamp())
        rows = filter_newer_records(
            rows, processed.filter("NOT _rejected"), "id", ["updated_at"]
        )

        # The lookback window rereads rows, so skip versions that were already rejected.
        version = "change_id" if "change_id" in rows.columns else "NULL"
        rejected = processed.filter("_rejected").selectExpr(
            "id AS _id", "updated_at AS _at", "_version"
        )
        is_same_version = F.expr(
            f"id = _id AND updated_at = _at AND {version} <=> _version"
        )
        return rows.join(rejected, is_same_version, "left_anti")

    def _report(self, commit: Commit) -> SyncReport:
        state = commit.progress[self.spec.cursor_key]
        counts = commit.counts
        metrics = {name: counts[name] for name in _METRIC_NAMES}
        return SyncReport(
            self.spec.name, Cursor.from_state(state), state["batch_no"], **metrics
        )


def _snapshot_linked_tables(spec: IndexSpec, catalog: Catalog) -> Catalog:
    """Return the catalog with its link and child tables fully staged, unless reads are repeatable."""
    if catalog.repeatable:
        return catalog
    tables = {table for link in spec.links for table in (link.table, link.child_table)}
    return catalog.with_tables(**{table: stage(catalog[table]) for table in tables})


def sync_all(
    specs: Sequence[IndexSpec],
    catalog: Catalog,
    warehouse: Warehouse,
    start_cursors: Mapping[str, Cursor] | None = None,
) -> list[SyncReport]:
    """Sync each target once, in order. `start_cursors` maps cursor keys to initial cursors."""
    return [
        IndexSync(s, warehouse, (start_cursors or {}).get(s.cursor_key)).run(catalog)
        for s in specs
    ]


def build_report_table(spark: SparkSession, reports: Iterable[SyncReport]) -> DataFrame:
    return create_small_df(
        spark,
        (
            (r.index_name, r.batch_no, r.extracted, r.loaded, r.rejected, r.records)
            + (r.cursor.time, r.cursor.last_id)
            for r in reports
        ),
        "index_name string, batch_no int, extracted bigint, loaded bigint, rejected bigint,"
        " n_records bigint, cursor_updated_at timestamp_ntz, cursor_id string",
    )


def build_state_table(
    specs: Sequence[IndexSpec], warehouse: Warehouse, previous_state: DataFrame
) -> DataFrame:
    """Upsert the targets' cursors into `previous_state`, leaving other keys unchanged."""
    saved_states = {
        s.cursor_key: warehouse.target(s.model).progress().get(s.cursor_key)
        for s in specs
    }
    rows = [
        (key, state["state_value"], state["last_id"])
        for key, state in saved_states.items()
        if state
    ]
    return upsert(
        previous_state,
        create_small_df(warehouse.spark, rows, SCHEMAS["sync_state"]),
        "state_key",
    )
