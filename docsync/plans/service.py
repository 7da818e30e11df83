"""Long-running sync service: poll the source, deliver changes and retry through outages."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce
from threading import Event

from docsync.operators.cursor import Cursor
from docsync.plans.spec import IndexSpec
from docsync.plans.sync import IndexSync, SyncReport
from docsync.sinks.delivery import Delivery
from docsync.sinks.senders import Backoff
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import Catalog
from docsync.workspace import scratch_scope

log = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(seconds=60)
PASS_BACKOFF = Backoff(first_wait=0.1, max_wait=10.0)

Outcomes = dict[str, SyncReport | Exception]


class SyncService:
    """Syncs a live source to a warehouse and, through `delivery`, to a search server.

    A batch is delivered before its cursor is saved, so an outage causes delays but no data loss.
    An index that exhausts its retries is deferred to the next pass and does not block the others.
    With a `page_size`, a backlog is committed page by page, so only the failed page is retried.
    `page_size` is either one size for all indexes or a mapping of selected index names to sizes.
    Every pass first creates any missing server indexes, even if there is nothing to load.
    """

    def __init__(
        self,
        specs: Sequence[IndexSpec],
        catalog: Catalog,
        warehouse: Warehouse,
        delivery: Delivery | None = None,
        starts: Mapping[str, Cursor] | None = None,
        lookback: timedelta | None = None,
        page_size: int | Mapping[str, int] | None = None,
        backoff: Backoff = PASS_BACKOFF,
    ):
        delivery_hook = replace(delivery, create_index=None) if delivery else None
        self.syncs = [
            IndexSync(
                spec,
                warehouse,
                (starts or {}).get(spec.cursor_key),
                lookback,
                delivery_hook,
            )
            for spec in specs
        ]
        self._catalog = catalog
        self._delivery = delivery
        is_per_index = isinstance(page_size, Mapping)
        self._page_sizes = (
            page_size if is_per_index else {spec.name: page_size for spec in specs}
        )
        self._backoff = backoff
        self._stopping = Event()

    def poll(self) -> Outcomes:
        """Run one pass and return each index's report, or its error if retries were exhausted."""
        outcomes: Outcomes = {}
        for sync in self.syncs:
            try:
                outcomes[sync.spec.name] = self._catch_up(sync)
            except Exception as error:
                log.error("%s is left for the next pass: %s", sync.spec.name, error)
                outcomes[sync.spec.name] = error
        return outcomes

    def passes(self, interval: timedelta = POLL_INTERVAL) -> Iterator[Outcomes]:
        """Poll until `stop` is called, pausing for `interval` after each pass."""
        while not self._stopping.is_set():
            yield self.poll()
            self._stopping.wait(interval.total_seconds())

    def stop(self) -> None:
        """Stop `passes` once the current pass finishes. Safe to call from any thread."""
        self._stopping.set()

    def _catch_up(self, sync: IndexSync) -> SyncReport:
        reports: list[SyncReport] = []

        def load(attempt: int) -> None:
            if self._delivery:
                self._delivery.prepare(sync.target.model)
            if page_size := self._page_sizes.get(sync.spec.name):
                for page_report, _ in sync.run_pages(
                    self._catalog.refreshed(), page_size
                ):
                    reports.append(page_report)
            reports.append(sync.run(self._catalog.refreshed()))

        with scratch_scope(self._catalog.spark):
            self._backoff.run(load)
        return reduce(SyncReport.followed_by, reports)
