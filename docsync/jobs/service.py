"""A job that runs the long-running sync service for a bounded number of polls."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from docsync.jobs.sync import read_source_cursors
from docsync.jobs.views import union_per_index, summarize_documents
from docsync.plans.films import SPECS
from docsync.plans.service import POLL_INTERVAL, Outcomes, SyncService
from docsync.sinks.recording import Recording
from docsync.sinks.senders import Backoff, BulkRequest, Refused, Sender
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog

# The unavailable (source tables, server indexes) for each poll of the outage simulation.
SIMULATED_OUTAGES = (({"filmwork"}, set()), (set(), {"person"}), (set(), set()))

_NO_RETRY = Backoff(attempts=1)


class _FlakyCatalog(ParquetCatalog):
    """A simulated live database: reads are treated as non-repeatable, and `down` tables fail."""

    repeatable = False

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__(spark, source_dir)
        self.down: set[str] = set()

    def _open(self, name: str) -> DataFrame:
        if name in self.down:
            raise ConnectionError(f"{name} is out of reach as part of a drill")
        return super()._open(name)


@dataclass
class _FlakySender:
    down: set[str]

    def __call__(self, request: BulkRequest) -> None:
        if request.index_name in self.down:
            raise Refused(f"{request.index_name} is out of reach as part of a drill")


def _simulate_outages(
    service: SyncService, source: _FlakyCatalog, server: _FlakySender
) -> Iterator[Outcomes]:
    for tables, indexes in SIMULATED_OUTAGES:
        source.down, server.down = tables, indexes
        yield service.poll()


def _require_recovery(poll_results: Iterable[Outcomes]) -> None:
    failures = []
    for outcomes in poll_results:
        failures = [
            outcome for outcome in outcomes.values() if isinstance(outcome, Exception)
        ]
    if failures:
        raise ExceptionGroup("Some indexes are not up to date", failures)


def poll_live_source(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    database: Catalog | None = None,
    sender: Sender | None = None,
    passes: int | None = 3,
    interval: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Poll the source, sync all three indexes to a search server and return accepted documents.

    The service resumes from the `sync_state` cursors in `source_dir` and polls `passes` times,
    `interval` apart (one minute by default). With `passes=None` it runs until interrupted. A source
    or server outage only delays documents, and raises only if the last poll still fails.

    For a live run, pass a `JdbcCatalog` as `database` and an `HttpSender` as `sender`. With
    neither, the job simulates outages on the tables in `source_dir` without waiting between polls:
    the source fails in the first poll, the server in the second, and the third must catch up.
    """
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    recording = Recording(spark, warehouse.path)
    start_cursors = read_source_cursors(catalog)
    if database or sender:
        delivery = recording.delivery(sender)
        service = SyncService(
            SPECS, database or catalog, warehouse, delivery, start_cursors
        )
        _require_recovery(islice(service.passes(interval), passes))
    else:
        source = _FlakyCatalog(spark, source_dir)
        server = _FlakySender(set())
        delivery = recording.delivery(server, _NO_RETRY)
        service = SyncService(
            SPECS, source, warehouse, delivery, start_cursors, backoff=_NO_RETRY
        )
        _require_recovery(_simulate_outages(service, source, server))
    return union_per_index(
        lambda spec: summarize_documents(recording.documents(spec.model), spec.model)
    )
