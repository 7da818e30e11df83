"""Write documents to a search server in parallel from the executors."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.model import Field, Kind, Model
from docsync.operators.validation import filter_valid
from docsync.shipping import ship_package
from docsync.sinks.layouts import WholeDocuments
from docsync.sinks.senders import (
    Action,
    Backoff,
    BulkRequest,
    Sender,
    pack_requests,
    settle,
)
from docsync.sinks.tables import Batch
from docsync.sinks.targets import Target
from docsync.workspace import scratch_scope, stage_with_metrics

log = logging.getLogger(__name__)

# Lists are never truncated, so raise the server's default limit of 10,000 nested records.
NESTED_RECORDS_LIMIT = 2**31 - 1

ANALYZER_NAME = "ru_en"

# Server-side equivalent of `docsync.operators.analysis.Analyzer`. Filters run in this order.
ANALYZER_FILTERS = {
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stemmer": {"type": "stemmer", "language": "english"},
    "english_possessive_stemmer": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stemmer": {"type": "stemmer", "language": "russian"},
}


def build_index_definition(
    model: Model, refresh_interval: str = "1s"
) -> dict[str, Any]:
    """Return the settings and strict mapping for a model's search index."""

    def build_strict_mapping(fields: tuple[Field, ...]) -> dict[str, Any]:
        return {
            "dynamic": "strict",
            "properties": {field.name: build_field_mapping(field) for field in fields},
        }

    def build_field_mapping(field: Field) -> dict[str, Any]:
        mapping: dict[str, Any] = {"type": field.kind.value}
        if field.kind is Kind.TEXT:
            mapping["analyzer"] = ANALYZER_NAME
        if field.raw:
            mapping["fields"] = {"raw": {"type": Kind.KEYWORD.value}}
        return (
            mapping | build_strict_mapping(field.members) if field.members else mapping
        )

    analyzer = {"tokenizer": "standard", "filter": ["lowercase", *ANALYZER_FILTERS]}
    analysis = {"filter": ANALYZER_FILTERS, "analyzer": {ANALYZER_NAME: analyzer}}
    settings = {
        "refresh_interval": refresh_interval,
        "mapping.nested_objects.limit": NESTED_RECORDS_LIMIT,
        "analysis": analysis,
    }
    return {"settings": settings, "mappings": build_strict_mapping(model.fields)}


class DeliveryResults(NamedTuple):
    """Results of bulk actions. `table` has one row per request and one per permanent failure."""

    table: DataFrame
    refused: int

    def acknowledged(self) -> dict[str, int]:
        """Return the number of acknowledged actions per index."""
        return dict(self.table.groupBy("index_name").sum("acknowledged").collect())

    def reasons(self) -> DataFrame:
        """Return the `_id` and server error (`_reason`) of each rejected document."""
        failures_by_id = self.table.filter("reason IS NOT NULL").groupBy(
            F.col("id").alias("_id")
        )
        return failures_by_id.agg(F.min("reason").alias("_reason"))


@dataclass(frozen=True)
class Delivery:
    """At-least-once delivery of bulk actions. Actions are keyed by id, so retries are idempotent.

    `create_index(name, definition)` is called before each batch and must be a no-op if the index
    exists. This ensures a server that was down at startup gets the mapping before any document.
    `layout` comes from `docsync.sinks.layouts`, and `purpose` is attached to every request.
    """

    sender: Sender
    backoff: Backoff = Backoff()
    max_actions: int = 500
    max_bytes: int = 10 << 20
    create_index: Callable[[str, dict[str, Any]], None] | None = None
    layout: WholeDocuments = WholeDocuments()
    purpose: str = ""

    def prepare(self, model: Model) -> None:
        """Create the model's search indexes if they do not exist."""
        for index_model in self.layout.models(model) if self.create_index else ():
            self.create_index(index_model.index, build_index_definition(index_model))

    def send(self, actions_df: DataFrame, batch: int = 0) -> DeliveryResults:
        """Send (index_name, id, lines) rows. The job fails if retries are exhausted."""
        ship_package(actions_df.sparkSession)
        encoded_df = actions_df.selectExpr(
            "index_name", "id", r"binary(concat(lines, '\n')) AS lines"
        )
        results_df, metrics = stage_with_metrics(
            encoded_df.mapInArrow(
                partial(replace(self, create_index=None)._send_partition, batch),
                "index_name string, acknowledged bigint, id string, reason string",
            ),
            refused=F.count("reason"),
        )
        return DeliveryResults(results_df, metrics["refused"])

    def _send_partition(
        self, batch: int, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        actions = (
            action
            for record_batch in record_batches
            for action in map(Action, *record_batch.to_pydict().values())
        )
        for sequence, chunk in enumerate(
            pack_requests(actions, self.max_actions, self.max_bytes)
        ):
            request = BulkRequest(chunk, sequence, batch=batch, purpose=self.purpose)
            failures = settle(request, self.sender, self.backoff)
            yield pa.record_batch(
                {
                    "index_name": [request.index_name] * (len(failures) + 1),
                    "acknowledged": [len(chunk) - len(failures)] + [0] * len(failures),
                    "id": pa.array(
                        [None, *(action.id for action, _ in failures)], pa.string()
                    ),
                    "reason": pa.array(
                        [None, *(reason for _, reason in failures)], pa.string()
                    ),
                }
            )

    def __call__(self, target: Target, batch: Batch) -> Batch:
        """Send an uncommitted batch's documents and deletions, and return the batch to commit.

        Documents that fail permanently are marked as rejected with the server's error, so they
        do not block other documents or keep the cursor from advancing.
        """
        self.prepare(target.model)
        batch_df = target.scan([batch.folder])
        with scratch_scope(target.spark):
            actions_df = self.layout.actions(
                filter_valid(batch_df), filter_valid(target.history()), target.model
            )
            results = self.send(actions_df, batch.number)
            if not results.refused:
                return batch
            log.warning(
                "The server refused %d actions of %s",
                results.refused,
                target.model.index,
            )
            error_expr = (
                "array(named_struct('path', '$', 'problem', _reason, 'count', 1L))"
            )
            rejection_columns = {
                "_errors": F.expr(
                    f"IF(_reason IS NULL OR _rejected, _errors, {error_expr})"
                ),
                "_rejected": F.expr("_rejected OR _reason IS NOT NULL"),
            }
            return target.write(
                batch_df.join(results.reasons(), "_id", "left").withColumns(
                    rejection_columns
                )
            )
