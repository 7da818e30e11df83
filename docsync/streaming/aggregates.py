"""Streams that maintain derived tables: name lists, term statistics and change rates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docsync.functions.ids import unpack_id
from docsync.functions.lists import item_count, join_items
from docsync.functions.timestamps import EPOCH, timestamp_literal
from docsync.operators.analysis import Analyzer, melt_texts
from docsync.operators.nesting import (
    record,
    join_children_by_parent,
    collect_sorted_list,
)
from docsync.operators.selection import semi_join
from docsync.operators.versions import (
    VERSION_ORDER,
    get_latest_records,
    build_current_snapshot,
    filter_newer_records,
    union_all,
)
from docsync.plans.films import FILM_PEOPLE, PERSON_RECORD
from docsync.plans.spec import IndexSpec
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import SCHEMAS, Catalog
from docsync.streaming.runner import (
    EVERY_MINUTE,
    Progress,
    Trigger,
    is_applied,
    start_loader,
)
from docsync.workspace import stage, stage_with_metrics

COMMIT_DELAY_THRESHOLD = timedelta(seconds=60)


class NameLists:
    """Lists of people per film and role, maintained from a stream of person changes.

    `lists` holds the films that credit a changed person. `versions` holds each person's latest
    change, so that rebuilt lists include renames from earlier micro-batches.
    """

    def __init__(self, catalog: Catalog, warehouse: Warehouse):
        self._catalog = catalog
        self.versions = warehouse.keyed_table(
            "person_versions", SCHEMAS["person_changes"], ["id"]
        )
        self.lists = warehouse.keyed_table(
            "name_lists",
            "id string, role string, people array<struct<id:string,name:string>>",
            key=["id", "role"],
        )

    def follow(
        self, changes_df: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        return start_loader(
            changes_df, "person_changes", self.versions, self.apply, trigger
        )

    def as_text(self) -> DataFrame:
        """Return (film_id, role, n_credits, names) rows, with non-null names concatenated."""
        return self.lists.read().select(
            F.col("id").alias("film_id"),
            "role",
            item_count("people").alias("n_credits"),
            join_items("people.name").alias("names"),
        )

    def apply(self, changes_df: DataFrame, progress: Progress) -> None:
        """Process one micro-batch, ignoring duplicate and stale changes.

        Versions are committed last, so the same changes are reprocessed after a failure.
        """
        catalog = self._catalog.refreshed()
        key_columns = self.lists.key
        history_df = self.versions.history().drop("_commit")
        latest_df = get_latest_records(changes_df, ["id"], VERSION_ORDER)
        updates_df = stage(
            filter_newer_records(latest_df, history_df, "id", VERSION_ORDER)
        )
        affected_keys_df = stage(
            semi_join(
                FILM_PEOPLE.rows(catalog), updates_df.selectExpr("id AS child_id")
            )
            .select(*key_columns)
            .distinct()
            .join(catalog["filmwork"], "id", "left_semi")
        )
        credits_df = stage(semi_join(FILM_PEOPLE.rows(catalog), affected_keys_df))
        person_ids_df = stage(credits_df.selectExpr("child_id AS id").distinct())
        people_df = build_current_snapshot(
            catalog.having_keys("person", "id", person_ids_df),
            history_df.unionByName(updates_df).join(person_ids_df, "id", "left_semi"),
        )
        self.lists.upsert(
            join_children_by_parent(
                credits_df, people_df.withColumnRenamed("id", "child_id")
            )
            .groupBy(*key_columns)
            .agg(collect_sorted_list(record(PERSON_RECORD)).alias("people"))
            .withColumn("id", unpack_id("id"))
        )
        self.lists.compact()
        self.versions.upsert(updates_df, progress)


class TermCounts:
    """Document and corpus frequencies of the terms in the current versions of streamed films.

    Each micro-batch adds the term counts of new versions and subtracts those of superseded ones, so
    it analyzes only its own films and upserts only the counts that change.
    """

    FIELDS = {"title": "title", "description": "description"}

    def __init__(self, analyzer: Analyzer, warehouse: Warehouse):
        self._analyzer = analyzer
        self.versions = warehouse.keyed_table(
            "film_versions", SCHEMAS["filmwork_changes"], ["id"]
        )
        self.counts = warehouse.keyed_table(
            "term_counts",
            "field string, term string, doc_freq bigint, total_freq bigint",
            key=["field", "term"],
            deleted="doc_freq = 0",
        )

    def follow(
        self, changes_df: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        return start_loader(
            changes_df, "filmwork_changes", self.versions, self.apply, trigger
        )

    def apply(self, changes_df: DataFrame, progress: Progress) -> None:
        """Process one micro-batch.

        Counts are committed first, while the superseded versions are still readable.
        """
        latest_df = get_latest_records(changes_df, ["id"], VERSION_ORDER)
        updates_df = stage(
            filter_newer_records(
                latest_df, self.versions.history(), "id", VERSION_ORDER
            )
        )
        if not is_applied(self.counts, progress):
            superseded_df = self.versions.read().join(updates_df, "id", "left_semi")
            self.counts.upsert(self._moved_counts(updates_df, superseded_df), progress)
            self.counts.compact()
        self.versions.upsert(updates_df, progress)

    def _moved_counts(
        self, updates_df: DataFrame, superseded_df: DataFrame
    ) -> DataFrame:
        films_df = updates_df.withColumn("sign", F.lit(1)).unionByName(
            superseded_df.withColumn("sign", F.lit(-1))
        )
        deltas_df = (
            self._analyzer.analyze_grouped(
                melt_texts(films_df, self.FIELDS, "id", "sign")
            )
            .groupBy("id", "sign", "field", "term")
            .count()
            .groupBy("field", "term")
            .agg(
                F.expr("sum(sign) AS texts"), F.expr("sum(sign * count) AS occurrences")
            )
            .filter("texts <> 0 OR occurrences <> 0")
        )
        return deltas_df.join(self.counts.read(), self.counts.key, "left").selectExpr(
            "field",
            "term",
            "coalesce(doc_freq, 0) + texts AS doc_freq",
            "coalesce(total_freq, 0) + occurrences AS total_freq",
        )


class ChangeRates:
    """Counts of changes, distinct ids, null labels and delayed commits per index and commit minute.

    Late data is never dropped, so every change must be retained. Changes are stored as narrow rows
    in the `seen` table rather than in streaming state, and each micro-batch recomputes only the
    windows it affects.
    """

    def __init__(self, warehouse: Warehouse):
        self.seen = warehouse.table(
            "seen_changes",
            "index_name string, window_start timestamp_ntz, change_id bigint, id string,"
            " unlabelled boolean, delayed boolean, updated_at timestamp_ntz",
        )
        self.metrics = warehouse.keyed_table(
            "change_rates",
            "index_name string, window_start timestamp_ntz, n_changes bigint, n_ids bigint,"
            " n_unlabelled bigint, n_delayed bigint, max_updated_at timestamp_ntz",
            key=["index_name", "window_start"],
        )

    def follow(
        self, streams: Mapping[IndexSpec, DataFrame], trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        entries_df = union_all(
            self._entries(spec, changes_df) for spec, changes_df in streams.items()
        )
        return start_loader(entries_df, "changes", self.metrics, self.apply, trigger)

    def apply(self, entries_df: DataFrame, progress: Progress) -> None:
        """Process one micro-batch. Replayed changes are stored again but deduplicated on read."""
        key_columns = self.metrics.key
        batch_df = self.seen.scan(self.seen.append(entries_df).folders)
        affected_windows_df, window_range = stage_with_metrics(
            batch_df.select(*key_columns).distinct(),
            first=F.min("window_start"),
            last=F.max("window_start"),
        )
        bounds = (
            timestamp_literal(window_range[bound] or EPOCH)
            for bound in ("first", "last")
        )
        rates_df = (
            self.seen.read()
            .filter(F.col("window_start").between(*bounds))
            .join(affected_windows_df, key_columns, "left_semi")
            .distinct()
            .groupBy(*key_columns)
            .agg(
                F.count("*").alias("n_changes"),
                F.count_distinct("id").alias("n_ids"),
                F.count_if("unlabelled").alias("n_unlabelled"),
                F.count_if("delayed").alias("n_delayed"),
                F.max("updated_at").alias("max_updated_at"),
            )
        )
        self.metrics.upsert(rates_df, progress)
        self.seen.compact()

    @staticmethod
    def _entries(spec: IndexSpec, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(
            F.lit(spec.name).alias("index_name"),
            F.window("committed_at", "1 minute")["start"].alias("window_start"),
            "change_id",
            "id",
            F.col(spec.root_label).isNull().alias("unlabelled"),
            (
                F.col("committed_at") - F.col("updated_at") > COMMIT_DELAY_THRESHOLD
            ).alias("delayed"),
            "updated_at",
        )
