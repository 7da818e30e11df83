"""Target tables for documents and the warehouse that contains them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.files import HadoopDirectory
from docsync.model import Model
from docsync.operators.selection import filter_with_late_materialization
from docsync.operators.validation import ERRORS_TYPE, filter_valid
from docsync.sinks.journal import Journal
from docsync.sinks.tables import Batch, BatchTable, Commit, KeyedTable
from docsync.workspace import make_scratch_path, stage

# Lineage of a stored document: the source row's timestamp, the polling cycle or load batch, and
# the id of the originating change, write or flat row.
LINEAGE_COLUMNS = "_updated_at timestamp_ntz, _batch_no int, _version bigint"

# Valid documents always have an id, so a non-rejected row with a null id is a tombstone.
IS_DELETION = "id IS NULL"

_REJECTS_FROM_KEY = "rejects_from"

# Called after a batch is written and before it is committed (e.g. `Delivery`). The hook may return
# a replacement batch to commit. If it raises, nothing is committed.
PreCommitHook = Callable[["Target", Batch], Batch | None]


def build_tombstones(ids_df: DataFrame) -> DataFrame:
    """Build tombstone rows that delete the documents with the given `id` values."""
    return ids_df.selectExpr("id AS _id", "0L AS _offset", "false AS _rejected")


class Target(KeyedTable):
    """A table of one model's documents, keyed by `_id`, and the records rejected during loading.

    Each batch is the output of `docsync.operators.validation.validate`. Valid and rejected rows are
    written to separate partitions in one pass and committed together. A rejected row never
    overwrites a valid document.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model,
        delivery: PreCommitHook | None = None,
    ):
        schema = (
            f"_id string, {model.ddl}, _offset bigint, _records bigint, _split boolean,"
            f" {LINEAGE_COLUMNS}, _errors {ERRORS_TYPE}, _rejected boolean"
        )
        super().__init__(
            spark, path, schema, ["_id"], ["_rejected"], deleted=IS_DELETION
        )
        self.model = model
        self._delivery = delivery

    @property
    def delivers(self) -> bool:
        return self._delivery is not None

    def write(self, rows: DataFrame, **counts: Column) -> Batch:
        """Write a batch and count its `loaded` and `rejected` documents and loaded `records`."""
        is_loaded = f"_offset = 0 AND NOT _rejected AND NOT ({IS_DELETION})"
        return super().write(
            rows,
            loaded=F.expr(f"count_if({is_loaded})"),
            rejected=F.expr("count_if(_offset = 0 AND _rejected)"),
            records=F.expr(f"coalesce(sum(IF({is_loaded}, _records, 0)), 0)"),
            **counts,
        )

    def write_valid(self, validated_df: DataFrame) -> tuple[Batch, DataFrame]:
        """Write only the valid documents of a `validate` result, evaluating it once.

        Return the batch and a scratch table with the head rows of the rejected documents.
        """
        batch = self.write(validated_df, left_out=F.count_if("_rejected"))
        rejects_df = stage(
            self.scan([batch.folder]).filter("_rejected AND _offset = 0")
        )
        HadoopDirectory(self.spark, f"{self.path}/data/{batch.folder}").remove(
            "_rejected=true"
        )
        counts = {**batch.counts, "rejected": 0}
        counts["rows"] -= counts.pop("left_out")
        return Batch(batch.number, batch.folder, counts), rejects_df

    def hand_over(
        self, batch: Batch, before_commit: PreCommitHook | None = None
    ) -> Batch:
        """Run the `before_commit` and delivery hooks, and return the batch to commit."""
        for hook in filter(None, (before_commit, self._delivery)):
            input_batch, batch = batch, None
            try:
                batch = hook(self, input_batch) or input_batch
            finally:
                # Delete failed or replaced batches. Each retry writes a new copy, and these would
                # accumulate during a long outage.
                if batch is not input_batch:
                    self.abandon(input_batch)
        return batch

    def upsert(
        self,
        rows: DataFrame,
        progress: Mapping[str, Any] | None = None,
        valid_batch: Batch | None = None,
    ) -> Commit:
        """Upsert a batch. Given a `valid_batch` from `write_valid`, `rows` holds only rejects."""
        if valid_batch:
            return self.commit(
                self.hand_over(valid_batch), self.write(rows), progress=progress
            )
        return self.commit(self.hand_over(self.write(rows)), progress=progress)

    def replace(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> Commit:
        """Overwrite all documents and rejects, sending deletes for removed ids to any delivery."""
        batch = self.hand_over(self.write(rows))
        if self._delivery and self.last_commit():
            removed_df = self.heads().join(
                filter_valid(self.scan([batch.folder])), "id", "left_anti"
            )
            self.abandon(self.hand_over(self.write(build_tombstones(removed_df))))
        return self.commit(batch, progress=progress, covers_from=1)

    def documents(
        self, ids_df: DataFrame | None = None, min_commit: int = 1
    ) -> DataFrame:
        """Return the current documents, optionally filtered to the `id` values in `ids_df`.

        Very large documents span multiple rows. Set `min_commit` to skip older batches when all
        requested documents were written by that commit or later.
        """
        commits = [
            commit for commit in self.live_commits() if commit.number >= min_commit
        ]
        return filter_valid(self._current(commits, ids_df)).filter(
            f"NOT ({IS_DELETION})"
        )

    def read(self) -> DataFrame:
        return self.documents().drop("_commit")

    def heads(self) -> DataFrame:
        """Return the head row (`_offset = 0`) of each current document. Long lists are partial."""
        return self.documents().filter("_offset = 0")

    def versions(self) -> DataFrame:
        """Return the head rows of current and superseded documents. Cheaper than `heads`."""
        return filter_valid(self.history()).filter("_offset = 0")

    def rejects(self) -> DataFrame:
        """Return one row per rejected document version, with its `_errors`."""
        return self._rejects(self.live_commits())

    def new_rejects(self, validated_df: DataFrame) -> DataFrame:
        """Return a `validate` result's rejects not yet stored with the same version and errors."""
        key_columns = [
            name
            for name in ("_updated_at", "_version", "_errors")
            if name in validated_df.columns
        ]
        join_key = F.struct("_id", *key_columns)
        existing_df = self.rejects().select(join_key.alias("_known"))
        rejects_df = validated_df.filter("_rejected AND _offset = 0")
        return rejects_df.join(existing_df, join_key == F.col("_known"), "left_anti")

    def upsert_and_reset_rejects(self, validated_df: DataFrame) -> Commit:
        """Upsert a batch and replace all previous rejects with those in the batch."""
        batch = self.hand_over(self.write(validated_df))
        return self.commit(batch, progress={_REJECTS_FROM_KEY: batch.number})

    def _current(
        self, commits: Sequence[Commit], ids_df: DataFrame | None = None
    ) -> DataFrame:
        def filter_current(rows: DataFrame) -> DataFrame:
            if len(commits) > 1:
                updates_df = self._scan_commits(commits[1:]).filter("NOT _rejected")
                rows = self._last_writes(rows, updates_df)
            return rows if ids_df is None else rows.join(ids_df, "id", "left_semi")

        valid_df = self._scan_commits(commits).filter("NOT _rejected")
        if ids_df is None and len(commits) < 2:
            return valid_df
        return filter_with_late_materialization(
            valid_df, filter_current, sum(commit.counts["rows"] for commit in commits)
        )

    def _rejects(self, commits: Sequence[Commit]) -> DataFrame:
        min_commit = self.progress().get(_REJECTS_FROM_KEY, 0)
        commits_since_reset = [
            commit for commit in commits if commit.number >= min_commit
        ]
        return self._scan_commits(commits_since_reset).filter(
            "_rejected AND _offset = 0"
        )

    def _merge(self, commits: Sequence[Commit]) -> DataFrame:
        return self._current(commits).unionByName(self._rejects(commits))


class Warehouse:
    """A directory of targets and other output tables.

    `path` defaults to a new directory under the cluster's shared `spark.checkpoint.dir`.
    If `delivery` is set, batches written to a target are delivered before they are committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        delivery: PreCommitHook | None = None,
    ):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else make_scratch_path(spark, "warehouse")
        )
        self._delivery = delivery

    def target(self, model: Model) -> Target:
        """Return the active target for a model's index, resolving any alias."""
        return self.open(self.resolve(model))

    def open(self, model: Model) -> Target:
        """Open a model's target, ignoring aliases. Create it with its fixed schema if missing."""
        return Target(
            self.spark, f"{self.path}/targets/{model.index}", model, self._delivery
        )

    def table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/tables/{name}", schema, partition_by
        )

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], deleted: str = "false"
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/tables/{name}", schema, key, deleted=deleted
        )

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `rows` and return the stored data."""
        schema = ", ".join(f"`{column}` {sql_type}" for column, sql_type in rows.dtypes)
        table = self.table(name, schema, partition_by)
        table.replace(rows)
        return table.read()

    def resolve(self, model: Model) -> Model:
        """Return the model that the index alias points to, or `model` if there is no alias."""
        journal = self._alias_journal(model.index)
        last_number = journal.last_number()
        return Model.from_dict(journal.read(last_number)) if last_number else model

    def switch(self, alias: str, old: Target, new: Target) -> None:
        """Point `alias` at `new`; raise `ValueError` unless it has exactly the ids of `old`."""
        ids_df = old.heads().select("_id").union(new.heads().select("_id"))
        if (
            unmatched_count := ids_df.groupBy("_id")
            .count()
            .filter("count <> 2")
            .count()
        ):
            raise ValueError(
                f"{unmatched_count} ids are in only one of {old.path} and {new.path}"
            )
        journal = self._alias_journal(alias)
        journal.append(journal.last_number() + 1, asdict(new.model))

    def _alias_journal(self, alias: str) -> Journal:
        return Journal(self.spark, f"{self.path}/aliases/{alias}")
