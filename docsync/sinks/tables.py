"""Batch-loaded Parquet tables backed by a commit log.

    <table>/table.json                     the fixed schema
    <table>/data/_batch=<name>/            one immutable directory per write
    <table>/commits/<number>.json          committed directories and loader progress

A batch is visible only once its commit record exists. Data and progress are therefore committed
atomically, and a loader that fails between write and commit simply rewrites the batch. Each table
supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docsync.files import HadoopDirectory
from docsync.operators.selection import outer_join, filter_with_late_materialization
from docsync.sinks.journal import Journal
from docsync.workspace import write_with_metrics

MAX_LIVE_COMMITS = 16


def _folder_prefix(commit_number: int) -> str:
    return f"_batch={commit_number:012d}"


@dataclass(frozen=True)
class Batch:
    """A written but uncommitted batch, pending commit `number`."""

    number: int
    folder: str
    counts: dict[str, int]


@dataclass(frozen=True)
class Commit:
    """An entry in a table's commit log.

    `progress` is the checkpoint state loaders resume from, carried forward across commits. A commit
    supersedes the data of all earlier commits starting at `covers_from`.
    """

    number: int
    covers_from: int
    folders: list[str]
    counts: dict[str, int]
    progress: dict[str, Any]


class BatchTable:
    """An append-only table, created on open if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        table_dir = HadoopDirectory(spark, path)
        self.spark = spark
        self.path = table_dir.uri
        self.partition_by = list(partition_by)
        self.schema = StructType.fromDDL(f"{schema}, _commit bigint")
        self._journal = Journal(spark, f"{self.path}/commits")
        self._uncommitted: set[str] = set()

        definition = {
            "schema": self.schema.simpleString(),
            "partition_by": self.partition_by,
        }
        if not table_dir.has("table.json"):
            table_dir.publish_json("table.json", definition)
        elif (existing := table_dir.read_json("table.json")) != definition:
            raise ValueError(f"{self.path} exists as {existing}, not as {definition}")

    def last_commit(self) -> Commit | None:
        commit_number = self._journal.last_number()
        return Commit(**self._journal.read(commit_number)) if commit_number else None

    def progress(self) -> dict[str, Any]:
        last_commit = self.last_commit()
        return dict(last_commit.progress) if last_commit else {}

    def commits(self) -> list[Commit]:
        """Return the full commit history, oldest first."""
        commit_numbers = range(1, self._journal.last_number() + 1)
        return [
            Commit(**self._journal.read(commit_number))
            for commit_number in commit_numbers
        ]

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, oldest first."""
        live_commits = []
        commit_number = self._journal.last_number()
        while commit_number:
            live_commits.insert(0, Commit(**self._journal.read(commit_number)))
            commit_number = live_commits[0].covers_from - 1
        return live_commits

    def write(self, rows: DataFrame, **counts: Column) -> Batch:
        """Write an uncommitted batch. Columns missing from `rows` are filled with nulls."""
        commit_number = self._journal.last_number() + 1
        folder = f"{_folder_prefix(commit_number)}-{uuid4().hex}"
        column_exprs = {name: f"`{name}`" for name in rows.columns} | {
            "_commit": str(commit_number)
        }
        output_df = rows.selectExpr(
            *(
                f"cast({column_exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )
        path = f"{self.path}/data/{folder}"
        self._uncommitted.add(folder)
        return Batch(
            commit_number,
            folder,
            write_with_metrics(output_df, path, self.partition_by, **counts),
        )

    def commit(
        self,
        *batches: Batch,
        progress: Mapping[str, Any] | None = None,
        counts: Mapping[str, int] | None = None,
        covers_from: int | None = None,
    ) -> Commit:
        """Atomically make written batches visible and save `progress`."""
        commit_number = batches[0].number
        self._uncommitted -= {batch.folder for batch in batches}
        totals = {
            name: sum(b.counts[name] for b in batches) for name in batches[0].counts
        }
        commit = Commit(
            number=commit_number,
            covers_from=covers_from or commit_number,
            folders=[batch.folder for batch in batches if batch.counts["rows"]],
            counts={**totals, **(counts or {})},
            progress={**self.progress(), **(progress or {})},
        )
        self._journal.append(commit_number, asdict(commit))
        return commit

    def abandon(self, batch: Batch) -> None:
        """Delete an uncommitted batch written by this instance."""
        self._uncommitted.remove(batch.folder)
        HadoopDirectory(self.spark, f"{self.path}/data").remove(batch.folder)

    def append(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> Commit:
        return self.commit(self.write(rows), progress=progress)

    def replace(self, rows: DataFrame) -> Commit:
        """Atomically overwrite the table. Readers see the old rows until the commit."""
        return self.commit(self.write(rows), covers_from=1)

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given batch directories, whether committed or not."""
        reader = self.spark.read.schema(self.schema)
        if folders:
            reader = reader.option("basePath", f"{self.path}/data")
        df = reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _scan_commits(self, commits: Sequence[Commit]) -> DataFrame:
        return self.scan([folder for commit in commits for folder in commit.folders])

    def history(self) -> DataFrame:
        """Return all rows in live commits, each with the `_commit` that wrote it."""
        return self._scan_commits(self.live_commits())

    def _merge(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows of `commits`, excluding any superseded within those commits."""
        return self._scan_commits(commits)

    def read(self) -> DataFrame:
        return self._merge(self.live_commits()).drop("_commit")

    def compact(self, max_commits: int = MAX_LIVE_COMMITS) -> Commit | None:
        """Compact the latest batches into one if there are more than `max_commits` live commits.

        Older batches that are larger than all newer ones combined are skipped where possible, to
        avoid rewriting a large initial load for a few small updates.
        """
        live_commits = self.live_commits()
        if len(live_commits) <= max_commits:
            return None
        row_counts = [commit.counts["rows"] for commit in live_commits]
        start = 0
        while start < max_commits - 1 and row_counts[start] > sum(
            row_counts[start + 1 :]
        ):
            start += 1
        compacted_batch = self.write(self._merge(live_commits[start:]))
        return self.commit(compacted_batch, covers_from=live_commits[start].covers_from)

    def unused_folders(self) -> list[str]:
        """Return the batch directories that were overwritten, compacted or orphaned.

        In-flight readers may still need them, so cleanup is left to the table owner.
        """
        last_number = self._journal.last_number()
        live_folders = {
            folder for commit in self.live_commits() for folder in commit.folders
        }
        data_dir = HadoopDirectory(self.spark, f"{self.path}/data")
        candidates = [
            name for name in data_dir.names() if name < _folder_prefix(last_number + 1)
        ]
        return [
            f"{data_dir.uri}/{name}" for name in candidates if name not in live_folders
        ]


class KeyedTable(BatchTable):
    """A merge-on-read table in which each batch supersedes earlier rows with the same keys.

    Upsert cost depends only on the batch size. Reads join the table's keys to those of the batches
    after the first, so for a large table little more than the updated keys is shuffled.
    A row matching the SQL predicate `deleted` is a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        deleted: str = "false",
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self._deleted = deleted

    def read(self) -> DataFrame:
        return super().read().filter(f"NOT ({self._deleted})")

    def upsert(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> Commit:
        """Insert or fully replace rows. The batch must contain only one version per key."""
        return self.append(rows, progress)

    def _last_writes(self, rows: DataFrame, updates: DataFrame) -> DataFrame:
        latest_commits_df = updates.groupBy(*self.key).agg(
            F.max("_commit").alias("_newest")
        )
        return (
            outer_join(rows, latest_commits_df, updates.select(*self.key), "left")
            .filter("_newest IS NULL OR _commit = _newest")
            .selectExpr(*(f"`{name}`" for name in rows.columns))
        )

    def _merge(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan_commits(commits)
        if len(commits) < 2:
            return df
        return filter_with_late_materialization(
            df, partial(self._last_writes, updates=self._scan_commits(commits[1:]))
        )
