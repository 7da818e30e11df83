"""The source tables and their declared schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from copy import copy
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.timestamps import timestamp_literal
from docsync.operators.selection import semi_join, bloom_filter_by_keys
from docsync.operators.sizing import MEGABYTE, estimated_bytes
from docsync.workspace import stage

# Up to this size, rescanning a table is cheaper than staging a subset of its rows.
RESCAN_BYTES = 16 * MEGABYTE

ROOT_SCHEMAS = {
    "filmwork": "id string, title string, description string, rating double,"
    " updated_at timestamp_ntz",
    "genre": "id string, name string, description string, updated_at timestamp_ntz",
    "person": "id string, full_name string, updated_at timestamp_ntz",
}

LINK_SCHEMAS = {
    "genre_filmwork": "filmwork_id string, genre_id string",
    "person_filmwork": "filmwork_id string, person_id string, role string",
}

# Change tables hold full updated versions of root rows, or link inserts and deletes. Each change
# records the polling cycle that captured it.
CHANGE_COLUMNS = "change_id bigint, batch_no int, committed_at timestamp_ntz"

SCHEMAS = {
    **ROOT_SCHEMAS,
    **{
        f"{name}_changes": f"{CHANGE_COLUMNS}, {ddl}"
        for name, ddl in ROOT_SCHEMAS.items()
    },
    **LINK_SCHEMAS,
    **{
        f"{t}_changes": f"{CHANGE_COLUMNS}, op string, {ddl}"
        for t, ddl in LINK_SCHEMAS.items()
    },
    "root_deletes": "delete_id bigint, batch_no int, committed_at timestamp_ntz,"
    " table_name string, id string",
    "packed_films": "row_id bigint, id string, imdb_rating double, genre string, title string,"
    " description string, director string, actors_names string, writers_names string,"
    " actors string, writers string",
    "document_feed": "write_id bigint, batch_no int, index_name string, body string",
    "sync_state": "state_key string, state_value string, last_id string",
    "stop_words": "lang string, word string",
}


class Catalog(ABC):
    """Source tables by name. Each is opened once and reused, giving a single view of the source.

    `schemas` declares tables in addition to those of the film catalogue.
    `repeatable` indicates whether the source guarantees repeatable reads.
    """

    repeatable = False

    def __init__(self, spark: SparkSession, schemas: Mapping[str, str] | None = None):
        self.spark = spark
        self.schemas = {**SCHEMAS, **(schemas or {})}
        self._opened: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Read a full table from the source."""

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def changed_since(self, name: str, start: datetime) -> DataFrame:
        """Return the rows of a root table with `updated_at` at or after `start`."""
        return self[name].filter(F.col("updated_at") >= timestamp_literal(start))

    def having_keys(self, name: str, key_column: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join a table to the single-column `keys_df` on `key_column`.

        Large or live tables are scanned once and the result is staged. This gives Spark an accurate
        size estimate, so it can broadcast the result instead of shuffling the other side of a join.
        """
        candidates_df = self._candidates(name, key_column, keys_df)
        if self.is_cheap_to_rescan(name):
            return candidates_df.join(keys_df.toDF(key_column), key_column, "left_semi")
        return stage(semi_join(candidates_df, keys_df.toDF(key_column)))

    def covering_keys(
        self,
        name: str,
        key_column: str,
        keys_df: DataFrame,
        covers_most_keys: bool = False,
    ) -> DataFrame:
        """Approximate `having_keys` for rows that will be joined to the keys downstream.

        Large or live tables use a Bloom filter to avoid a shuffle, so false positives may remain.
        If `covers_most_keys` is set, staging is also skipped for file-based tables.
        """
        if self.is_cheap_to_rescan(name):
            return self.having_keys(name, key_column, keys_df)
        filtered_df = bloom_filter_by_keys(
            self._candidates(name, key_column, keys_df.distinct()),
            keys_df.toDF(key_column),
        )
        return (
            filtered_df if covers_most_keys and self.repeatable else stage(filtered_df)
        )

    def is_cheap_to_rescan(self, name: str) -> bool:
        return self.repeatable and estimated_bytes(self[name]) <= RESCAN_BYTES

    def _candidates(self, name: str, key_column: str, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the given keys."""
        return self[name]

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy of the catalog with the given tables added or overridden."""
        catalog = copy(self)
        catalog._replaced = {**self._replaced, **tables}
        return catalog

    def refreshed(self) -> Self:
        """Return a copy of the catalog that reopens its tables to read the latest source data."""
        catalog = copy(self)
        catalog._opened = {}
        return catalog


class ParquetCatalog(Catalog):
    """A catalog backed by one `<table>.parquet` file or directory per table under `folder`."""

    repeatable = True

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
    ):
        super().__init__(spark, schemas)
        self.folder = str(folder).rstrip("/")

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
