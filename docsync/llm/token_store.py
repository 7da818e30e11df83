"""Parquet storage for a tokenized corpus, optimized for selective reads.

`tokens/` has one file per shard, with both files and rows sorted by document id. Each row stores a
document's `token_ids` as a list column, and their `[offset, end)` range within the shard as
separate columns. `shards/` has one row per shard, including the number of preceding tokens.

Row groups and pages are small and carry min/max statistics, so predicate pushdown on ids or
positions decodes only the required pages. Metadata can be read without loading any tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.batches import Columns, iter_chunks, map_batches, sanitize_text
from docsync.llm.tokenization import CHUNK_BYTES, encoder

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, end long, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, n_documents long, n_tokens long, tokens_before long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, row group and page settings for token files."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


def _encode_shard(
    path: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tokens_written = 0
    for docs in iter_chunks(batches, "text", CHUNK_BYTES):
        token_ids, offsets = encoder(path).encode(docs["text"], end_id)
        yield {
            "doc_id": docs["doc_id"],
            "shard": np.full(len(docs), TaskContext.get().partitionId()),
            "offset": tokens_written + offsets[:-1],
            "end": tokens_written + offsets[1:],
            "token_ids": pa.ListArray.from_arrays(offsets, token_ids),
        }
        tokens_written += len(token_ids)


class TokenStore:
    """Reader and writer for the token files under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> TokenStore:
        """Tokenize each text in full, append `end_id`, and write a new store sorted by integer id.

        Null or empty texts are stored as just `end_id`, and long texts are not split across rows.
        Duplicate rows are preserved. Null ids sort first, and ties on id are broken by text hash.
        Other columns are ignored. Empty input produces an empty store.
        Shard metadata is written last, so a partially written store cannot be read.
        """
        sorted_docs = (
            docs.select(
                F.col(id_col).cast("long").alias("doc_id"),
                sanitize_text(text_col).alias("text"),
            )
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", F.xxhash64("text"))
        )
        tokens = map_batches(
            sorted_docs, partial(_encode_shard, tokenizer_path, end_id), _TOKENS_SCHEMA
        )
        tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

        store = cls(docs.sparkSession, path)
        by_shard = store._tokens().groupBy("shard")
        by_shard.agg(
            F.count("*").alias("n_documents"), F.max("end").alias("n_tokens")
        ).selectExpr(
            "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS tokens_before"
        ).write.parquet(
            f"{path}/shards"
        )
        return store

    def _tokens(self) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def shards(self) -> DataFrame:
        """Return shard metadata: one row per token file, so at most one per write task."""
        return self._spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def _located(self, tokens: DataFrame) -> DataFrame:
        shards = F.broadcast(self.shards().select("shard", "tokens_before"))
        return tokens.join(shards, "shard").selectExpr(
            "doc_id",
            "tokens_before + offset AS start",
            "end - offset AS n_tokens",
            "token_ids",
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global `start` offset, `n_tokens` and `token_ids`."""
        return self._located(self._tokens())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of `documents` that overlap `[start, stop)`, trimmed to that range."""
        first, last = (
            self.shards()
            .filter(f"tokens_before < {stop} AND tokens_before + n_tokens > {start}")
            .selectExpr(
                "min(struct(shard, tokens_before))", "max(struct(shard, tokens_before))"
            )
            .first()
        )
        if first is None or stop <= start:
            return self.documents().limit(0)
        overlapping = self._tokens().filter(
            f"(shard > {first.shard} OR shard = {first.shard} AND end > {start - first[1]})"
            f" AND (shard < {last.shard} OR shard = {last.shard} AND offset < {stop - last[1]})"
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        token_ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        trimmed_cols = {
            "start": slice_start,
            "n_tokens": length,
            "token_ids": token_ids,
        }
        return self._located(overlapping).withColumns(trimmed_cols)
