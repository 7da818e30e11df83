"""Bin-pack documents into training sequences: pair large pieces, then best-fit the small ones.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram,
one run of identical sequences at a time. Regardless of corpus size, the histogram has at most
`capacity` rows and the plan has a few rows per length, yet the result equals a global packing of
all pieces. Each piece is then assigned a position by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    concat_ranges,
    sanitize_text,
)
from docsync.llm.corpus import disable_broadcast, deduplicate_by_id
from docsync.llm.tokenization import CHUNK_BYTES, encoder
from docsync.operators.ranking import Ranking
from docsync.session import create_small_df
from docsync.workspace import stage, stage_outcome


class Placement(NamedTuple):
    """An assignment of `count` equal-length pieces, starting at `first_rank`, to sequences starting
    at `first_sequence`. Each sequence gets `per_sequence` pieces, beginning at `offset`.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (`room`)."""

    room: int
    first: int
    count: int


class PackingPlan:
    """A bin-packing plan for a length histogram. `sequences` is the number of sequences used."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._histogram = histogram
        self._left = Counter(histogram)
        self._runs: list[_SequenceRun] = []
        lengths = sorted(histogram, reverse=True)
        self._match([length for length in lengths if 3 * length > capacity])
        for length in lengths:
            self._best_fit(length)

    def _match(self, large_lengths: list[int]) -> None:
        """Pair each large piece, longest first, with the longest large piece that still fits.

        A sequence holds at most two large pieces, and this greedy pairing is a maximum matching.
        """
        for length in large_lengths:
            for other in large_lengths:
                if not self._left[length]:
                    break
                n_pairs = min(self._left[length], self._left[other]) // (
                    1 + (other == length)
                )
                if n_pairs and length + other <= self._capacity:
                    self._keep(self._put(self._put(self._open(n_pairs), length), other))
            if self._left[length]:
                self._keep(self._put(self._open(self._left[length]), length))

    def _best_fit(self, length: int) -> None:
        """Place each remaining piece of `length` in the fullest sequence that can hold it.

        That sequence stays the best fit until no more pieces fit, so they are placed in bulk.
        """
        while remaining := self._left[length]:
            best_idx = bisect_left(self._runs, (length,))
            if best_idx < len(self._runs):
                run = self._runs.pop(best_idx)
            else:
                run = self._open(max(remaining // (self._capacity // length), 1))
            per_sequence = min(run.room // length, remaining)
            n_used = min(run.count, remaining // per_sequence)
            self._keep(self._put(run._replace(count=n_used), length, per_sequence))
            self._keep(_SequenceRun(run.room, run.first + n_used, run.count - n_used))

    def _open(self, count: int) -> _SequenceRun:
        self.sequences += count
        return _SequenceRun(self._capacity, self.sequences - count, count)

    def _put(
        self, run: _SequenceRun, length: int, per_sequence: int = 1
    ) -> _SequenceRun:
        n_placed = self._histogram[length] - self._left[length]
        count = run.count * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(length, n_placed, count, run.first, per_sequence, offset)
        )
        self._left[length] -= count
        return run._replace(room=run.room - per_sequence * length)

    def _keep(self, run: _SequenceRun) -> None:
        if run.room and run.count:
            insort(self._runs, run)


def _tokenize_and_split(
    path: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for docs in iter_chunks(batches, "text", CHUNK_BYTES):
        token_ids, offsets = encoder(path).encode(docs["text"], end_id)
        counts = -(-np.diff(offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(docs)), counts)
        piece = concat_ranges(0 * counts, counts)
        bounds = np.append(offsets[doc_idx] + piece * capacity, len(token_ids))
        buffers = [
            None,
            pa.py_buffer(4 * bounds),
            pa.py_buffer(token_ids.astype("<u4")),
        ]
        yield {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece,
            "start": piece * capacity,
            "length": np.diff(bounds),
            "tokens": pa.Array.from_buffers(pa.large_binary(), len(piece), buffers),
        }


def _places(pieces: DataFrame, capacity: int) -> DataFrame:
    ranking = Ranking(
        pieces.select("length", "doc_id", "piece"), ["length"], ["doc_id", "piece"]
    )
    plan = PackingPlan(dict(ranking.groups().collect()), capacity)
    ddl = ", ".join(f"{name} long" for name in Placement._fields)
    return (
        ranking.rows()
        .join(
            F.broadcast(create_small_df(pieces.sparkSession, plan.placements, ddl)),
            "length",
        )
        .withColumn("nth", F.col("position") - F.col("first_rank"))
        .filter("nth >= 0 AND nth < count")
        .selectExpr(
            "doc_id",
            "piece",
            "first_sequence + nth DIV per_sequence AS sequence_id",
            "offset + nth % per_sequence * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and pack into sequences of `capacity` tokens.

    Only documents longer than `capacity` are split, into full pieces and a remainder. Returns one
    row per piece with `doc_id`, `piece` (zero-based), `start` (within the document), `length`,
    `tokens` (little-endian uint32), their checksum `ids_crc32`, `sequence_id` (zero-based) and
    `offset` (within the sequence). Sequences have no gaps, and pieces of equal length are assigned
    in id order.

    A null or empty text yields one piece containing only `end_id`. Rows are deduplicated by integer
    id, keeping the lexicographically greatest text, and rows with a null id are dropped. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    pieces = map_batches(
        deduplicate_by_id(texts.filter("doc_id IS NOT NULL"), "doc_id", "text"),
        partial(_tokenize_and_split, tokenizer_path, end_id, capacity),
        "doc_id long, piece int, start long, length long, tokens binary",
    )
    pieces = stage(pieces.withColumn("ids_crc32", F.crc32("tokens")))
    placements = stage_outcome(docs.sparkSession, lambda: _places(pieces, capacity))
    return pieces.join(disable_broadcast(placements), ["doc_id", "piece"])


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `tokens` and its pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.tokens, X'', (joined, part) -> concat(joined, part)) AS tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
