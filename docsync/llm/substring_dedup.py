"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* is its minimizer, the substring
with the smallest hash, so equal windows have equal anchors and adjacent windows usually share one.
Suffixes are bucketed by anchor:

1. Anchors are counted over the corpus. Unique anchors need no sorting, so only the text around
   repeated anchors is shuffled, as one *segment* per run of adjacent windows.
2. Each bucket is sorted with a deep-shallow suffix sort. Among suffixes with the same window, all
   but the earliest are duplicates. Bytes are compared, so hash collisions only affect performance.
3. An oversized bucket is salted into several. The first occurrences from each go through another
   pass, with longer and more selective anchors, until no bucket is oversized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.batches import (
    Columns,
    iter_chunks,
    to_byte_buffer,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    iter_group_chunks,
)
from docsync.llm.corpus import disable_broadcast, deduplicate_by_id
from docsync.llm.suffix_sort import sort_suffixes
from docsync.llm.words import mix_hash64
from docsync.operators.sizing import repartition_by_keys
from docsync.operators.skew import skew_join
from docsync.workspace import stage, stage_with_metrics, stage_outcome

BUCKET_SUFFIXES = 1 << 15
BUCKET_SEGMENTS = 1 << 9
PIECE_SUFFIXES = 1 << 15
ANCHOR_BYTES = 32

_SCAN_BYTES = 1 << 16
_SORT_BYTES = 1 << 19
_POSITION_MASK = np.uint64((1 << 24) - 1)


class _Segments(NamedTuple):
    """Runs of consecutive windows that share a piece and an anchor."""

    piece: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


class _Anchoring(NamedTuple):
    """The minimizer scheme that assigns windows to buckets in one pass."""

    window_bytes: int
    anchor_bytes: int
    seed: int

    def refined(self) -> _Anchoring:
        """Return the next pass's scheme, with a quarter of the candidate anchors (at least one)."""
        slack = (self.window_bytes - self.anchor_bytes) // 4
        return _Anchoring(self.window_bytes, self.window_bytes - slack, self.seed + 1)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        width = 8 if self.anchor_bytes >= 8 else 1
        hashes = np.ndarray(
            len(data) - width + 1, f"<u{width}", data, strides=1
        ).astype(np.uint64)
        hashes += np.uint64(self.seed)
        while step := min(width, self.anchor_bytes - width):
            hashes = mix_hash64(hashes[:-step]) + hashes[step:]
            width = width + step
        return mix_hash64(hashes)

    def segments(self, pieces: pa.Array) -> _Segments:
        data, offsets = to_byte_buffer(pieces)
        hashes = self._hashes(data)
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        n_candidates = self.window_bytes - self.anchor_bytes + 1
        while step := min(width, n_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        limits = offsets[1:] - self.window_bytes + 1
        is_boundary = np.r_[True, minimizers[1:] != minimizers[:-1], True]
        is_boundary[offsets[:-1]] = is_boundary[limits] = True
        bounds = np.flatnonzero(is_boundary)
        piece = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_piece = bounds[:-1] < limits[piece]
        piece = piece[in_piece]
        start = bounds[:-1][in_piece]
        windows = np.diff(bounds)[in_piece]
        anchor = hashes[minimizers[start] & _POSITION_MASK].view(np.int64)

        # Merge adjacent runs with the same anchor so periodic text is shuffled as one segment.
        heads = np.flatnonzero(
            np.r_[True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])]
        )
        return _Segments(
            piece[heads],
            (start - offsets[piece])[heads],
            np.add.reduceat(windows, heads),
            anchor[heads],
            np.diff(heads, append=len(anchor)),
        )

    def cut(
        self,
        values: pa.Array,
        rows: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> pa.Array:
        """Extract the bytes of each run of windows, given its row in `values` and start offset."""
        data, offsets = to_byte_buffer(values)
        sizes = window_counts + self.window_bytes - 1
        buffers = (
            sizes_to_offsets(sizes),
            data[concat_ranges(offsets[rows] + starts, sizes)],
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
        )


def _list_anchors(
    anchoring: _Anchoring, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for pieces in iter_chunks(batches, "bytes", _SCAN_BYTES):
        segments = anchoring.segments(pieces["bytes"])
        piece_keys = {
            name: pieces[name].to_numpy()[segments.piece] for name in ("id", "offset")
        }
        yield piece_keys | segments._asdict()


def _cut_segments(
    anchoring: _Anchoring, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for pieces in iter_chunks(batches, "bytes", _SCAN_BYTES):
        anchors, bucket_counts = (
            field.to_numpy() for field in pieces["shared"].flatten().flatten()
        )
        order = np.argsort(anchors)
        segments = anchoring.segments(pieces["bytes"])
        anchor_idx = order[
            np.searchsorted(anchors, segments.anchor, sorter=order) % len(order)
        ]
        is_shared = anchors[anchor_idx] == segments.anchor
        piece = segments.piece[is_shared]
        start = segments.start[is_shared]
        yield {
            "anchor": segments.anchor[is_shared],
            "buckets": bucket_counts[anchor_idx[is_shared]],
            "id": pieces["id"].to_numpy()[piece],
            "offset": pieces["offset"].to_numpy()[piece] + start,
            "bytes": anchoring.cut(
                pieces["bytes"], piece, start, segments.windows[is_shared]
            ),
        }


def _find_distinct_rows(values: pa.Array, group_offsets: np.ndarray) -> np.ndarray:
    """Return the sorted row indices of each value's first occurrence within its group."""
    codes = values.dictionary_encode().indices.to_numpy()
    group_idx = np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets))
    return np.sort(np.unique(group_idx * len(values) + codes, return_index=True)[1])


def _sort_buckets(
    anchoring: _Anchoring, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield runs of duplicate windows (null `bytes`) and runs pending another pass (with `bytes`)."""
    window = anchoring.window_bytes
    for segments, bucket_offsets in iter_group_chunks(
        batches, "bucket", "bytes", _SORT_BYTES
    ):
        data, offsets = to_byte_buffer(segments["bytes"])
        window_counts = np.diff(offsets) - window + 1
        window_offsets = sizes_to_offsets(window_counts)
        # Identical segments have identical suffixes, so only the first occurrence is sorted.
        distinct = _find_distinct_rows(segments["bytes"], bucket_offsets)
        counts = window_counts[distinct]
        sizes = np.add.reduceat(counts, np.searchsorted(distinct, bucket_offsets[:-1]))
        suffix_array, ties = sort_suffixes(
            data, concat_ranges(offsets[distinct], counts), sizes, window
        )
        repeated = np.ones(window_offsets[-1], bool)
        repeated[concat_ranges(window_offsets[distinct], counts)[suffix_array]] = ties

        is_boundary = np.r_[True, repeated[1:] != repeated[:-1], True]
        is_boundary[window_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        row = np.searchsorted(window_offsets, bounds[:-1], "right") - 1
        start = bounds[:-1] - window_offsets[row]
        count = np.diff(bounds)
        is_repeat = repeated[bounds[:-1]]
        pending = ~is_repeat & (segments["buckets"].to_numpy()[row] > 1)
        pending_bytes = anchoring.cut(
            segments["bytes"], row[pending], start[pending], count[pending]
        )
        ids = segments["id"].to_numpy()[row]
        offset = segments["offset"].to_numpy()[row] + start
        end = offset + count + window - 1
        for mask, content in (
            (is_repeat, pa.nulls(is_repeat.sum())),
            (pending, pending_bytes),
        ):
            yield {
                "id": ids[mask],
                "offset": offset[mask],
                "end": end[mask],
                "bytes": content,
            }


def _find_shared_anchors(
    pieces: DataFrame, anchoring: _Anchoring, bucket_suffixes: int
) -> DataFrame:
    """Return each piece's non-unique anchors, with the number of buckets for each anchor."""
    anchors = stage(
        map_batches(
            pieces,
            partial(_list_anchors, anchoring),
            "anchor long, id long, offset long, windows int, occurrences int",
        )
    )
    totals = anchors.groupBy("anchor").agg(
        F.expr("count(*) AS segments"),
        F.expr("sum(windows) AS windows"),
        F.expr("sum(occurrences) AS occurrences"),
    )
    load_factor = f"greatest(windows / {bucket_suffixes}, segments / {BUCKET_SEGMENTS})"
    shared = totals.filter("occurrences > 1").selectExpr(
        "anchor", "segments", f"least(segments, ceil({load_factor})) AS buckets"
    )
    return (
        skew_join(
            anchors.select("anchor", "id", "offset"),
            stage(shared),
            "anchor",
            "segments",
        )
        .repartition("id", "offset")
        .groupBy("id", "offset")
        .agg(F.collect_list(F.struct("anchor", "buckets")).alias("shared"))
    )


def _run_sort_pass(
    pieces: DataFrame, anchoring: _Anchoring, bucket_suffixes: int
) -> DataFrame:
    shared_anchors = stage_outcome(
        pieces.sparkSession,
        lambda: _find_shared_anchors(pieces, anchoring, bucket_suffixes),
    )
    segments = map_batches(
        pieces.join(disable_broadcast(shared_anchors), ["id", "offset"]),
        partial(_cut_segments, anchoring),
        "anchor long, buckets long, id long, offset long, bytes binary",
    ).selectExpr(
        "xxhash64(anchor, pmod(xxhash64(id, offset), buckets)) AS bucket",
        "* EXCEPT (anchor)",
    )
    return map_batches(
        repartition_by_keys(segments, ["bucket"]).sortWithinPartitions(
            "bucket", "id", "offset"
        ),
        partial(_sort_buckets, anchoring),
        "id long, offset long, end long, bytes binary",
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return the merged, sorted `spans` of duplicate bytes for each `id` that has any."""
    pieces = (
        texts.filter(f"id IS NOT NULL AND length(bytes) >= {min_bytes}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(bytes) - {min_bytes}, {PIECE_SUFFIXES})) AS offset",
        )
        .withColumn(
            "bytes",
            F.expr(f"substr(bytes, offset + 1, {PIECE_SUFFIXES + min_bytes - 1})"),
        )
    )
    anchoring = _Anchoring(min_bytes, min(ANCHOR_BYTES, (min_bytes + 1) // 2), seed=0)
    repeated_runs = []
    while True:
        runs, metrics = stage_with_metrics(
            _run_sort_pass(pieces, anchoring, bucket_suffixes), open=F.count("bytes")
        )
        repeated_runs.append(runs.filter("bytes IS NULL").select("id", "offset", "end"))
        if not metrics["open"]:
            break
        pieces = runs.filter("bytes IS NOT NULL").select("id", "offset", "bytes")
        anchoring = anchoring.refined()

    # No window is in two runs, so runs that start later also end later.
    window_spec = Window.partitionBy("id").orderBy("offset")
    is_span_start = F.col("offset") > F.lag("end", default=-1).over(window_spec)
    return (
        reduce(DataFrame.union, repeated_runs)
        .withColumn("span", F.count_if(is_span_start).over(window_spec))
        .groupBy("id", "span")
        .agg(F.min("offset").alias("start"), F.max("end").alias("end"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _iter_retained_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for value, removed in zip(texts, spans.to_pylist(), strict=True):
        text = value.as_py() or b""
        starts, ends = [0, *(s["end"] for s in removed)], [
            *(s["start"] for s in removed),
            None,
        ]
        yield [text[start:end] for start, end in zip(starts, ends, strict=True)]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_parts(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = _iter_retained_parts(texts, spans)
    return pa.array(
        ("".join(p.decode(errors="ignore") for p in row) for row in rows), pa.utf8()
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs at an earlier position.

    Positions are ordered by integer document id, then by byte offset. Substrings are matched
    against the original input, may overlap, and never cross documents. `bucket_suffixes` bounds the
    work of one sort and has no effect on the result. Adds or replaces the columns:

    - `removed_spans`: the removed byte ranges (`start`, `end`), merged and sorted;
    - `kept_bytes`: exactly the remaining UTF-8 bytes;
    - `kept_text`: those bytes decoded, dropping multi-byte characters split by a span boundary.

    A null text is treated as empty. Texts shorter than `min_bytes` are unchanged, and long texts
    are split across tasks. Rows are deduplicated by id, keeping the lexicographically greatest
    text. Rows with a null id are excluded from matching and keep their text. Empty input returns
    an empty DataFrame.
    """
    if min_bytes < 1 or bucket_suffixes < 2:
        raise ValueError("min_bytes must be at least 1, and bucket_suffixes at least 2")
    docs = deduplicate_by_id(docs, id_col, text_col)
    text_bytes = F.col(text_col).cast("string").cast("binary")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_bytes.alias("bytes")
    )
    spans = stage_outcome(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts, min_bytes, bucket_suffixes),
    )
    docs = docs.drop("removed_spans")
    with_spans = docs.join(
        disable_broadcast(spans), docs[id_col] == spans["id"], "left"
    ).select(docs["*"], F.coalesce(spans["spans"], F.array()).alias("removed_spans"))
    # Only serialize texts to the Python workers when they have spans to remove.
    has_spans = F.size("removed_spans") > 0
    udf_args = F.when(has_spans, text_bytes), "removed_spans"
    kept_bytes = F.when(
        has_spans, F.arrow_udf(_remove_spans_as_bytes, "binary")(*udf_args)
    )
    kept_text = F.when(
        has_spans, F.arrow_udf(_remove_spans_as_text, "string")(*udf_args)
    )
    return with_spans.withColumns(
        {
            "kept_bytes": F.coalesce(kept_bytes, text_bytes, F.lit(b"")),
            "kept_text": F.coalesce(kept_text, text_bytes.cast("string"), F.lit("")),
        }
    )
