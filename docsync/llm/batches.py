"""Running array code over Arrow batches, in chunks that keep a task's memory small."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docsync.shipping import ship_package

CHUNK_BYTES = 1 << 20

Columns = Mapping[str, Any]
T = TypeVar("T")


def sanitize_text(column: str) -> Column:
    """The text with null as empty, and with the replacement character for invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of these sizes start, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `[first, first + size)`, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(firsts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and their offsets. Copies no text."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The strings between consecutive `offsets` of UTF-8 `data`. Copies no text."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _find_chunk_starts(bytes_before: np.ndarray, max_bytes: int) -> np.ndarray:
    return np.flatnonzero(np.diff(bytes_before // max_bytes, prepend=-1))


def _byte_start_offsets(values: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(values).to_numpy())[:-1]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], payload: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose `payload` holds at most `max_bytes`, plus one value."""
    for batch in batches:
        starts = _find_chunk_starts(_byte_start_offsets(batch[payload]), max_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch],
    key: str,
    payload: str,
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like `chunks` for rows sorted by `key`, but no group is cut. Adds the groups' offsets."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        keys = rows[key].to_numpy()
        firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        starts = _find_chunk_starts(
            _byte_start_offsets(rows[payload])[firsts[:-1]], max_bytes
        )
        for start, end in pairwise([*starts, len(firsts) - 1]):
            offsets = firsts[start : end + 1] - firsts[start]
            yield rows.slice(firsts[start], offsets[-1]), offsets
        unfinished = [rows.take(np.arange(firsts[-1], len(rows)))]
    for rows in unfinished:
        yield rows, np.array([0, len(rows)])


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _iter_and_release_memory(results: Iterable[T]) -> Iterator[T]:
    """Workers outlive their tasks, and would each hold on to the most that they ever needed."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition through `work`, which yields the columns of `ddl` by name."""
    ship_package(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_and_release_memory(
            _to_record_batch(made, schema) for made in work(batches)
        )

    return rows.mapInArrow(partition, ddl)


def add_columns(
    rows: DataFrame,
    text_col: str,
    work: Callable[[pa.Array], Columns],
    ddl: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of `ddl`, which `work` computes from chunks of texts.

    Only the texts travel to Python. Existing columns of the same names are replaced.
    """
    ship_package(rows.sparkSession)
    fields = StructType.fromDDL(ddl)
    schema = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def from_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in arrays)
        for chunk in iter_chunks(batches, "text", max_bytes):
            yield _to_record_batch(work(chunk["text"]), schema).to_struct_array()

    added = from_texts(sanitize_text(text_col))
    return rows.withColumns({name: added[name] for name in fields.names})
