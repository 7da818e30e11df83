"""Bitmap and Bloom filters that select rows from a large table without shuffling it.

A join shuffles every row once its other side is too large to broadcast. These operators first
reduce that side to a bitmap with one bit per key or row. Two columns address a row's bit: `_word`
identifies a 64-bit word, and `_bit` is the index within it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators.sizing import MEGABYTE, estimated_bytes
from docsync.workspace import stage

# Up to this size, shuffling a table costs less than the extra steps that avoid it.
SMALL_BYTES = 8 * MEGABYTE

# Broadcast limits: about 0.5M words for the Bloom filter and 1M words for the row position bitmap.
KEY_WORDS = 1 << 19
BROADCAST_PLACES = 1 << 26


def is_small(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= SMALL_BYTES


def _flag_bitmap_matches(
    rows: DataFrame,
    selected: DataFrame,
    word_col: str,
    bit_col: str,
    broadcast: bool = True,
) -> DataFrame:
    """Add `_marked` to `rows`, true where a row in `selected` has the same bitmap position."""
    bitmap = selected.groupBy(word_col).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_col})) AS _bits")
    )
    return (
        rows.join(F.broadcast(bitmap) if broadcast else bitmap, word_col, "left")
        .withColumn("_marked", F.expr(f"getbit(coalesce(_bits, 0L), {bit_col}) = 1"))
        .drop(word_col, bit_col, "_bits")
    )


def _flag_candidate_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    if not set(keys.dtypes) <= set(rows.dtypes):
        # Equal values of different types have different hashes.
        return rows.withColumn("_marked", F.lit(True))
    key_hash = F.xxhash64(*keys.columns)
    # Use distinct names, as `rows` may already have the columns from `add_bitmap_positions`.
    bitmap_cols = {
        "_key_word": F.pmod(key_hash, KEY_WORDS),
        "_key_bit": F.shiftrightunsigned(key_hash, 58).cast("int"),
    }
    return _flag_bitmap_matches(
        rows.withColumns(bitmap_cols), keys.withColumns(bitmap_cols), *bitmap_cols
    )


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows matching `keys`, with a false positive rate of about 3% per million keys."""
    return _flag_candidate_keys(rows, keys).filter("_marked").drop("_marked")


def prefilter_for_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `bloom_filter_by_keys` before a join to `keys`. Small tables are returned unchanged."""
    return rows if is_small(rows) else bloom_filter_by_keys(rows, keys)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on all columns of `keys`, prefiltering so that only likely matches are shuffled.

    `keys` is read twice.
    """
    return prefilter_for_join(rows, keys).join(keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on all columns of `keys`, prefiltering so that only likely matches are shuffled.

    For a large table, the Bloom filter candidates are joined eagerly and the false positives are
    staged. Each read of the result then scans both inputs once.
    """
    if is_small(rows):
        return rows.join(keys, keys.columns, "left_anti")
    flagged = _flag_candidate_keys(rows, keys)
    false_positives = stage(
        flagged.filter("_marked").join(keys, keys.columns, "left_anti")
    )
    return false_positives.unionByName(flagged.filter("NOT _marked")).drop("_marked")


def outer_join(
    rows: DataFrame, other: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Run a left or full join on all columns of `keys`, which must include every key in `other`.

    Only likely matches in `rows` are shuffled. `rows` is read twice.
    """
    if is_small(rows):
        return rows.join(other, keys.columns, how)
    flagged = _flag_candidate_keys(rows, keys)
    joined = flagged.filter("_marked").join(other, keys.columns, how)
    return joined.unionByName(
        flagged.filter("NOT _marked"), allowMissingColumns=True
    ).drop("_marked")


def add_bitmap_positions(rows: DataFrame, file_col: str, number: str) -> DataFrame:
    """Assign each row a unique bitmap position from its file and its row index column `number`."""
    return rows.selectExpr(
        "*",
        f"struct(xxhash64({file_col}), {number} div 64) AS _word",
        f"int({number} % 64) AS _bit",
    )


def filter_by_positions(
    indexed_rows: DataFrame, selected: DataFrame, row_count: int
) -> DataFrame:
    """Keep the rows of `indexed_rows` whose bitmap positions appear in `selected`.

    `row_count` is the size of `indexed_rows` and determines whether the bitmap is broadcast.
    """
    flagged = _flag_bitmap_matches(
        indexed_rows, selected, "_word", "_bit", row_count <= BROADCAST_PLACES
    )
    return flagged.filter("_marked").drop("_marked")


def filter_with_late_materialization(
    source_df: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    max_rows: int | None = None,
) -> DataFrame:
    """Apply `filter_fn`, which may only drop rows, to a wide Parquet-backed DataFrame.

    Only the columns that `filter_fn` reads are shuffled. Pass `max_rows`, an upper bound on the
    row count of `source_df`, to avoid an extra scan for counting.
    """
    if is_small(source_df):
        return filter_fn(source_df).selectExpr(
            *(f"`{name}`" for name in source_df.columns)
        )
    indexed_rows = add_bitmap_positions(
        source_df, "_metadata.file_path", "_metadata.row_index"
    )
    return filter_by_positions(
        indexed_rows,
        filter_fn(indexed_rows),
        source_df.count() if max_rows is None else max_rows,
    )
