"""Deduplication, upserts and change detection for versioned rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nulls sort first in struct comparisons, so a version without a timestamp is the oldest, and a
# root row, which has no change id, loses ties.
VERSION_ORDER = ("updated_at", "change_id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def get_batch_numbers(df: DataFrame) -> list[int]:
    """Collect the distinct `batch_no` values in ascending order, one per load to run."""
    return sorted(
        batch_no for (batch_no,) in df.select("batch_no").distinct().collect()
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key.

    Partial aggregation runs before the shuffle, so even a key with many versions shuffles only
    one row per task.
    """
    latest = F.max_by(F.struct(*df.columns), F.struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest).select("_winner.*")


def filter_newer_records(
    df: DataFrame, stored: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows that have no equal or newer version in `stored`."""
    stored_versions = stored.join(df.select(key), key, "left_semi").select(
        F.col(key).alias("_rival_key"), F.struct(*order_by).alias("_rival")
    )
    is_stale = (F.col(key) == F.col("_rival_key")) & (
        F.col("_rival") >= F.struct(*order_by)
    )
    return df.join(stored_versions, is_stale, "left_anti")


def get_superseding_changes(root: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per id in the root's schema, unless the root row is newer."""
    latest_changes = get_latest_records(
        changes.select(*root.columns, "change_id"), ["id"], VERSION_ORDER
    )
    root_timestamps = root.selectExpr("id AS _root_id", "updated_at AS _root_time")
    root_is_newer = F.expr(
        "id = _root_id AND _root_time IS NOT NULL"
        " AND (updated_at IS NULL OR updated_at < _root_time)"
    )
    return latest_changes.join(root_timestamps, root_is_newer, "left_anti").drop(
        "change_id"
    )


def upsert(df: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Upsert `updates` into `df` by `key`, replacing matching rows entirely."""
    return df.join(updates.select(key), key, "left_anti").unionByName(updates)


def build_current_snapshot(root: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the root table with all its changes applied."""
    return upsert(root, get_superseding_changes(root, changes))


def filter_effective_updates(
    root: DataFrame, updates: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the updates that insert a row (`is_new`) or change one of `tracked_cols`."""
    previous_values = root.select("id", F.struct(*tracked_cols).alias("_before"))
    return (
        updates.join(previous_values, "id", "left")
        .filter(~F.col("_before").eqNullSafe(F.struct(*tracked_cols)))
        .withColumn("is_new", F.col("_before").isNull())
        .drop("_before")
    )
