"""Cursors that track the progress of an incremental load through its root table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.timestamps import (
    EPOCH,
    parse_cursor_time,
    timestamp_literal,
    format_timestamp,
)

CURSOR_ORDER = ("updated_at", "id")


@dataclass(frozen=True)
class Cursor:
    """The (updated_at, id) of the last row loaded.

    The id is a tiebreaker that lets a load stop and resume among rows with the same timestamp
    without skipping any. A cursor without an id treats all rows at its timestamp as loaded.
    """

    time: datetime = EPOCH
    last_id: str | None = None

    def is_pending(self) -> Column:
        """Return a predicate for rows after the cursor that can be pushed down to file scans."""
        updated_at = F.col("updated_at")
        cursor_time = timestamp_literal(self.time)
        if self.last_id is None:
            return updated_at > cursor_time
        return (updated_at >= cursor_time) & (
            (updated_at > cursor_time) | (F.col("id") > self.last_id)
        )

    def to_state(self) -> dict[str, str | None]:
        return {"state_value": format_timestamp(self.time), "last_id": self.last_id}

    @classmethod
    def from_state(cls, state: Mapping[str, str | None]) -> Cursor:
        return cls(datetime.fromisoformat(state["state_value"]), state["last_id"])


def high_water_mark(where: Column | None = None) -> Column:
    """Return an aggregate for the maximum (updated_at, id), which is null if no rows match."""
    cursor_key = F.struct(*CURSOR_ORDER)
    return F.max(cursor_key if where is None else F.when(where, cursor_key))


def read_saved_cursors(state: DataFrame, keys: Sequence[str]) -> dict[str, Cursor]:
    """Read the cursors for `keys` from a state table with one row per `state_key`.

    Missing keys and keys with an empty or unparseable timestamp default to the epoch.
    """
    rows = (
        state.filter(F.col("state_key").isin(*keys))
        .select("state_key", parse_cursor_time(F.col("state_value")), "last_id")
        .take(len(keys))
    )
    return dict.fromkeys(keys, Cursor()) | {
        key: Cursor(time, last_id) for key, time, last_id in rows
    }


def get_next_page(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows in cursor order."""
    return df.orderBy(*CURSOR_ORDER).limit(limit)
