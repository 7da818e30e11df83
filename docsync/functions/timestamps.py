"""Helpers for naive timestamps, always interpreted as UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Capture groups: local date and time, then the sign, hours and minutes of the UTC offset.
_CURSOR_TIME_PATTERN = (
    r"^\s*(\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"\s*(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\s*$"
)


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as `2023-01-31 08:05:00.000120`, always with microsecond precision."""
    return timestamp.isoformat(sep=" ", timespec="microseconds")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal; `lit` would use the system time zone for naive datetimes."""
    return F.expr(f"TIMESTAMP_NTZ '{format_timestamp(timestamp)}'")


def has_valid_timestamp(col_name: str = "updated_at") -> Column:
    """Check that the timestamp is after the epoch, making the row visible to incremental runs.

    Evaluates to null, not false, for a null timestamp.
    """
    return F.col(col_name) > timestamp_literal(EPOCH)


def format_cursor_time(timestamp: Column) -> Column:
    """Format a timestamp column the same way as `format_timestamp`."""
    text = timestamp.cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def parse_cursor_time(text: Column) -> Column:
    """Parse a saved cursor timestamp and convert it to UTC. Invalid input defaults to the epoch."""
    local, sign, hours, minutes = (
        F.regexp_extract(text, _CURSOR_TIME_PATTERN, n) for n in (1, 2, 3, 4)
    )
    offset = F.make_dt_interval(
        hours=F.concat(sign, F.lit("0"), hours).cast("int"),
        mins=F.concat(sign, F.lit("0"), minutes).cast("int"),
    )
    return F.coalesce(
        local.try_cast("timestamp_ntz") - offset, timestamp_literal(EPOCH)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in microseconds."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")
