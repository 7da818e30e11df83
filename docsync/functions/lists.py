"""Array column helpers, including conversion to and from delimited strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_SEPARATOR = "|"
PAIR_SEPARATOR = ","


def null_if_empty(items: str) -> Column:
    """Return the array, or null if it is empty."""
    return F.expr(f"IF(array_size({items}) > 0, {items}, NULL)")


def item_count(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def join_items(items: Column | str) -> Column:
    """Join the non-null items; the result is null if there are none."""
    return F.when(F.array_max(items).isNotNull(), F.array_join(items, ITEM_SEPARATOR))


def split_items(text: Column | str) -> Column:
    """Split a delimited string, preserving empty items and whitespace."""
    return F.split(text, re.escape(ITEM_SEPARATOR))


def pack_pair(key: Column, name: Column, separator: str = PAIR_SEPARATOR) -> Column:
    """Serialize an id and a name as a delimited string, treating nulls as empty strings."""
    return F.concat_ws("", key, F.lit(separator), name)


def pack_pairs(records: Column, separator: str = PAIR_SEPARATOR) -> Column:
    """Serialize an array of (id, name) structs as a delimited string."""
    pairs = F.transform(
        records, lambda record: pack_pair(record["id"], record["name"], separator)
    )
    return F.array_join(pairs, ITEM_SEPARATOR)


def unpack_pairs(text: Column | str) -> Column:
    """Parse a delimited string into an array of (id, name) structs.

    Items are split on the first comma only, so names may contain commas. If an item has no comma,
    its name is null.
    """

    def parse_pair(item: Column) -> Column:
        parts = F.split(item, PAIR_SEPARATOR, 2)
        return F.struct(F.get(parts, 0).alias("id"), F.get(parts, 1).alias("name"))

    return F.transform(split_items(text), parse_pair)
