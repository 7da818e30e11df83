"""Compact binary encoding of string ids to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_UUID_GROUPS = "^(.{8})(.{4})(.{4})(.{4})"


def pack_id(col_name: str) -> Column:
    """Encode a non-null id as collision-free binary, using 16 bytes for a lowercase UUID.

    Other strings keep their bytes, with a one-byte prefix added if they are 16 bytes or longer.
    """
    text = F.col(col_name)
    packed = (
        F.when(text.rlike(_UUID), F.unhex(F.replace(text, F.lit("-"))))
        .when(F.octet_length(text) < _UUID_BYTES, text.cast("binary"))
        .otherwise(F.concat(F.lit(" "), text).cast("binary"))
    )
    # Make the result non-nullable so joins do not re-evaluate it for a null check on the key.
    return F.coalesce(packed, F.lit(b""))


def unpack_id(col_name: str) -> Column:
    """Decode the output of `pack_id` back to the original string."""
    packed, size = F.col(col_name), F.length(col_name)
    # Avoid slicing the bytes: on OpenJDK 17 under load, two-byte slices contained a random byte.
    uuid = F.regexp_replace(F.lower(F.hex(packed)), _UUID_GROUPS, "$1-$2-$3-$4-")
    return (
        F.when(size == _UUID_BYTES, uuid)
        .when(size < _UUID_BYTES, packed.cast("string"))
        .otherwise(F.substr(packed, F.lit(2)).cast("string"))
    )
