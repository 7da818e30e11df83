"""Distributed row numbering for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.workspace import stage


class Ranking:
    """Numbers rows by `order_cols` within each group of `keys`, which must be non-null.

    A window over `keys` would send each group to one task. Instead, a range sort splits large
    groups across partitions. Each partition numbers its own rows, and only the per-partition
    counts are combined to compute offsets.

    The sorted rows are staged because range boundaries differ between runs of a sort. The offsets
    are staged so that Spark can tell when they are small enough to broadcast.

    Set `in_ranges` to skip the shuffle if `rows` is already range-partitioned by the first of
    `order_cols`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        in_ranges: bool = False,
    ):
        self._keys = list(keys)
        self._columns = rows.columns
        sort = rows.sortWithinPartitions if in_ranges else rows.orderBy
        self._ordered = stage(
            sort(*keys, *order_cols).selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _serial",
            )
        )
        partition_clause = f"PARTITION BY {', '.join(keys)}"
        self._slices = stage(
            self._ordered.groupBy(*keys, "_slice")
            .agg(F.expr("count(*) AS _rows"), F.expr("min(_serial) AS _first_serial"))
            .selectExpr(
                "* EXCEPT (_rows)",
                f"sum(_rows) OVER ({partition_clause} ORDER BY _slice) - _rows AS _rows_before",
                f"sum(_rows) OVER ({partition_clause}) AS group_size",
            )
        )

    def rows(self) -> DataFrame:
        """Return the rows with their 0-based `position` in the group and the `group_size`."""
        return self._ordered.join(self._slices, [*self._keys, "_slice"]).selectExpr(
            *self._columns,
            "_rows_before + _serial - _first_serial AS position",
            "group_size",
        )

    def groups(self) -> DataFrame:
        """Return the keys and `group_size` of each group."""
        return self._slices.filter("_rows_before = 0").select(*self._keys, "group_size")


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `position` and `group_size` without forcing a group into one task; see `Ranking`."""
    return Ranking(rows, keys, order_cols).rows()
