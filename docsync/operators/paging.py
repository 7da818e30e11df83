"""Pagination of rows in cursor order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.operators.cursor import CURSOR_ORDER
from docsync.operators.ranking import add_row_numbers


def assign_pages(df: DataFrame, group_col: str, page_size: Column) -> DataFrame:
    """Add 1-based `page_no` and `row_no`, and `rows_after`, the group's remaining row count.

    Pages are split by row position, so no rows are skipped when equal timestamps span a boundary.
    """
    position = F.col("position")
    return add_row_numbers(df, [group_col], CURSOR_ORDER).select(
        *df.columns,
        (F.call_function("div", position, page_size) + 1).alias("page_no"),
        (position % page_size + 1).alias("row_no"),
        F.expr("group_size - position - 1 AS rows_after"),
    )


def get_page_boundaries(df: DataFrame, page_size: int) -> DataFrame:
    """Return the last (updated_at, id) of each page and its `rows_after`, in cursor order."""
    cursor_keys = df.selectExpr(*CURSOR_ORDER, "0 AS _all")
    pages = assign_pages(cursor_keys, "_all", F.lit(page_size))
    boundaries = pages.filter(f"row_no = {page_size} OR rows_after = 0")
    return boundaries.select(*CURSOR_ORDER, "rows_after").orderBy(*CURSOR_ORDER)
