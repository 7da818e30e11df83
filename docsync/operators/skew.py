"""A join for heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000
HOT_KEY_MIN_ROWS = 100


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner-join `df` to `lookup_df`, which has one narrow row per `key`.

    `count_col` in `lookup_df` holds each key's row count in `df`. Up to `MAX_HOT_KEYS` of the most
    frequent keys use a broadcast join, so their rows are not shuffled. The rest use a shuffle join,
    where no key can hold more than 1 / `MAX_HOT_KEYS` of the rows. Both inputs are read twice.
    """
    hot_lookup = (
        lookup_df.filter(F.col(count_col) >= HOT_KEY_MIN_ROWS)
        .orderBy(F.desc(count_col), key)
        .limit(MAX_HOT_KEYS)
    )
    non_skewed_rows = df.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return non_skewed_rows.join(lookup_df, key).unionByName(
        df.join(F.broadcast(hot_lookup), key)
    )
