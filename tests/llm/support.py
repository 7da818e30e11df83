"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.session import create_small_df

SYLLABLES = "ba ce di fo gu ha ké li mo nu pa re si to vü".split()


def words(seed: object, num_words: int) -> list[str]:
    choices = random.Random(str(seed)).choices
    return ["".join(choices(SYLLABLES, k=3)) for _ in range(num_words)]


def make_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words)).capitalize() + "."


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clash") for name in column_names})


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *conflicting_columns: str,
) -> DataFrame:
    docs = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    return add_conflicting_columns(docs, *conflicting_columns)
