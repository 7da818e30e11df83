"""Helpers to read corpus tables, deduplicate documents by id and sample training examples."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to keep the plan stable when both sides grow with the corpus."""
    return df.hint("merge")


def deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deduplicate by id, keeping the row whose text sorts last. Rows with a null id are all kept.

    Checks the id column for duplicates first, so the text is only shuffled when necessary.
    """
    docs_with_id = docs.filter(F.col(id_col).isNotNull())
    if (
        docs_with_id.groupBy(F.col(id_col).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return docs
    sort_key = F.struct(text_col, F.to_json(F.struct("*")))
    deduplicated = docs_with_id.groupBy(F.col(id_col).alias("id")).agg(
        F.max_by(F.struct("*"), sort_key).alias("row")
    )
    return deduplicated.select("row.*").union(docs.filter(F.col(id_col).isNull()))


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    label_values: Iterable[Any],
    max_per_label: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_per_label` documents per label value, returning `id`, `text` and `label`.

    Ids are sampled by hash, so the result is independent of partitioning and row order. Only
    the sampled ids are broadcast, and only their texts are shuffled.
    """
    labelled = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")
    ).dropna()
    samples = (
        labelled.filter(F.col("label") == value)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_per_label)
        for value in label_values
    )
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    sampled_docs = texts.join(F.broadcast(reduce(DataFrame.union, samples)), "id")
    return sampled_docs.groupBy("id", "label").agg(F.max("text").alias("text"))
