"""Staging tables in the cluster's shared directory.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. Unlike a cache, a
materialized table survives executor loss, returns the same rows to every reader, and gives the
planner accurate size statistics, so only small tables are broadcast.
"""

from __future__ import annotations

import atexit
import re
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docsync.files import HadoopDirectory

_PARQUET_OPTIONS = {
    # Ids and free text have high cardinality, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary": "false",
    # Rows can be megabytes each; by default the writer buffers 100 before checking the page size.
    "parquet.page.size.row.check.min": "10",
}
# The default codec only compresses repeated sequences, so random string ids take twice the space.
_TEXT_ID_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Readers may decompress a whole row group, so use smaller ones at this compression ratio.
    "parquet.block.size": str(64 << 20),
}
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_shared_dir_lock = Lock()
_settings_lock = Lock()
_saved_settings: dict[SparkSession, list[dict[str, str]]] = defaultdict(list)
_scoped_staging_paths: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which must be configured on a cluster.

    Local sessions fall back to a temporary directory that is removed on process exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            temp_dir = tempfile.TemporaryDirectory(
                prefix="docsync-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def _make_unique_name(label: str) -> str:
    return f"docsync-{label}-{uuid4().hex}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{_make_unique_name(label)}"


def _parquet_options(rows: DataFrame) -> dict[str, str]:
    string_columns = (name for name, sql_type in rows.dtypes if sql_type == "string")
    has_text_ids = any(name == "id" or name.endswith("_id") for name in string_columns)
    return _PARQUET_OPTIONS | _TEXT_ID_OPTIONS if has_text_ids else _PARQUET_OPTIONS


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict[str, Any]:
    """Write a new Parquet directory and return its row count (`rows`) and the given aggregates.

    Metrics are collected by the write tasks. Spark counts each task once, even if it is retried.
    """
    observation = Observation()
    aggregates = {"rows": F.count(F.lit(1)), **metrics}
    observed = rows.observe(
        observation, *[value.alias(name) for name, value in aggregates.items()]
    )
    writer = observed.write.options(**_parquet_options(rows))
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` to a staging table and return it with the metrics from `write_with_metrics`."""
    spark = rows.sparkSession
    name = _make_unique_name("stage")
    path = f"{get_shared_dir(spark)}/{name}"
    if (staging_paths := _scoped_staging_paths.get()) is not None:
        staging_paths.append(name)
    metric_values = write_with_metrics(rows, path, **metrics)
    return spark.read.schema(rows.schema).parquet(path), metric_values


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to a staging table and return that table."""
    return stage_with_metrics(rows)[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the staging tables created inside the block on exit."""
    staging_paths: list[str] = []
    token = _scoped_staging_paths.set(staging_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for name in staging_paths:
            HadoopDirectory(spark, get_shared_dir(spark)).remove(name)


@contextmanager
def _use_low_footprint_settings(spark: SparkSession) -> Iterator[None]:
    """Apply low-footprint settings. If threads overlap, the last to exit restores the originals."""

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)

    with _settings_lock:
        _saved_settings[spark].append(
            {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SETTINGS}
        )
        apply_settings(_LOW_FOOTPRINT_SETTINGS)
    try:
        yield
    finally:
        with _settings_lock:
            apply_settings(_saved_settings[spark].pop())


def stage_outcome(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of a multi-step computation and clean up its intermediate files.

    Each step's shuffle files are deleted once its table is written, and tables staged by `build`
    are deleted once the result is written. Peak disk usage is the largest step, not the sum.
    """
    parent_scope = _scoped_staging_paths.get()
    with _use_low_footprint_settings(spark), scratch_scope(spark):
        result = build()
        _scoped_staging_paths.set(parent_scope)
        return stage(result)
