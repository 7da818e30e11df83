"""DataFrame size estimation and size-based repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

MEGABYTE = 1 << 20
BYTES_PER_BUSY_CORE = 32 * MEGABYTE
MAX_TASKS = 20_000

_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and overestimates after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of tasks for `df`, capping its size estimate at its source file size."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    source_bytes = sum(size for size in leaf_sizes if size < _UNKNOWN_BYTES)
    return min(min(source_bytes, estimated_bytes(df)) // bytes_per_task + 1, MAX_TASKS)


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) < _get_default_parallelism(df) * BYTES_PER_BUSY_CORE


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough partitions and is returned unchanged.
    """
    return df.repartition(_get_default_parallelism(df)) if _is_small(df) else df


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> DataFrame:
    """Hash-partition by `keys` before expensive per-row work.

    The partition count is explicit because adaptive query execution coalesces partitions by size
    alone, which would leave most cores idle on a small input.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = (
        _get_default_parallelism(df)
        if _is_small(df)
        else max(shuffle_partitions, _get_default_parallelism(df))
    )
    return df.repartition(max(num_partitions, min_tasks), *keys)
