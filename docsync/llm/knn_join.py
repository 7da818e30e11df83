"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu et al., 2012).

Vectors are mapped onto a unit sphere, where a larger inner product means a smaller distance.
Queries and data are partitioned into cells by nearest pivot. Per-cell statistics give an upper
bound on the distance from any query in a cell to its k-th neighbour, and a data vector is
replicated only to the query groups for which it may fall within that bound. Each group is joined
with its data in tiles of bounded size, where the original vectors are scored. Pivots and bounds
are used only for pruning and do not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from docsync.llm.batches import Columns, map_batches, sizes_to_offsets
from docsync.llm.words import mix_hash64
from docsync.workspace import stage, stage_with_metrics, stage_outcome

_KMEANS_ITERATIONS = 5
_QUERY_BATCH_SIZE = 256
# Well above the floating-point error of distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _hash_to_buckets(ids: pa.Array, choices: np.ndarray | int) -> np.ndarray:
    """Hash each id to a deterministic, uniformly distributed bucket in `0 .. choices - 1`."""
    return (mix_hash64(ids.to_numpy().view(np.uint64)) >> np.uint64(16)).astype(
        np.int64
    ) % choices


@dataclass(frozen=True)
class _SphereTransform:
    """Scales data vectors by the maximum norm and appends a coordinate to give them unit length.
    Queries are L2-normalized, which does not change the ranking of their results."""

    width: int
    greatest_norm: float

    def lift(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.width + 1).astype(np.float64)
        if are_queries:
            return points / np.maximum(
                np.linalg.norm(points, axis=1, keepdims=True), 1e-300
            )
        points /= self.greatest_norm or 1.0
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Return the sample's k-means centroids in greedy nearest-neighbour order."""
    pivots = np.unique(sample[:count], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        cells = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    pivot_distances = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        pivot_distances[:, order[-1]] = np.inf
        order.append(pivot_distances[order[-1]].argmin())
    return pivots[order]


def _assign_cells(
    sphere: _SphereTransform,
    pivots: np.ndarray,
    are_queries: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        distances = _pairwise_distances(
            sphere.lift(batch["vector"], are_queries), pivots
        )
        cell_columns = {
            "cell": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
        }
        yield {"id": batch["id"], "vector": batch["vector"], **cell_columns}


def _compute_cell_stats(
    assigned: DataFrame, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius of each cell."""
    counts = np.zeros(cells, np.int64)
    radii = np.zeros(cells)
    cell_stats = assigned.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, count, radius in cell_stats.collect():
        counts[cell], radii[cell] = count, radius
    return counts, radii


class _TileRouter:
    """Routes each query and data vector to the tiles in which it must be scored.

    Query cells are concatenated and split into equal-sized groups, so a hot cell spans many groups
    and small adjacent cells share one. Each group's data is hash-partitioned into *slices*.
    """

    def __init__(
        self,
        sphere: _SphereTransform,
        pivots: np.ndarray,
        queries: DataFrame,
        data: DataFrame,
        num_neighbours: int,
        tile_shape: tuple[int, int],
    ):
        self._sphere = sphere
        self._pivots = pivots
        self._group_size = tile_shape[0]
        self._gaps = _pairwise_distances(pivots, pivots)
        self._counts, self._radii = _compute_cell_stats(queries, len(pivots))
        self._places = sizes_to_offsets(self._counts)
        data_counts, data_radii = _compute_cell_stats(data, len(pivots))

        distance_rank = F.row_number().over(
            Window.partitionBy("cell").orderBy("distance")
        )
        nearest_to_pivot = data.select("cell", "distance", distance_rank.alias("nth"))
        nearest_to_pivot = nearest_to_pivot.filter(f"nth <= {num_neighbours}")
        cells, distances, _ = map(
            np.array, zip(*nearest_to_pivot.collect(), strict=True)
        )
        # By the triangle inequality, every query in a cell has enough neighbours within `_reach`.
        upper_bounds = np.sort(self._gaps[:, cells] + distances, axis=1)
        self._reach = (
            self._radii + upper_bounds[:, :num_neighbours][:, -1] + _DISTANCE_TOLERANCE
        )

        in_range = self._gaps - data_radii <= (self._reach + self._radii)[:, None]
        groups = range(math.ceil(self._places[-1] / self._group_size))
        candidate_counts = [
            data_counts[in_range[self._cells_of(g)].any(axis=0)].sum() for g in groups
        ]
        self._slices = -(-np.array(candidate_counts) // tile_shape[1])

    def _cells_of(self, group: int) -> np.ndarray:
        starts = np.maximum(self._places[:-1], group * self._group_size)
        return np.flatnonzero(
            starts < np.minimum(self._places[1:], (group + 1) * self._group_size)
        )

    def send_queries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            positions = self._places[cells] + _hash_to_buckets(
                batch["id"], self._counts[cells]
            )
            groups = positions // self._group_size
            tile_columns = {"group": groups, "slices": self._slices[groups]}
            yield {"id": batch["id"], "vector": batch["vector"], **tile_columns}

    def send_data(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distances = _pairwise_distances(
                self._sphere.lift(batch["vector"], False), self._pivots
            )
            cells = batch["cell"].to_numpy()
            nearest_distance = batch["distance"].to_numpy()[:, None]
            # A cell's queries lie within its radius and beyond the hyperplane bisecting the pivots.
            plane_distances = (distances**2 - nearest_distance**2) / (
                2 * self._gaps[cells] + _DISTANCE_TOLERANCE
            )
            in_range = (
                np.maximum(distances - self._radii, plane_distances) <= self._reach
            )
            for group, num_slices in enumerate(self._slices):
                routed = batch.filter(in_range[:, self._cells_of(group)].any(axis=1))
                tile_columns = {
                    "group": np.full(len(routed), group),
                    "slice": _hash_to_buckets(routed["id"], num_slices),
                }
                yield {"id": routed["id"], "vector": routed["vector"], **tile_columns}


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute inner products, using much faster float64 when it is exact (all sums below 2^53)."""
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(queries.dtype)
    return queries @ data.T


def _compute_tile_top_k(
    k: int, width: int, skip_own_id: bool, queries: pa.Table, data: pa.Table
) -> pa.Table:
    """Return the `k` highest-scoring data rows for each query in a tile."""
    data = data.sort_by("id")
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    left, right = (
        _to_padded_matrix(table["vector"].combine_chunks(), width)
        for table in (queries, data)
    )
    sentinel = np.iinfo(np.int64).min if left.dtype.kind == "i" else -np.inf
    results = [(query_ids[:0], data_ids[:0], np.zeros(0, left.dtype))]
    for start in range(0, len(left) if len(right) else 0, _QUERY_BATCH_SIZE):
        batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        scores = _inner_products(left[start : start + _QUERY_BATCH_SIZE], right)
        if skip_own_id:
            scores[batch_ids[:, None] == data_ids] = sentinel
        kth_index = max(len(data_ids) - k, 0)
        kth_score = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
        above_kth = scores > kth_score
        tied = (scores == kth_score) & (scores > sentinel)
        max_ties = k - above_kth.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above_kth | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
        )
        results.append((batch_ids[rows], data_ids[columns], scores[rows, columns]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
    )


def _prepare_vectors(
    rows: DataFrame, id_col: str, vector_col: str, kind: str
) -> DataFrame:
    vectors = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{kind}>").alias("vector"),
    ).selectExpr(
        "*", "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS square"
    )
    # A null component makes the squared norm null, and Spark orders NaN above every number.
    has_valid_norm = F.col("square") < (2.0**63 if kind == "long" else math.inf)
    return (
        vectors.filter(F.col("id").isNotNull() & has_valid_norm)
        .groupBy("id")
        .agg(F.max(F.struct("vector", "square")).alias("chosen"))
        .select("id", "chosen.*")
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cells: int = 64,
    pivot_sample: int = 4096,
    tile_shape: tuple[int, int] = (4096, 8192),
) -> DataFrame:
    """Find each query's top `k` rows of `data` by inner product, or all rows if there are fewer.

    Returns `query_id`, a 1-based `rank`, the row's integer id and its `score`. Ties go to the
    smaller id. Scores are exact longs if both inputs hold integer vectors, and doubles otherwise.
    Pivots for the `cells` are fitted on at most `pivot_sample` rows, but all rows are searched.
    Each task holds one tile of about `tile_shape` (queries, data rows) in memory at a time.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the squared
    norm overflows the score type. Shorter vectors, including empty ones, are zero-padded. Rows are
    deduplicated by id, keeping the maximum vector. Other columns are ignored. Returns an empty
    DataFrame if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.select(vector_col).schema[0].dataType.elementType for df in (queries, data)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vector_schema = f"id long, vector array<{score_type}>"

    def search() -> DataFrame:
        metric_exprs = {"width": F.max(F.size("vector")), "square": F.max("square")}
        query_df, query_metrics = stage_with_metrics(
            _prepare_vectors(queries, id_col, vector_col, score_type), **metric_exprs
        )
        data_df, data_metrics = stage_with_metrics(
            _prepare_vectors(data, id_col, vector_col, score_type), **metric_exprs
        )
        if not query_metrics["rows"] or not data_metrics["rows"]:
            return data_df.limit(0).selectExpr(
                "id query_id", "1 rank", "id", "vector[0] score"
            )
        sphere = _SphereTransform(
            max(query_metrics["width"], data_metrics["width"]),
            math.sqrt(data_metrics["square"]),
        )
        sample = (
            data_df.orderBy(F.xxhash64("id"), "id")
            .limit(pivot_sample)
            .toArrow()["vector"]
        )
        pivots = _choose_pivots(sphere.lift(sample.combine_chunks(), False), cells)

        assigned_schema = f"{vector_schema}, cell int, distance double"
        query_df = stage(
            map_batches(
                query_df, partial(_assign_cells, sphere, pivots, True), assigned_schema
            )
        )
        data_df = stage(
            map_batches(
                data_df, partial(_assign_cells, sphere, pivots, False), assigned_schema
            )
        )
        router = _TileRouter(
            sphere, pivots, query_df, data_df, k + skip_own_id, tile_shape
        )
        query_df = map_batches(
            query_df, router.send_queries, f"group long, slices long, {vector_schema}"
        )
        query_df = query_df.withColumn(
            "slice", F.expr("explode(sequence(0, slices - 1))")
        )
        data_df = map_batches(
            data_df, router.send_data, f"group long, slice long, {vector_schema}"
        )

        def score_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
            return _compute_tile_top_k(
                k, sphere.width, skip_own_id, tile_queries, tile_data
            )

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return (
            query_df.groupBy("group", "slice")
            .cogroup(data_df.groupBy("group", "slice"))
            .applyInArrow(score_tile, f"query_id long, id long, score {score_type}")
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )

    return stage_outcome(data.sparkSession, search).withColumnRenamed("id", id_col)
