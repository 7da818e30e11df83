"""Tests for the Voronoi-partitioned k-NN join against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest

from docsync.llm import knn_join, queries
from docsync.llm.corpus import read_table
from docsync.llm.knn_join import top_inner_products
from docsync.session import create_small_df
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def brute_force(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbors


def table(spark, rows, element_type="long"):
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def test_handles_ties_varying_norms_and_skew_with_small_tiles(spark):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-3, 4, (900, 4)) * rng.integers(0, 9, (900, 1))
    matrix[::3] = [2, 2, 1, 0]
    vectors = dict(enumerate(matrix.tolist(), start=-100))
    df = table(spark, vectors.items())
    actual = top_inner_products(
        df.filter("vec_id % 4 = 0"), df, 7, tile_shape=(40, 200)
    )
    assert_same_rows(actual, brute_force(vectors, range(-100, 800, 4), 7))


def test_replicates_clustered_vectors_only_to_nearby_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    matrix = 1000 * np.eye(10, dtype=int)[np.arange(1000) % 10] + rng.integers(
        -4, 5, (1000, 10)
    )
    vectors = dict(enumerate(matrix.tolist()))
    mapped_dfs = []
    original_map_batches = knn_join.map_batches
    monkeypatch.setattr(
        knn_join,
        "map_batches",
        lambda *args: mapped_dfs.append(original_map_batches(*args)) or mapped_dfs[-1],
    )
    monkeypatch.setattr(knn_join, "stage_outcome", lambda _, build: build())
    df = table(spark, vectors.items())
    actual = top_inner_products(
        df.filter("vec_id < 200"), df, 5, cells=30, tile_shape=(20, 500)
    )
    assert_same_rows(actual, brute_force(vectors, range(200), 5))
    num_replicas = mapped_dfs[-1].count()
    assert num_replicas <= 3 * len(
        vectors
    ), "ten groups would get ten copies without the bounds"


@pytest.mark.parametrize("kind", ["long", "double"])
def test_handles_edge_case_vectors_and_conflicting_columns(spark, kind):
    component = 2**30 + 1 if kind == "long" else 0.5
    vectors = {1: [component, 1], 2: [component, 2], 3: [0, 0], 4: [], 5: [-1, 1, 7]}
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1])]
    invalid_rows += (
        [(8, [2**40])] if kind == "long" else [(8, [math.nan]), (9, [-math.inf])]
    )
    df = table(
        spark, [*vectors.items(), (1, vectors[1]), (2, [0]), *invalid_rows], kind
    )
    df = add_conflicting_columns(df, "id", "vector", "score", "cell")
    actual = collect_rows(top_inner_products(df, df, 20))
    assert sorted(actual) == brute_force(vectors, vectors, 20)


def test_returns_empty_result_without_candidates(spark):
    single_row_df = table(spark, [(1, [1])])
    results = [
        top_inner_products(a, b, 3)
        for a, b in [
            (single_row_df, single_row_df),
            (single_row_df, single_row_df.limit(0)),
        ]
    ]
    assert (
        all(result.isEmpty() for result in results)
        and results[0].dtypes == results[1].dtypes
    )


def test_matches_brute_force_and_sql_on_generated_embeddings(spark, medium_dir):
    rows = collect_rows(
        read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = {vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows}
    expected = brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.nearest_embeddings(spark, medium_dir)
    assert_same_rows(actual, expected)
    embeddings = duckdb.read_parquet(f"{medium_dir}/embeddings.parquet")
    sql_result = embeddings.query("embeddings", queries.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(actual, sql_result.fetchall())
