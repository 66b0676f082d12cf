"""Tests for top-k search with the threshold algorithm against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import top_k
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import assert_equals_sql, table, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def _brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query_vector in queries:
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("n_dimensions, spread", [(1, 3), (2, 100), (3, 2), (16, 30)])
def test_sorted_list_index_finds_top_k_with_mixed_signs_and_ties(n_dimensions, spread):
    vectors = (
        np.random.default_rng(spread)
        .integers(-spread, spread, (500, n_dimensions))
        .astype(float)
    )
    top_keys, _ = top_k.SortedListIndex(vectors, np.arange(500)).search(
        vectors[:60], np.arange(60), 7
    )
    sort_keys = vectors[:60] @ vectors.T * 500 - np.arange(500)
    np.fill_diagonal(sort_keys, -np.inf)
    assert np.array_equal(np.sort(top_keys), np.sort(sort_keys)[:, -7:])


def test_search_stops_early_when_upper_bound_cannot_improve_results():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).round()
    queries = np.array([[5.0, -2, 1], [0, 0, 0]])
    _, n_scored = top_k.SortedListIndex(vectors, np.arange(len(vectors))).search(
        queries, np.array([-1, -2]), 5
    )
    assert 5 <= n_scored[1] < n_scored[0] < len(vectors) / 10


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows_across_many_blocks_match_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (150, 4))
    vectors[::3] = [4, 4, -4, 0]
    rows = [
        *enumerate(vectors.tolist()),
        (150, []),
        (155, [9]),
        (160, [1, 1, 1, 1, 99]),
        (160, [1, 1, 1, 1, 99]),
    ]
    rows += [(-5, [2**30 + 1, -(2**29) - 1, 3, 1]), (161, [2**30 + 3, 0, 0, 1])]
    invalid_rows = [(None, [9, 9, 9, 9]), (165, None), (170, [9, None, 9, 9])]
    vectors_df = with_clashing_columns(
        table(spark, rows + invalid_rows, VECTORS_SCHEMA)
    )
    result_df = top_k.top_k_search(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), k=6, block_size=16
    )
    assert collect_sorted_rows(result_df) == _brute_force_top_k(
        rows, [row for row in dict(rows).items() if row[0] % 5 == 0], 6
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_rows_than_k(spark, n_rows):
    rows = [(i, [i, 1]) for i in range(n_rows)]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_rows(
        top_k.top_k_search(vectors_df, vectors_df)
    ) == _brute_force_top_k(rows, rows, 20)


def test_quantize_floors_components_and_maps_non_finite_to_null(spark):
    embeddings_df = table(
        spark,
        [([0.5, -0.001, 0.999, math.nan, math.inf, -math.inf, None],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(top_k.quantize(F.col("embedding"))).first()[0] == [
        32,
        -1,
        63,
        None,
        None,
        None,
        None,
    ]


def test_overflowing_scores_are_clamped_to_bigint_range(spark):
    embeddings_df = table(
        spark,
        [(0, [3e38]), (1, [3e38]), (2, [-3e38])],
        "vec_id bigint, embedding array<float>",
    )
    vectors_df = embeddings_df.withColumn("vector", top_k.quantize(F.col("embedding")))
    assert collect_sorted_rows(
        top_k.top_k_search(vectors_df, vectors_df.filter("vec_id = 0"))
    ) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]


def test_sample_embeddings_match_sql(spark, small_book):
    assert_equals_sql(
        top_k.highest_inner_products(spark, small_book),
        small_book,
        top_k.HIGHEST_INNER_PRODUCTS_SQL,
    )
