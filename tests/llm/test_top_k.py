import numpy as np
import pytest

from adledger.llm.top_k import (
    PivotIndex,
    choose_pivots,
    pivot_distances,
    top_k_inner_products,
)
from tests.llm.corpus import embeddings, with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    scores = vectors @ vectors.T
    return [
        (query_id, rank, candidate_id, scores[query_id, candidate_id])
        for query_id in query_ids
        for rank, candidate_id in enumerate(
            sorted(
                set(range(len(vectors))) - {query_id},
                key=lambda i: (-scores[query_id, i], i),
            )[:k],
            1,
        )
    ]


def collect_top_k(queries, candidates, **options):
    return sorted(
        map(tuple, top_k_inner_products(queries, candidates, **options).collect())
    )


@pytest.mark.parametrize("size", [2, 24])
def test_integer_vectors_with_many_ties_match_brute_force(spark, size):
    vectors = np.random.default_rng(size).integers(-4, 5, (500, size))
    vectors[100:260], vectors[300] = vectors[100], 0
    df = embeddings(spark, vectors, kind="int64")
    actual = collect_top_k(df.filter("vec_id % 4 = 0"), df, k=7, block_rows=100)
    assert actual == brute_force_top_k(vectors, range(0, 500, 4), 7)


def test_double_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 8))
    df = embeddings(spark, vectors)
    actual = collect_top_k(df.filter("vec_id < 20"), df)
    assert np.array(actual) == pytest.approx(
        np.array(brute_force_top_k(vectors, range(20), 5))
    )


def test_pivots_prune_most_candidates_in_low_rank_data():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(5000, 4)) @ rng.normal(0, 30, (4, 64))).astype(np.int64)
    distances = pivot_distances(vectors, choose_pivots(vectors[:500].tolist(), 32))
    index = PivotIndex(np.arange(5000), vectors, distances)
    for query_id in range(20):
        ids, _ = index.search(vectors[query_id], distances[query_id], 5)
        assert (
            ids.tolist()
            == np.argsort(-vectors @ vectors[query_id], kind="stable")[:5].tolist()
        )
    assert index.scored < 0.05 * 20 * 5000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1e200, 1],
    ]
    vectors = [
        [1, 0],
        [2, 0],
        [2, 0],
        [9, 9],
        [1, 1, 1],
        [3, 0, 0],
        [5],
        *invalid_vectors,
    ]
    df = with_conflicting_columns(
        embeddings(spark, vectors, ids=[0, 1, 1, None, *range(2, 11)]), "score"
    )
    assert collect_top_k(df, df) == [
        (0, 1, 1, 2),
        (1, 1, 0, 2),
        (2, 1, 3, 3),
        (3, 1, 2, 3),
    ]
    assert collect_top_k(df.filter("vec_id = 4"), df, exclude_own=False) == [
        (4, 1, 4, 25)
    ]


def test_empty_queries_or_candidates(spark):
    non_empty_df = embeddings(spark, [[1, 2]])
    empty_df = embeddings(spark, [])
    assert (
        collect_top_k(non_empty_df, empty_df)
        == collect_top_k(empty_df, non_empty_df)
        == []
    )
