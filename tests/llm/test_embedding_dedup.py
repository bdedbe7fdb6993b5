import numpy as np
import pytest

from adledger.llm.embedding_dedup import (
    OrderedVectors,
    find_embedding_components,
    compute_principal_axes,
)
from tests.llm.corpus import (
    collect_by_key,
    components,
    embeddings,
    with_conflicting_columns,
)


def outcome(df, **options):
    rows = collect_by_key(find_embedding_components(df, **options), "vec_id")
    assert all(
        row["kept"] == (vec_id == row["component_id"]) for vec_id, row in rows.items()
    )
    return {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in rows.items()
    }


@pytest.mark.parametrize(("threshold", "tile_rows"), [(0.98, 40), (0.9, 8192)])
def test_links_and_components_match_brute_force(spark, threshold, tile_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 40)) * np.geomspace(2, 0.2, 40)
    sampled_centres = centres[rng.integers(0, 12, 900) * (rng.random(900) < 0.6)]
    vectors = np.vstack(
        [
            sampled_centres + rng.normal(0, 0.13, sampled_centres.shape),
            np.tile(centres[1], (200, 1)),
        ]
    )
    labels = rng.choice(2, len(vectors), p=[0.9, 0.1])
    ids = rng.permutation(len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= threshold) & (labels[:, None] == labels), 1
    )
    expected = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    df = embeddings(spark, vectors, labels, ids)
    assert outcome(df, threshold=threshold, tile_rows=tile_rows) == expected


def test_bounds_prune_tile_without_similar_pairs(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 64)) * np.geomspace(0.1, 3, 64)
    axes = compute_principal_axes(
        embeddings(spark, vectors).withColumnRenamed("embedding", "vector")
    )
    assert np.abs(axes[:, 0]).argmax() > 55
    left, right = OrderedVectors(vectors, axes).survivors(
        np.arange(100), np.arange(200), 0.98
    )
    assert len(left) == len(right) == 0


def test_handles_edge_case_vectors_labels_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    singletons = [None, [], [0, 0], [1, None], [1, nan], [inf, 1]] * 2 + [
        [1, 0, 0],
        [-1, 0],
    ]
    duplicates = [[1, 0], [1e200, 0], [1e-200, 0], [1, 0]]
    vectors = [*singletons, [1, 0], [1, 0], *duplicates, [1, 0], [1, 0]]
    labels = [0] * 14 + [None] * 2 + [0] * 6
    df = embeddings(spark, vectors, labels, [*range(20), 19, None])
    expected = {vec_id: (0, vec_id) for vec_id in range(16)} | {
        vec_id: (3, 16) for vec_id in range(16, 20)
    }
    assert (
        outcome(with_conflicting_columns(df, "vector", "kept", "n_links")) == expected
    )


def test_compares_all_vectors_without_label_column(spark):
    df = embeddings(spark, [[1, 2], [2, 4.1], [3, 6]], [1, 2, None])
    assert outcome(df, label=None) == {0: (2, 0), 1: (2, 0), 2: (2, 0)}


def test_handles_input_without_valid_vectors(spark):
    assert outcome(embeddings(spark, [])) == {}
    assert outcome(embeddings(spark, [None])) == {0: (0, 0)}
