import logging
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from adledger.llm import links, shingles
from adledger.llm.chosen_path import ChosenPathSearch
from adledger.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    components,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard_similarity(a, b):
    return len(a & b) / (len(a | b) or 1)


def brute_force_clusters(texts, ids):
    shingle_sets = dict(zip(ids, map(shingle_set, texts), strict=True))
    pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    return components(ids, pairs)


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def outcome(docs, *args, **kwargs):
    rows = collect_by_key(jaccard_classes(docs, *args, **kwargs))
    assert all(
        row["kept"] == (doc_id == row["class_id"]) for doc_id, row in rows.items()
    )
    return {doc_id: (row["n_links"], row["class_id"]) for doc_id, row in rows.items()}


def test_exact_jaccard_and_minhash_estimates_match_reference():
    texts = [
        *(apply_random_edits(generate_text(1, 200), n, n) for n in range(12)),
        "a b",
        "A  b",
        "c " * 50,
        "c " * 9,
    ]
    hashes = shingles.hash_shingles(pa.array(texts), 5)
    indices = np.arange(len(texts))
    expected = np.array(
        [
            [jaccard_similarity(shingle_set(a), shingle_set(b)) for b in texts]
            for a in texts
        ]
    )
    assert (shingles.jaccard_matrix(hashes, indices, indices) == expected).all()
    assert (
        shingles.jaccard_to_set(hashes, np.unique(next(iter(hashes.rows()))))
        == expected[0]
    ).all()
    signatures = shingles.compute_minhashes(hashes)
    assert (
        np.abs((signatures[:, None] == signatures).mean(axis=2) - expected).max() < 0.16
    )


def test_miss_probability_matches_simulation():
    rng, trials = np.random.default_rng(0), 40_000
    match_rate = (
        rng.binomial(shingles.NUM_MINHASHES, 0.8, (trials, 1)) / shingles.NUM_MINHASHES
    )
    active_paths = np.ones((trials, 2), int)
    for _ in range(4):
        active_paths = rng.binomial(
            active_paths + rng.binomial(active_paths, 0.25), match_rate
        )
    miss_rate = (active_paths == 0).all(axis=1).mean()
    assert ChosenPathSearch().miss_probability([4, 4]) == pytest.approx(
        miss_rate, abs=0.01
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair in range(600):
        words = [f"w{pair}x{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[: 84 - pair % 2])]
    link_counts = [
        count for _, (count, _) in sorted(outcome(documents(spark, texts)).items())
    ]
    assert sum(link_counts[0::4]) >= 299 and sum(link_counts[2::4]) == 0


def test_skewed_clusters_shared_passages_and_chains_match_brute_force(spark, caplog):
    passage = generate_text(1, 60)
    chain = generate_text(2, 400).split()
    texts = [
        *(apply_random_edits(generate_text(3, 120), n, n % 4) for n in range(120)),
        *(f"{passage} {generate_text(100 + n, 5 + n % 50)}" for n in range(150)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 6)),
        *[generate_text(4, 30)] * 50,
        *(generate_text(1000 + n, 50) for n in range(30)),
    ]
    ids = random.Random(0).sample(range(-5000, 5000), len(texts))
    with caplog.at_level(logging.INFO, "adledger"):
        search = ChosenPathSearch(recall=0.9999, leaf_size=24)
        actual = outcome(documents(spark, texts, ids=ids), search, tile_rows=32)
    assert actual == brute_force_clusters(texts, ids)
    [(_, depth)] = [
        record.args for record in caplog.records if "chosen paths" in record.message
    ]
    assert depth > 1


@pytest.mark.parametrize("strays", [0, 12])
def test_dense_near_duplicate_cluster_avoids_pairwise_comparison(
    spark, monkeypatch, strays
):
    shuffled_row_counts = []
    original_meetings = links.meetings

    def spy_meetings(*args):
        df = original_meetings(*args)
        shuffled_row_counts.append(df.count())
        return df

    monkeypatch.setattr(links, "meetings", spy_meetings)
    near_duplicates = [
        apply_random_edits(generate_text(6, 250), n, 1 + n % 2) for n in range(400)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:30],
        *(
            apply_random_edits(generate_text(6, 250), -n, 3 + n % 3)
            for n in range(strays)
        ),
    ]
    actual = outcome(
        documents(spark, texts), ChosenPathSearch(recall=0.9999), tile_rows=16
    )
    assert actual == brute_force_clusters(texts, range(len(texts)))
    # Without the dense-core optimization, every text would be replicated to about 25 tiles.
    assert shuffled_row_counts[0] <= (2 * len(texts) if strays else 0)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(5, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 1, 50),
        "once",
        "once",
        "x",
        "p",
        "q",
    ]
    ids = [*range(16), 16, 16, None, 17, 17]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=ids), "kept", "n_rows", "fingerprint"
    )
    clusters = jaccard_classes(docs)
    expected = brute_force_clusters([*texts[:17], "p"], list(range(18)))
    assert {
        doc_id: (r["n_links"], r["class_id"])
        for doc_id, r in collect_by_key(clusters).items()
    } == expected

    deduplicated_df = drop_near_duplicates(docs, clusters)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_by_key(deduplicated_df)) == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        14,
        16,
        17,
    ]


def test_handles_empty_input(spark):
    assert outcome(documents(spark, [])) == {}
