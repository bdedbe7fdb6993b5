import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from adledger.llm.lattice import PieceVocabulary
from adledger.llm.queries import SENTENCEPIECE_MODEL_FILE
from adledger.llm.segmentation import decode_pieces, sample_segmentations
from adledger.llm.subwords import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return vocabulary_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


def collect_sampled_segmentations(docs, model_path, **options):
    rows_by_doc = defaultdict(list)
    for row in sample_segmentations(docs, model_path, **options).toArrow().to_pylist():
        rows_by_doc[row["doc_id"]].append(row)
    return rows_by_doc


def enumerate_segmentations(text, model_path, processor, alpha):
    """Map every segmentation of the text into normal pieces to its probability."""
    log_probs = PieceVocabulary(model_path.read_bytes()).log_probabilities

    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from ((piece_id, *tail) for tail in segment(suffix[end:]))

    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_oversampling_returns_each_segmentation_once_with_inclusion_probability_one(
    spark, model, library
):
    exact_probs = enumerate_segmentations("an  ox", model, library, 0.3)
    rows = collect_sampled_segmentations(
        documents(spark, ["an  ox"]), model, samples=len(exact_probs) + 5, alpha=0.3
    )[0]
    assert len(rows) == len(exact_probs)
    assert {
        tuple(r["ids"]): math.exp(r["log_probability"]) for r in rows
    } == pytest.approx(exact_probs)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_distribution_matches_sampling_without_replacement(spark, model, library):
    exact_probs = enumerate_segmentations("to be", model, library, 0.08)
    num_trials = 6000
    trials = collect_sampled_segmentations(
        documents(spark, ["to be"] * num_trials), model, samples=3, alpha=0.08
    ).values()
    second_draw_probs = {
        b: sum(p * q / (1 - p) for a, p in exact_probs.items() if a != b)
        for b, q in exact_probs.items()
    }
    for rank, expected in enumerate([exact_probs, second_draw_probs]):
        observed = Counter(tuple(samples[rank]["ids"]) for samples in trials)
        chi_squared = sum(
            (observed[ids] - num_trials * p) ** 2 / (num_trials * p)
            for ids, p in expected.items()
        )
        assert chi_squared < len(exact_probs) + 4 * math.sqrt(2 * len(exact_probs))

    estimates = [
        sum(
            len(r["ids"]) * math.exp(r["log_probability"] - r["log_inclusion"])
            for r in samples
        )
        for samples in trials
    ]
    mean_length = sum(len(ids) * p for ids, p in exact_probs.items())
    assert np.mean(estimates) == pytest.approx(mean_length, rel=0.04)


def test_samples_are_distinct_and_decode_to_original_text(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        generate_text(1, 50, "ru"),
        generate_text(2, 60_000, "de"),
    ]
    samples = sample_segmentations(
        with_conflicting_columns(documents(spark, texts), "ids", "seed"), model
    )
    rows = decode_pieces(samples, model).toArrow().to_pylist()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["lossless"] and row["decoded"] == library.decode(row["ids"]) == text
        assert row["log_probability"] <= 0 and -math.inf < row["log_inclusion"] <= 0
    assert len({(row["doc_id"], tuple(row["ids"])) for row in rows}) == len(rows)
    counts = Counter(row["doc_id"] for row in rows)
    # Segmentations of the short edge cases differ only in whether a space merges with the next character.
    assert [counts[doc_id] for doc_id in range(len(texts))] == [
        1,
        1,
        2,
        2,
        2,
        2,
        3,
        3,
        3,
        3,
    ]


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark, model):
    text = generate_text(1, 40)
    isolated = collect_sampled_segmentations(documents(spark, [text], ids=[7]), model)
    batched = collect_sampled_segmentations(
        documents(spark, [generate_text(2, 9), *[text] * 4], ids=[1, 7, 7, 8, None]),
        model,
    )
    assert batched[7] == isolated[7] * 2
    other_seed = collect_sampled_segmentations(
        documents(spark, [text], ids=[7]), model, seed=1
    )
    draws = isolated[7], batched[8], batched[None], other_seed[7]
    assert len({tuple(samples[0]["ids"]) for samples in draws}) == 4


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "decoded int, ids array<int>")
    decoded = [row.decoded for row in decode_pieces(df, model).collect()]
    assert decoded == [None, "", "hello", "hello���", "�"]


def test_empty_input(spark, model):
    assert decode_pieces(
        sample_segmentations(documents(spark, []), model), model
    ).isEmpty()
