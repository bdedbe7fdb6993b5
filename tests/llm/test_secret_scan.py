"""All keys, tokens and passwords in these tests are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from adledger.llm import randomness
from adledger.llm.secret_scan import find_cutoff_step, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
)

STRUCTURED_NON_SECRETS = [
    "getElementByIdentifierName2",
    "AbstractSingletonProxyFactoryBean",
    "src/main/java/org/example/utf8/Reader",
    "release-2024-01-15-hotfix2-final",
    "550e8400-e29b-41d4-a716-446655440000",
    "a1a1a1a1a1a1a1a1a1a1a1",
    "abcdefghijklmnopqrstuvwxyz0123456789",
]


def key(seed, encoding="base62", length=40):
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding], k=length)
    )


def found(spark, texts):
    rows = collect_by_key(find_secrets(documents(spark, texts)))
    return [
        [(s["kind"], text[s["start"] : s["end"]]) for s in rows[doc_id]["secrets"]]
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_infers_smallest_matching_encoding(encoding):
    assert randomness.infer_encoding(key(1, encoding, 600)) == encoding


@pytest.mark.parametrize(
    "token", ["internationalisation", "SHOUTING", "1234567", "a1+b-c"]
)
def test_words_numbers_and_mixed_alphabets_have_no_encoding(token):
    assert randomness.infer_encoding(token) is None


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 32), ("base62", 20), ("base64", 200)]
)
def test_random_key_rejection_rate_is_within_significance_level(encoding, length):
    keys = (key(seed, encoding, length) for seed in range(2000))
    p_values = np.array(
        [randomness.randomness_p_value(token, encoding) for token in keys]
    )
    assert (p_values < 0.05).mean() < 0.065 and (p_values < 0.005).mean() < 0.012


def test_each_randomness_test_detects_its_target_pattern():
    assert (
        randomness.symbol_uniformity_p_value(np.array([3, 9, 3, 3, 9, 9] * 6), 16)
        < 1e-6
    )
    assert randomness.runs(np.array([1, 14, 5, 9, 3, 12, 0, 8] * 4), 16) < 1e-6
    assert randomness.serial_correlation_p_value(np.arange(40)) < 1e-6
    assert randomness.symbol_uniformity_p_value(np.arange(40), 62) > 0.5


def test_cutoff_matches_benjamini_hochberg():
    rng = np.random.default_rng(0)
    for _ in range(50):
        steps = np.append(
            rng.geometric(0.08, 30), rng.integers(20, 90, rng.integers(9))
        )
        p_values = np.sort(2.0 ** (-steps / 8))
        passing = np.flatnonzero(
            p_values <= 0.05 * np.arange(1, len(p_values) + 1) / len(p_values)
        )
        cutoff = find_cutoff_step(
            dict(zip(*np.unique(steps, return_counts=True), strict=True)), 0.05
        )
        assert (steps >= cutoff).sum() == (passing[-1] + 1 if len(passing) else 0)


def test_known_patterns_are_reported_with_code_point_offsets(spark):
    texts = [
        '😀 API_KEY": "abc.def" é',
        "token=short secret : 'sixsix'",
        "toKen=token=abcdef ſecret=abcdef",
        "secret=token: abcdefg",
        "AKIA" + "A" * 15 + " AKIA" + "B" * 16,
        "0" * 23 + " x" + "0" * 24,
    ]
    assert found(spark, texts) == [
        [("assign", 'API_KEY": "abc.def')],
        [("assign", "secret : 'sixsix")],
        [("assign", "toKen=token=abcdef")],
        [],
        [("access", "AKIA" + "B" * 16)],
        [("hex", "0" * 24)],
    ]


def test_random_keys_are_reported_and_identifiers_are_not(spark):
    keys = [
        key(*args)
        for args in product(range(30), ("base62", "base64", "base32"), (32, 64))
    ]
    spans = found(
        spark, [f"é use {token} here" for token in keys + STRUCTURED_NON_SECRETS]
    )
    num_detected = sum(
        doc_spans == [("random", token)]
        for doc_spans, token in zip(spans, keys, strict=False)
    )
    assert num_detected >= 0.97 * len(keys)
    assert spans[len(keys) :] == [[]] * len(STRUCTURED_NON_SECRETS)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = f"{generate_text(1, 150_000)} {key(2)}"
    texts = [*EDGE_CASE_TEXTS[:-1], long_text, long_text]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "Secrets"
    )
    rows = find_secrets(docs).collect()
    assert [len(row.secrets) for row in rows] == [0] * (len(texts) - 2) + [1, 1]
    assert rows[-1].secrets[0].end == len(long_text) and rows[-1]["a.b c"] == "extra"
    assert find_secrets(documents(spark, [])).isEmpty()


def test_redaction_removes_overlapping_spans_and_preserves_other_text(spark):
    texts = [f'token = "{key(3, "hex")}" é {key(4)}', None, "", "nothing here"]
    rows = collect_by_key(redact_secrets(documents(spark, texts), placeholder="#"))
    assert [rows[doc_id]["text"] for doc_id in range(4)] == [
        '#" é #',
        None,
        "",
        "nothing here",
    ]
    assert [rows[doc_id]["n_secrets"] for doc_id in range(4)] == [4, 0, 0, 0]
