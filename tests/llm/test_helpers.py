import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adledger.llm import subwords
from adledger.llm.arrays import slice_batch, split_words
from adledger.llm.links import LinkAccumulator
from adledger.llm.subwords import SubwordEncoder, vocabulary_path
from tests.llm.corpus import components, generate_text

FRAGMENTS = [
    *"aZéİΣß'.,!*)\"7 \t\n\x0b\x1c\x85\xa0́\x00中😀",
    "'s",
    "<|endoftext|>",
    "Word",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@cache
def encoders(name):
    tokenizer_json = vocabulary_path(name).read_text(encoding="utf-8")
    return SubwordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_splits_on_ascii_whitespace(texts):
    words, word_indices = split_words(pa.array(["skipped", *texts])[1:])
    actual = [words.take(row).to_pylist() for row in word_indices.rows()]
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(TEXTS)
@example(["İ!", "<|ENDOFTEXT|>.", "ÀB?! it's", "x" * 200 + ".", "a!b!"])
@settings(deadline=None, max_examples=200)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, reference = encoders(name)
    assert encoder.by_word == name.startswith("word")
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == expected


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 50)
    encoder, reference = encoders("word_bpe_49k.json")
    for text in (generate_text(seed, 80) for seed in range(5)):
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == reference.encode(text).ids
        )


def test_slice_batch_preserves_rows_and_order():
    texts = ["a" * size for size in (0, 300, 5000, 1, 1, 700, 0)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batch(pa.record_batch({"text": texts}), 1000)
    ]
    assert len(slices) > 1 and sum(slices, []) == texts


@given(
    st.sets(
        st.tuples(st.integers(0, 19), st.integers(0, 19)).filter(lambda p: p[0] < p[1])
    )
)
@settings(deadline=None)
def test_link_accumulator_computes_degrees_and_components(pairs):
    nodes = np.arange(20) * 7 % 20
    accumulator = LinkAccumulator(nodes, np.ones(20, np.int64))
    for batch in np.array_split(np.array(sorted(pairs), int).reshape(-1, 2), 2):
        accumulator.add(*batch.T)
    rows = accumulator.rows()
    expected = components(nodes, [nodes[list(pair)] for pair in pairs])
    actual = dict(
        zip(rows["node"], zip(rows["links"], rows["root"], strict=True), strict=True)
    )
    assert actual == {node: result for node, result in expected.items() if result[0]}
