from itertools import pairwise, product

import numpy as np
import pytest

from adledger.llm import language
from adledger.llm.language import identify_languages, fit_language_profiles, viterbi
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def profiles(spark):
    langs = [lang for lang in SYLLABLES for _ in range(10)]
    texts = [generate_text(seed, 100, lang) for seed, lang in enumerate(langs)]
    docs = documents(spark, [*texts, None, "123", "abc"], [*langs, "xx", "yy", None])
    return fit_language_profiles(docs)


def predict_languages(spark, profiles, texts):
    rows = collect_by_key(identify_languages(documents(spark, texts), profiles))
    return [rows[doc_id] for doc_id in range(len(texts))]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 5, 5, 6, 13, 16])
    penalty = 1.5
    for _ in range(20):
        scores = rng.normal(0, 2, (3, offsets[-1]))

        def score_path(labels, offset, scores=scores):
            switches = sum(a != b for a, b in pairwise(labels))
            return (
                sum(scores[label, offset + i] for i, label in enumerate(labels))
                - penalty * switches
            )

        decoded = viterbi(scores, offsets, penalty)
        for runs, (offset, end) in zip(decoded, pairwise(offsets), strict=True):
            labels = [label for label, start, stop in runs for _ in range(start, stop)]
            best_score = max(
                score_path(path, offset)
                for path in product(range(3), repeat=end - offset)
            )
            assert len(labels) == end - offset and score_path(
                labels, offset
            ) == pytest.approx(best_score)


def test_profiles_are_fitted_only_on_labelled_texts_with_letters(profiles):
    assert profiles.languages == sorted(SYLLABLES)


def test_predicts_language_of_held_out_texts(spark, profiles):
    langs = [lang for lang in SYLLABLES for _ in range(25)]
    texts = [
        generate_text(1000 + seed, 4, lang).upper() for seed, lang in enumerate(langs)
    ]
    rows = predict_languages(spark, profiles, texts)
    assert [row["lang_pred"] for row in rows] == langs
    assert all(0.9 < row["lang_score"] <= 1 for row in rows)


def test_detects_language_spans_and_ignores_single_loanword(spark, profiles):
    passages = [
        generate_text(1, 40, "en"),
        generate_text(2, 10, "de"),
        generate_text(3, 1, "ru"),
        generate_text(4, 15, "en"),
    ]
    mixed_text = "😀 " + ". ".join(passages)
    loanword_text = f"{passages[0]} keitung {passages[3]}"
    mixed_row, loanword_row = predict_languages(
        spark, profiles, [mixed_text, loanword_text]
    )
    spans = [
        (s["lang"], mixed_text[s["start"] : s["end"]]) for s in mixed_row["lang_spans"]
    ]
    assert spans == list(zip(["en", "de", "ru", "en"], passages, strict=True))
    english_share = sum(map(str.isalpha, passages[0] + passages[3])) / sum(
        map(str.isalpha, mixed_text)
    )
    assert (mixed_row["lang_pred"], mixed_row["lang_score"]) == (
        "en",
        pytest.approx(english_share),
    )
    assert [span["lang"] for span in loanword_row["lang_spans"]] == ["en"]


def test_handles_texts_without_letters_or_in_unknown_script(spark, profiles):
    rows = predict_languages(spark, profiles, [None, "", " 12 !? 😀", "́", "中文", "x"])
    predictions = [(row["lang_pred"], row["lang_score"]) for row in rows]
    assert predictions[:5] == [("und", 0)] * 4 + [("de", 0)]
    assert predictions[5][0] in ("de", "en")
    assert predict_languages(spark, profiles, [None])[0]["lang_spans"] == []


def test_handles_long_duplicate_rows_with_extra_columns(spark, profiles):
    long_text = f"{generate_text(1, 100, 'en')} {generate_text(2, 60_000, 'uk')}"
    docs = with_conflicting_columns(
        documents(spark, [long_text] * 2, [None] * 2, [None] * 2), "lang_pred"
    )
    first, second = identify_languages(docs, profiles).collect()
    assert first == second and (first.lang_pred, first.lang_spans[-1].end) == (
        "uk",
        len(long_text),
    )


def test_handles_empty_input(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).isEmpty()
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert predict_languages(spark, empty_profiles, ["word"])[0]["lang_pred"] == "und"


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(documents(spark, ["a", "b", "c"], ["x", "y", "z"]))
