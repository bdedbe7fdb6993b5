"""All names, addresses and numbers in these tests are synthetic."""

from collections import Counter

import numpy as np
import pytest

from adledger.llm.personal_data import find_personal_data
from adledger.llm.weak_supervision import (
    VotePattern,
    estimate_reliabilities,
    fit_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CASES = {
    "😀 é mail a.b@c-d.example.org.": [("email", "a.b@c-d.example.org")],
    "a@b.c_d@e.f": [("email", "a@b.c"), ("email", "_d@e.f")],
    "from 203.0.113.7.9 not 256.1.1.1.1": [("ip", "203.0.113.7")],
    "pay 4111 1111-1111 1111 now": [("card", "4111 1111-1111 1111")],
    "ring +1 (017) 555-7713. or +1 234": [("phone", "+1 (017) 555-7713")],
    "my account is 7417225527243821": [("account", "7417225527243821")],
    "it is 7417225527243821 indeed": [],
    "IBAN DE89 3704 0044 0532 0130 00.": [("iban", "DE89 3704 0044 0532 0130 00")],
    "Phone: (212) 555-0142": [("local_phone", "(212) 555-0142")],
    "my SSN is 219099998": [("national_id", "219099998")],
    "born on 1984-03-09, updated 2020-01-02": [("birth_date", "1984-03-09")],
    "lives at 12 Larch Hill Road now": [("address", "12 Larch Hill Road")],
    "write jo [at] example [dot] org": [("spelled_email", "jo [at] example [dot] org")],
    "Dear Xenia Quill, meet Laura Brandt": [
        ("name", "Xenia Quill"),
        ("name", "Laura Brandt"),
    ],
    "order number 7417225527243821 and 2024-05-06 and 219099998": [],
    "the GNU General Public License, the Saint Paul Hospital and Big Words": [],
}


@pytest.fixture(scope="module")
def outcome(spark):
    """Run all cases in one job and return the (text, spans) rows and the executed plan."""
    adversarial_texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "1.1" * 50_000 + ".",
        "x@y" + ".z" * 100_000,
    ]
    emails_text = " ".join(f"u{n}@example.org" for n in range(20_000))
    texts = [
        *CASES,
        *CASES,
        *EDGE_CASE_TEXTS,
        *adversarial_texts,
        emails_text,
        generate_text(1, 100_000) + " 198.51.100.1",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "personal_data", "kind"
    )
    result = find_personal_data(docs)
    rows = [(row["text"], row["personal_data"]) for row in result.toArrow().to_pylist()]
    return rows, result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("text", CASES)
def test_detects_each_pii_kind_in_duplicate_rows(outcome, text):
    spans_per_row = [spans for row_text, spans in outcome[0] if row_text == text]
    spans = [(s["kind"], text[s["start"] : s["end"]]) for s in spans_per_row[0]]
    assert [
        span for span in spans if span[0] != "account" or "IBAN" not in text
    ] == CASES[text]
    assert spans_per_row == [spans_per_row[0]] * 2 and all(
        0 < s["probability"] < 1 for s in spans_per_row[0]
    )


def test_edge_case_texts_have_no_spans_and_long_texts_are_fully_scanned(outcome):
    spans = dict(outcome[0])
    assert [spans[text] for text in EDGE_CASE_TEXTS] == [[]] * len(EDGE_CASE_TEXTS)
    (emails_text, email_spans), (long_text, [last_span]) = outcome[0][-2:]
    assert [
        emails_text[s["start"] : s["end"]] for s in email_spans
    ] == emails_text.split()
    assert (last_span["kind"], last_span["end"]) == ("ip", len(long_text))


def test_plan_has_no_python_udfs_or_shuffles(outcome):
    assert not any(
        node in outcome[1] for node in ("Python", "Pandas", "InArrow", "Exchange")
    )


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def simulate_votes(reliabilities, num_rows=40_000):
    """Simulate labeler votes with a 1/3 abstention rate and one label-correlated feature."""
    rng = np.random.default_rng(0)
    labels = rng.choice([-1, 1], (num_rows, 1))
    is_correct = rng.random((num_rows, len(reliabilities))) < reliabilities
    votes = np.where(is_correct, labels, -labels) * (
        rng.random(is_correct.shape) > 1 / 3
    )
    features = (rng.random((num_rows, 1)) < np.where(labels > 0, 0.8, 0.2)).astype(int)
    counts = Counter(
        zip(map(tuple, votes.tolist()), map(tuple, features.tolist()), strict=True)
    )
    return [VotePattern(*pattern, count) for pattern, count in counts.items()]


def test_expectation_maximisation_recovers_true_reliabilities():
    reliabilities = [0.95, 0.65, 0.85, 0.75]
    assert estimate_reliabilities(
        simulate_votes(reliabilities), [0.8] * 4
    ) == pytest.approx(reliabilities, abs=0.02)


def test_classifier_weights_labelers_by_reliability_and_above_features():
    reliabilities = [0.95, 0.65, 0.85, 0.75]
    _, *vote_weights, feature_weight = fit_classifier(
        simulate_votes(reliabilities), reliabilities
    )
    assert np.argsort(vote_weights[:4]).tolist() == np.argsort(reliabilities).tolist()
    assert min(vote_weights[:4]) > 0 > max(vote_weights[4:]) and abs(
        feature_weight
    ) < min(vote_weights[:4])
