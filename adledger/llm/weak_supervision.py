"""Weak supervision: learn from the votes of noisy labelers, without ground-truth labels.

Models are fitted on vote pattern counts, which Spark aggregates over all candidates. The number of
patterns is bounded by the possible kinds, votes and traits, regardless of corpus size.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

# Weight of a labeler's prior reliability, as a pseudo-count of observed votes.
_PRIOR_VOTES = 20

# Labelers are assumed to be better than chance but never perfect.
_LEAST_RELIABILITY = 0.6
_GREATEST_RELIABILITY = 0.99

# Soft label assigned to a candidate when every labeler abstains.
_NO_EVIDENCE_PRIOR = 0.02

_L2_PENALTY = 0.1
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5


class VotePattern(NamedTuple):
    """A combination of votes (1, -1, or 0 to abstain) and binary traits, with its candidate count."""

    votes: Sequence[int]
    traits: Sequence[int]
    count: int

    def features(self) -> list[int]:
        """Return the feature vector: all-abstain flag, positive votes, negative votes and traits."""
        votes = self.votes
        return [
            not any(votes),
            *(v > 0 for v in votes),
            *(v < 0 for v in votes),
            *self.traits,
        ]


def _sigmoid(logit: float) -> float:
    return (1 + math.tanh(logit / 2)) / 2


def soft_label(votes: Sequence[int], reliabilities: Sequence[float]) -> float:
    """Return the probability that a candidate is positive, assuming independent labeler errors."""
    if not any(votes):
        return _NO_EVIDENCE_PRIOR
    pairs = zip(votes, reliabilities, strict=True)
    return _sigmoid(
        sum(
            vote * math.log(reliability / (1 - reliability))
            for vote, reliability in pairs
        )
    )


def estimate_reliabilities(
    patterns: list[VotePattern], priors: Sequence[float]
) -> list[float]:
    """Estimate each labeler's reliability (accuracy) by expectation-maximisation.

    The E step computes soft labels from the reliabilities; the M step sets each reliability to the
    labeler's agreement with those labels. Single-vote patterns are uninformative and are skipped.
    """
    multi_vote_patterns = [
        pattern for pattern in patterns if sum(map(abs, pattern.votes)) > 1
    ]
    reliabilities = list(priors)
    for _ in range(_MAX_ITERATIONS):
        correct_votes = [_PRIOR_VOTES * reliability for reliability in priors]
        total_votes = [_PRIOR_VOTES] * len(priors)
        for votes, _, count in multi_vote_patterns:
            label = soft_label(votes, reliabilities)
            for labeler, vote in enumerate(votes):
                if vote:
                    correct_votes[labeler] += count * (label if vote > 0 else 1 - label)
                    total_votes[labeler] += count
        prev_reliabilities = reliabilities
        reliabilities = [
            min(max(correct / total, _LEAST_RELIABILITY), _GREATEST_RELIABILITY)
            for correct, total in zip(correct_votes, total_votes, strict=True)
        ]
        if math.dist(prev_reliabilities, reliabilities) < _TOLERANCE:
            break
    return reliabilities


def fit_classifier(
    patterns: list[VotePattern], reliabilities: Sequence[float]
) -> list[float]:
    """Fit soft labels to `VotePattern.features` by logistic regression (coordinate-wise Newton)."""
    labels = [soft_label(pattern.votes, reliabilities) for pattern in patterns]
    rows_by_feature = defaultdict(list)
    for row, pattern in enumerate(patterns):
        for feature, is_active in enumerate(pattern.features()):
            rows_by_feature[feature] += [row] * is_active
    weights = [0.0] * len(rows_by_feature)
    logits = [0.0] * len(patterns)
    for _ in range(_MAX_ITERATIONS):
        prev_weights = list(weights)
        for feature, rows in rows_by_feature.items():
            gradient = _L2_PENALTY * weights[feature]
            hessian = _L2_PENALTY
            for row in rows:
                predicted = _sigmoid(logits[row])
                gradient += patterns[row].count * (predicted - labels[row])
                hessian += patterns[row].count * predicted * (1 - predicted)
            step = min(max(-gradient / hessian, -1), 1)
            weights[feature] += step
            for row in rows:
                logits[row] += step
        if math.dist(prev_weights, weights) < _TOLERANCE:
            break
    return weights
