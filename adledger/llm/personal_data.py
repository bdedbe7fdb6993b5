"""Detect PII with weak supervision, using only Spark built-in functions.

Regex patterns generate candidate spans. Four labeling functions vote for, vote against or abstain
on each span, based on its format, its checksum, a gazetteer and the preceding words. Spark counts
the vote patterns across the corpus. From those counts, `weak_supervision` estimates each labeler's
reliability per PII type and fits a span classifier with extra features that no labeler uses. The
classifier is applied as a column expression, so text is never sent to Python or shuffled.
"""

from collections import defaultdict
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.frames import sanitize_text
from adledger.llm.personal_kinds import (
    PREFILTERS,
    PII_TYPES,
    PiiType,
    build_keyword_pattern,
)
from adledger.llm.weak_supervision import (
    VotePattern,
    estimate_reliabilities,
    fit_classifier,
)

RULE_BASED_PII_TYPES = [pii_type.name for pii_type in PII_TYPES if pii_type.certain]

# Prior reliability of each labeling function, later updated from the observed votes.
LABELER_PRIORS = {"form": 0.8, "checksum": 0.95, "gazetteer": 0.85, "context": 0.9}

# Additional classifier features, each a regex on the text before or after a span.
_FEATURE_PATTERNS = {
    "after a colon": ("before", r"[:=] *\z"),
    "at the start of a line": ("before", r"(?:\A|\n) *\z"),
    "at the end of a line": ("after", r"\A *(?:\n|\z)"),
    "in a longer token": ("before", r"(?:\w|\d[.,])\z"),
}

_CONTEXT_CHARACTERS = 32


class SpanClassifier(NamedTuple):
    """Fitted labeler reliabilities and classifier weights for one PII type."""

    reliabilities: dict[str, float]
    weights: list[float]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if `func` uses it per array element."""
    return F.get(F.transform(F.array(value), func), 0)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, since repeated array appends are quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
    )


def _select_by_pii_type(
    type_index: Column, build_expr: Callable[[PiiType], Column | None]
) -> Column:
    """Select the expression for the PII type at `type_index`, or null if that type has none."""
    case_expr = F.when(F.lit(False), None)
    for i, pii_type in enumerate(PII_TYPES):
        if (expr := build_expr(pii_type)) is not None:
            case_expr = case_expr.when(type_index == i, expr)
    return case_expr


def _locate_matches(type_index: Column, values: Column, gaps: Column) -> Column:
    """Derive each match's end offset and context from `gaps`, the text around the matches."""

    def build_match_structs(end_offsets: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                type_index.alias("kind"),
                value.alias("value"),
                F.get(end_offsets, i).cast("long").alias("end"),
                F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    offset_deltas = F.transform(
        values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
    )
    return _evaluate_once(_prefix_sums(offset_deltas), build_match_structs)


def _find_matches(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each PII type's pattern."""

    def extract_values(flags: Column) -> Column:
        match_arrays = [
            F.regexp_extract_all(text, F.lit(pii_type.pattern), 0)
            for pii_type in PII_TYPES
        ]
        pairs = zip(PII_TYPES, match_arrays, strict=True)
        return F.array(
            *(
                F.when(flags[t.clue], matches) if t.clue else matches
                for t, matches in pairs
            )
        )

    def locate(values: Column, type_index: Column) -> Column:
        gaps = _select_by_pii_type(
            type_index, lambda pii_type: F.split(text, pii_type.pattern)
        )
        return F.when(
            F.size(values) > 0,
            _evaluate_once(gaps, lambda g: _locate_matches(type_index, values, g)),
        )

    prefilter_flags = F.struct(
        *(predicate(text).alias(name) for name, predicate in PREFILTERS.items())
    )
    return F.flatten(
        F.array_compact(
            F.transform(_evaluate_once(prefilter_flags, extract_values), locate)
        )
    )


def _labeler_vote(
    value: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    vote = (
        F.when(value.rlike(positive_pattern), 1)
        if positive_pattern
        else F.lit(None).cast("int")
    )
    return (
        F.when(value.rlike(negative_pattern), -1).otherwise(vote)
        if negative_pattern
        else vote
    )


def _build_context_pattern(words: str | None) -> str | None:
    """Build a regex that matches text with one of `words` among its last three words."""
    return words and build_keyword_pattern(words) + r"(?:\P{L}++\p{L}++){0,2}\P{L}*+\z"


def _apply_labelers(match: Column) -> Column:
    value, before = match["value"], match["before"]
    labelers = {
        "form": lambda pii_type: _labeler_vote(value, *pii_type.form),
        "checksum": lambda pii_type: pii_type.checksum
        and 2 * pii_type.checksum(value).cast("int") - 1,
        "gazetteer": lambda pii_type: _labeler_vote(value, *pii_type.gazetteer),
        "context": lambda pii_type: _labeler_vote(
            before, *map(_build_context_pattern, pii_type.cues)
        ),
    }
    votes = (
        F.coalesce(_select_by_pii_type(match["kind"], labelers[name]), F.lit(0))
        for name in LABELER_PRIORS
    )
    features = (
        match[side].rlike(pattern).cast("int")
        for side, pattern in _FEATURE_PATTERNS.values()
    )
    return F.struct(
        (match["end"] - F.length(value)).alias("start"),
        match["kind"].alias("kind"),
        match["end"].alias("end"),
        F.array(*votes).alias("votes"),
        F.array(*features).alias("traits"),
    )


def _extract_candidates(text: str) -> Column:
    """Return candidate spans with their votes and features, sorted by start and then PII type."""

    def is_valid(match: Column) -> Column:
        def validate(pii_type: PiiType) -> Column:
            return pii_type.admits(match["value"]) if pii_type.admits else F.lit(True)

        return _select_by_pii_type(match["kind"], validate)

    return F.sort_array(
        F.transform(
            F.filter(_evaluate_once(sanitize_text(text), _find_matches), is_valid),
            _apply_labelers,
        )
    )


def fit_span_classifiers(
    docs: DataFrame, text: str = "text"
) -> dict[str, SpanClassifier]:
    """Fit labeler reliabilities and a classifier per PII type from the votes on all candidates."""
    pattern_counts = (
        docs.select(F.inline_outer(_extract_candidates(text)))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    patterns_by_type = defaultdict(list)
    for type_index, *pattern in pattern_counts:
        patterns_by_type[type_index].append(VotePattern(*pattern))
    # Add one example per vote combination so the classifier covers those missing from the corpus.
    synthetic_patterns = [
        VotePattern(v, [0] * len(_FEATURE_PATTERNS), 1)
        for v in product((-1, 0, 1), repeat=len(LABELER_PRIORS))
    ]

    classifiers = {}
    for type_index, pii_type in enumerate(PII_TYPES):
        observed_patterns = sorted(patterns_by_type[type_index])
        reliabilities = estimate_reliabilities(
            observed_patterns, list(LABELER_PRIORS.values())
        )
        classifiers[pii_type.name] = SpanClassifier(
            dict(zip(LABELER_PRIORS, reliabilities, strict=True)),
            fit_classifier(observed_patterns + synthetic_patterns, reliabilities),
        )
    return classifiers


def find_personal_data(
    docs: DataFrame,
    classifiers: dict[str, SpanClassifier] | None = None,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a `personal_data` column of spans: `kind`, `start`, exclusive `end` and `probability`.

    Valid emails, IP addresses, card numbers and international phone numbers are always reported.
    Other PII types are reported if their probability is at least `threshold`. If `classifiers` is
    omitted, they are fitted on `docs` without deduplicating rows. Offsets are in code points.
    Spans are sorted by start and then PII type, and spans of different types may overlap. Null or
    empty text yields no spans, and long text is not truncated.
    """
    classifiers = classifiers or fit_span_classifiers(docs, text)
    weights = F.from_json(
        F.lit(str([classifiers[pii_type.name].weights for pii_type in PII_TYPES])),
        "array<array<double>>",
    )

    def score_span(span: Column) -> Column:
        features = F.concat(
            F.array(F.forall(span["votes"], lambda vote: vote == 0).cast("int")),
            F.transform(span["votes"], lambda vote: (vote > 0).cast("int")),
            F.transform(span["votes"], lambda vote: (vote < 0).cast("int")),
            span["traits"],
        )
        terms = F.zip_with(
            features, F.get(weights, span["kind"]), lambda x, weight: x * weight
        )
        logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.struct(
            F.get(F.lit([pii_type.name for pii_type in PII_TYPES]), span["kind"]).alias(
                "kind"
            ),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (1 / (1 + F.exp(-logit))).alias("probability"),
        )

    pii_spans = F.filter(
        F.transform(_extract_candidates(text), score_span),
        lambda span: span["kind"].isin(RULE_BASED_PII_TYPES)
        | (span["probability"] >= threshold),
    )
    return docs.withColumn("personal_data", pii_spans)
