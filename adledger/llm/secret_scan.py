"""Detect secrets in text using known credential patterns and statistical randomness tests.

Every long token with an inferable encoding is scored by the tests in `randomness`. A low p-value
indicates structure, as in an identifier or a path, and rules the token out as a secret. A corpus
involves millions of tests, so the cutoff is set by the Benjamini-Hochberg procedure over all
distinct tokens, which bounds the expected fraction of real keys among the tokens ruled out. The
procedure runs separately per length bucket, at a stricter level for longer tokens because the
tests have more power on them. All remaining tokens are reported.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from adledger.llm.arrays import to_numpy
from adledger.llm.frames import ColumnBatch, map_with_columns, map_texts, sanitize_text
from adledger.llm.randomness import (
    MIXED_CHARS_PATTERN,
    infer_encoding,
    randomness_p_value,
)

# Patterns for a value assigned to a credential-like name, a cloud access key and a long hex string.
# Each entry is (prefix regex, value character class, minimum value length).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"\w+/.=-",
        6,
    ),
    "access": ("AKIA", "A-Z0-9", 16),
    "hex": ("", "0-9a-f", 24),
}
RANDOM_KIND = "random"

MIN_KEY_LENGTH = 20
_TOKEN_PATTERN = f"[A-Za-z0-9+/_-]{{{MIN_KEY_LENGTH},}}"

# P-values are rounded up to a log-scale grid, p = 2 ** (-step / _STEPS_PER_HALVING), with the
# step capped at _MAX_STEP.
_STEPS_PER_HALVING = 8
_MAX_STEP = 400
_MAX_LENGTH_CLASS = 16

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"


class _ScoredToken(NamedTuple):
    """A token scored by the randomness tests. A larger `step` means a smaller p-value."""

    row: int
    match: re.Match
    length_class: int
    step: int


def _find_matches(
    texts: pa.Array, pattern: str, hint: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering on `hint` with Arrow's faster regex engine."""
    for row in np.flatnonzero(to_numpy(pc.match_substring_regex(texts, hint))).tolist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _score_tokens(texts: pa.Array) -> Iterator[_ScoredToken]:
    for row, match in _find_matches(texts, _TOKEN_PATTERN, hint=MIXED_CHARS_PATTERN):
        if encoding := infer_encoding(token := match[0]):
            length_class = min(
                int(2 * math.log2(len(token) / MIN_KEY_LENGTH)), _MAX_LENGTH_CLASS
            )
            neg_log2_p = -math.log2(
                max(randomness_p_value(token, encoding), math.ulp(0))
            )
            step = min(int(_STEPS_PER_HALVING * neg_log2_p), _MAX_STEP)
            yield _ScoredToken(row, match, length_class, step)


def _score_batch(batch: pa.RecordBatch) -> ColumnBatch:
    scored_tokens = list(_score_tokens(batch["text"]))
    return {
        "digest": [
            xxhash.xxh3_64_digest(token.match[0].encode()) for token in scored_tokens
        ],
        "length_class": [token.length_class for token in scored_tokens],
        "step": [token.step for token in scored_tokens],
    }


def find_cutoff_step(counts_by_step: Mapping[int, int], alpha: float) -> int:
    """Return the smallest grid step at which Benjamini-Hochberg rejects tokens as non-random."""
    total = tail_count = sum(counts_by_step.values())
    for step in sorted(counts_by_step):
        if 2 ** (-step / _STEPS_PER_HALVING) <= alpha * tail_count / total:
            return step
        tail_count -= counts_by_step[step]
    return _MAX_STEP + 1


def _compute_cutoff_steps(
    docs: DataFrame, text: str, false_discovery_rate: float
) -> dict[int, int]:
    """Compute the cutoff step per length bucket, collecting only histogram counts to the driver."""
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")
    texts_df = docs.select(sanitize_text(text).alias("text"))
    scored_df = map_texts(
        texts_df, _score_batch, "digest binary, length_class int, step int"
    )
    histograms = defaultdict(dict)
    for row in scored_df.distinct().groupBy("length_class", "step").count().collect():
        histograms[row.length_class][row.step] = row["count"]
    return {
        length_class: find_cutoff_step(
            counts_by_step, false_discovery_rate / 2**length_class
        )
        for length_class, counts_by_step in histograms.items()
    }


def _find_secret_spans(
    texts: pa.Array, cutoff_steps: Mapping[int, int]
) -> list[list[tuple[str, int, int]]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (prefix, char_class, min_length) in KNOWN_SECRET_PATTERNS.items():
        prefilter_pattern = f"{prefix}[{char_class}]{{{min_length}}}"
        for row, match in _find_matches(
            texts, f"{prefix}([{char_class}]+)", hint=prefilter_pattern
        ):
            if len(match[1]) >= min_length:
                spans_by_row[row].append((kind, *match.span()))
    for token in _score_tokens(texts):
        if token.step < cutoff_steps.get(token.length_class, _MAX_STEP + 1):
            spans_by_row[token.row].append((RANDOM_KIND, *token.match.span()))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def find_secrets(
    docs: DataFrame, text: str = "text", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add a `secrets` column of spans: `kind`, `start` and exclusive `end`, in code points.

    `kind` is a key of `KNOWN_SECRET_PATTERNS` or `random`. Spans are sorted by start and then
    kind, and spans of different kinds may overlap. Null or empty text yields no spans, and long
    text is not truncated. Duplicate rows get the same spans and do not affect the cutoffs. The
    text is scanned twice and never shuffled.
    """
    cutoff_steps = _compute_cutoff_steps(docs, text, false_discovery_rate)
    return map_with_columns(
        docs,
        lambda batch: {"secrets": _find_secret_spans(batch["text"], cutoff_steps)},
        _SECRETS_SCHEMA,
        text=sanitize_text(text),
    )


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = 0.05,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans `find_secrets` detects with `placeholder` and add an `n_secrets` count.

    Adjacent or overlapping spans share one placeholder. Texts without secrets, including nulls,
    are left unchanged.
    """
    cutoff_steps = _compute_cutoff_steps(docs, text, false_discovery_rate)

    def redact_batch(batch: pa.RecordBatch) -> ColumnBatch:
        texts, spans_by_row = batch["text"], _find_secret_spans(
            batch["text"], cutoff_steps
        )
        counts = np.array([len(spans) for spans in spans_by_row])
        redacted_texts = [
            _redact_spans(texts[i].as_py(), spans_by_row[i], placeholder)
            for i in counts.nonzero()[0]
        ]
        texts = pc.replace_with_mask(
            texts, counts > 0, pa.array(redacted_texts, texts.type)
        )
        return {text: pc.if_else(batch["missing"], None, texts), "n_secrets": counts}

    schema = f"`{text}` string, n_secrets long"
    return map_with_columns(
        docs,
        redact_batch,
        schema,
        text=sanitize_text(text),
        missing=docs[text].isNull(),
    )
