"""Language identification for mixed-language texts.

A word's candidate languages are those written in its script. Each candidate is scored with naive
Bayes over the word's character n-grams. The Viterbi algorithm then finds the label sequence that
maximizes the total score minus a penalty per language switch, so a loanword takes the language of
its sentence while a quoted paragraph becomes a separate span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    slice_batch,
    to_numpy,
)
from adledger.llm.frames import (
    ColumnBatch,
    map_with_columns,
    map_partitions,
    sanitize_text,
)
from adledger.llm.scripts import NUM_SCRIPT_IDS, ScriptWords, split_words_by_script

UNDETERMINED_LANGUAGE = "und"

# The model has a fixed size per language, so this bounds the data collected and broadcast.
MAX_LANGUAGES = 256
_NGRAM_HASH_BITS = 17
_NUM_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_MAX_NGRAM_LENGTH = 4

# A language uses a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_FRACTION = 0.02

# Maximum penalty per word for a candidate language, in nats, and the score of a non-candidate.
_WORD_EVIDENCE = 5.0
_EXCLUDED_LOG_PROB = -1e4

# Memory per text slice grows with the number of languages, so this is divided by that number.
_SLICE_BYTES = 12 * 2**20

_RESULT_SCHEMA = (
    "lang_pred string, lang_score double, "
    "lang_spans array<struct<lang: string, start: long, end: long>>"
)


def _hash_ngrams(spellings: RaggedArray) -> Iterator[RaggedArray]:
    """For each n, yield the hashed n-grams of every word, padded with boundary markers."""
    padded = np.append(np.uint32(0), spellings.ended_with(0).values)
    starts = spellings.offsets[:-1] + np.arange(len(spellings.offsets) - 1)
    hashes = np.ones(len(padded), np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        last_chars = padded[n - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes = ((hashes ^ (hashes >> 15)) * np.uint32(31) + last_chars) * np.uint32(
            0x9E3779B1
        )
        counts = spellings.lengths + 3 - n
        yield RaggedArray(
            hashes[concat_ranges(starts, counts)] >> (32 - _NGRAM_HASH_BITS),
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's hashed n-gram log probabilities and the scripts it is written in."""

    languages: list[str]
    gram_scores: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return (languages, distinct words) log likelihoods relative to each word's best score."""
        scores = np.zeros((len(self.languages), len(words.scripts)))
        for ngrams in _hash_ngrams(words.spellings):
            buckets = ngrams.values.astype(np.intp)
            for row, log_probs in zip(scores, self.gram_scores, strict=True):
                row += RaggedArray(log_probs.take(buckets), ngrams.offsets).sums()
        is_candidate = self.writes[:, words.scripts]
        # Every letter appears in n-grams of each length, so average the scores over the lengths.
        scores = np.where(is_candidate, scores / _MAX_NGRAM_LENGTH, np.finfo(float).min)
        scores = np.maximum(scores - scores.max(axis=0), -_WORD_EVIDENCE)
        scores[~is_candidate & is_candidate.any(axis=0)] = _EXCLUDED_LOG_PROB
        return scores.astype(np.float32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield a partition's feature counts per language, indexing n-grams first and then scripts."""
    totals = defaultdict(lambda: np.zeros(_NUM_NGRAM_BUCKETS + NUM_SCRIPT_IDS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            counts = totals[language]
            for batch_slice in slice_batch(
                batch.filter(pc.equal(batch["lang"], language))
            ):
                words = split_words_by_script(batch_slice["text"])
                word_counts = np.bincount(
                    words.texts.values, minlength=len(words.scripts)
                ).astype(float)
                for ngrams in _hash_ngrams(words.spellings):
                    counts[:_NUM_NGRAM_BUCKETS] += np.bincount(
                        ngrams.values,
                        word_counts.repeat(ngrams.lengths),
                        _NUM_NGRAM_BUCKETS,
                    )
                counts[_NUM_NGRAM_BUCKETS:] += np.bincount(
                    words.scripts, word_counts * words.letters, NUM_SCRIPT_IDS
                )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield {
            "lang": [language] * len(feature_ids),
            "feature": feature_ids,
            "uses": counts[feature_ids],
        }


def fit_language_profiles(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageProfiles:
    """Fit profiles from the n-gram and script counts of all labeled texts that contain a letter.

    Duplicate rows are counted each time. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` distinct labels.
    """
    labeled_docs = docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labeled_docs = labeled_docs.filter(F.col("lang").isNotNull())
    if labeled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{lang} holds more than {MAX_LANGUAGES} languages")
    feature_counts = (
        map_partitions(
            labeled_docs, _count_features, "lang string, feature int, uses double"
        )
        .groupBy("lang", "feature")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = feature_counts["lang"].unique().sort()
    counts = np.zeros((len(languages), _NUM_NGRAM_BUCKETS + NUM_SCRIPT_IDS))
    rows = to_numpy(pc.index_in(feature_counts["lang"], languages))
    counts[rows, to_numpy(feature_counts["feature"])] = to_numpy(feature_counts["uses"])

    parts = np.hsplit(counts, [_NUM_NGRAM_BUCKETS])
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1) for part in parts
    )
    # Smooth toward a shared background so unseen n-grams don't favor low-resource languages.
    background = (ngram_freqs.sum(axis=0) + 1 / _NUM_NGRAM_BUCKETS) / (
        len(languages) + 1
    )
    ngram_log_probs = np.log(0.99 * ngram_freqs + 0.01 * background).astype(np.float32)
    return LanguageProfiles(
        languages.to_pylist(), ngram_log_probs, script_freqs >= _MIN_SCRIPT_FRACTION
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> list[list[tuple]]:
    """Return each text's best label sequence as runs of (label, start word, exclusive end word).

    `scores` has shape (labels, words), and `offsets` delimits each text's words. Decoding is
    vectorized across texts: words are ordered by position, longest text first, so each time step
    is one contiguous slice.
    """
    lengths = np.diff(offsets)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    time_major_idx = step_offsets[positions] + np.repeat(rank, lengths)
    path_scores = np.empty_like(scores)
    path_scores[:, time_major_idx] = scores
    prev_start = 0
    for start, end in pairwise(step_offsets.tolist()):
        step_scores = path_scores[:, start:end]
        if start:
            step_scores += np.maximum(
                path_scores[:, prev_start : prev_start + end - start], -penalty
            )
        step_scores -= np.maximum.reduce(step_scores)
        prev_start = start

    path_scores = path_scores.take(time_major_idx, axis=1)
    get_switch_points = cache(
        lambda label: np.flatnonzero(np.append(True, path_scores[label] < -penalty))
    )
    runs_per_text = []
    for text_start, end in pairwise(offsets.tolist()):
        runs = []
        while end > text_start:
            label = int(path_scores[:, end - 1].argmax())
            # The run starts after the last word where this label trailed by more than the penalty.
            start = max(
                text_start,
                int(
                    get_switch_points(label)[
                        get_switch_points(label).searchsorted(end) - 1
                    ]
                ),
            )
            runs.append((label, start, end))
            end = start
        runs_per_text.append(runs[::-1])
    return runs_per_text


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> ColumnBatch:
    languages = profiles.languages
    num_texts = len(texts)
    predictions = [UNDETERMINED_LANGUAGE] * num_texts
    confidence = [0.0] * num_texts
    spans = [[]] * num_texts
    result = {"lang_pred": predictions, "lang_score": confidence, "lang_spans": spans}
    if not languages:
        return result
    words = split_words_by_script(texts)
    word_ids = words.texts.values
    scores = profiles.word_scores(words).take(word_ids, axis=1)
    word_ends = words.starts + words.spellings.lengths[word_ids]
    letter_counts = RaggedArray(words.letters[word_ids], words.texts.offsets).sums()
    known_letter_offsets = lengths_to_offsets(
        (words.letters * profiles.writes.any(axis=0)[words.scripts])[word_ids]
    )

    for row, runs in enumerate(viterbi(scores, words.texts.offsets, penalty)):
        if not letter_counts[row]:
            continue
        letters_by_label = defaultdict(int)
        for label, start, end in runs:
            letters_by_label[label] += (
                known_letter_offsets[end] - known_letter_offsets[start]
            )
        best_label = max(sorted(letters_by_label), key=letters_by_label.get)
        log_likelihoods = sum(
            scores[:, start:end].sum(axis=1)
            for run_label, start, end in runs
            if run_label == best_label
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(), dtype=float)
        predictions[row] = languages[best_label]
        confidence[row] = (
            letters_by_label[best_label]
            / letter_counts[row]
            * likelihoods[best_label]
            / likelihoods.sum()
        )
        spans[row] = [
            (languages[run_label], words.starts[start], word_ends[end - 1])
            for run_label, start, end in runs
        ]
    return result


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add columns for each text's language spans, dominant language and confidence score.

    `lang_spans` holds `lang`, `start` and exclusive `end` in code points. `lang_pred` is the
    language with the most letters, with ties broken by name. `lang_score`, from 0 to 1, is that
    language's fraction of the letters times the probability that its spans are in that language;
    letters in a script that no trained language uses lower the score. A text that is null or has
    no letters gets `und`, score 0 and no spans, as does every text if `profiles` has no languages.
    Each row's result depends only on its own full text, so no shuffle is needed.
    """
    if switch_penalty < 0:
        raise ValueError("switch_penalty must not be negative")
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    return map_with_columns(
        docs,
        lambda batch: _identify_batch(
            batch["text"], broadcast_profiles.value, switch_penalty
        ),
        _RESULT_SCHEMA,
        _SLICE_BYTES // max(len(profiles.languages), 4),
        text=sanitize_text(text),
    )
