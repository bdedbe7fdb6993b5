"""Encode texts as subword ids using `tokenizers` and `tiktoken` vocabulary files."""

from __future__ import annotations

import base64
import os
from array import array
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from adledger.llm.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    split_words,
    strings_to_bytes,
    to_numpy,
)

# Limits of the per-worker word cache: number of entries (about 150 bytes each) and word length.
_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64

# Latin-1 letters only: no Unicode normalisation form combines them with trailing punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PUNCTUATION = '.,;:!?*&%$#)"'

_WORDS_PER_CALL = 256

# Per-word encoding is enabled only if it gives the same ids as whole-text encoding on these texts.
_PROBE_TEXTS = [
    "  Two  WORDS,\tit's 42.\n\nCafé?! (naïve) a.b-c ",
    "x",
    "Straße*** 3rd; end$$$",
]


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """Batch encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    A lowercasing BPE with an end-of-word suffix encodes a word independently of its context, so
    each distinct word is encoded only once. Other vocabularies fall back to whole-text encoding.
    """

    def __init__(self, definition: str, literal_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        self._known: dict[str, bytes] = {}

        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.size, bool)
        self._ends_word[
            [i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]
        ] = True
        probes = pa.array(_PROBE_TEXTS)
        self.by_word = bool(suffix) and all(
            map(
                np.array_equal, self._encode_by_word(probes), self._encode_whole(probes)
            )
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode non-null texts as 32-bit token ids."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        return _unpack_ids(self._packed_ids(to_numpy(texts).tolist()))

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        words, documents = split_words(texts)
        parts, word_parts = _split_trailing_punctuation(words)
        return documents.expand(word_parts.expand(self._recall(parts)))

    def _recall(self, words: pa.Array) -> RaggedArray:
        """Look up the ids of distinct words in the worker's cache, encoding only cache misses."""
        # Frequent words tend to be cached early, so evict the newest entries first.
        while len(self._known) > _REMEMBERED_WORDS:
            self._known.popitem()
        strings = to_numpy(words)
        ids = np.array(list(map(self._known.get, strings.tolist())), object)
        misses = np.flatnonzero(np.equal(ids, None))
        is_plain = to_numpy(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        )
        ids[misses[is_plain]] = np.array(
            self._plain_word_ids(strings[misses[is_plain]].tolist()), object
        )
        ids[misses[~is_plain]] = np.array(
            self._packed_ids(strings[misses[~is_plain]].tolist()), object
        )
        cacheable = misses[
            to_numpy(pc.utf8_length(words.take(misses))) <= _MAX_CACHED_WORD_LENGTH
        ]
        self._known.update(
            zip(strings[cacheable].tolist(), ids[cacheable].tolist(), strict=True)
        )
        return _unpack_ids(ids.tolist())

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def _plain_word_ids(self, words: list[str]) -> list[bytes]:
        """Encode plain words in batches, then split the ids at each word's one end-of-word token."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        lines = [" ".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        ids = _unpack_ids(self._packed_ids(lines)).values
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        if len(offsets) != len(words) + 1:
            return self._packed_ids(words)
        return to_numpy(to_binary_array(RaggedArray(ids, offsets))).tolist()


def _unpack_ids(packed: list[bytes]) -> RaggedArray:
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    return RaggedArray(
        np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(sizes // 4)
    )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Lowercase plain words and split off their trailing punctuation to reduce cardinality.

    Returns the distinct parts and, for each word, the indices of its two parts.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_plain = to_numpy(pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN))
    word_bytes = strings_to_bytes(pc.if_else(is_plain, pc.ascii_lower(words), words))
    part_offsets = np.repeat(word_bytes.offsets, 2)[:-1]
    part_offsets[1::2] += np.where(
        is_plain, to_numpy(pc.binary_length(stems)), word_bytes.lengths
    )
    parts = to_binary_array(
        RaggedArray(word_bytes.values, part_offsets)
    ).dictionary_encode()
    part_indices = RaggedArray(to_numpy(parts.indices), np.arange(0, len(parts) + 1, 2))
    return parts.dictionary.cast(pa.large_string()), part_indices


@cache
def _load_subword_encoder(definition: str, literal_specials: bool) -> SubwordEncoder:
    return SubwordEncoder(definition, literal_specials)


class Vocabulary:
    """A tokenizer file, broadcast so that executors do not need a local copy.

    With `literal_specials`, special token strings are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, literal_specials: bool = False
    ):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._literal_specials = literal_specials

    @property
    def encoder(self) -> SubwordEncoder:
        """The per-process encoder, whose word cache is reused across tasks."""
        return _load_subword_encoder(self._definition.value, self._literal_specials)


class WordEncoder:
    """Encodes individual space-prefixed words with a byte-level BPE defined by `tiktoken` ranks."""

    def __init__(self, definition: str):
        lines = map(str.split, definition.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(ranks.values()) + 1
        # With no special tokens, the scan for them stops at every byte. This dummy never occurs.
        special_tokens = {"  ": self.size}
        # Split very long words into chunks, since BPE merging takes quadratic time.
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=" ?[^ ]{1,64}",
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self.first_bytes = np.zeros(self.size, np.uint8)
        self.first_bytes[list(ranks.values())] = [token[0] for token in ranks]

    def spell(self, words: pa.Array) -> RaggedArray:
        """Encode words as token ids. Words must be non-empty and contain no spaces."""
        word_bytes = strings_to_bytes(words)
        line = str(
            np.insert(word_bytes.values, word_bytes.offsets[:-1], ord(" ")), "utf-8"
        )
        ids = self._encoding.encode_to_numpy(line, disallowed_special=()).view(np.int32)
        starts = np.flatnonzero(self.first_bytes.take(ids) == ord(" "))
        return RaggedArray(ids, np.append(starts, len(ids)))


@cache
def _load_word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class RankVocabulary:
    """A `tiktoken` ranks file, broadcast so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str | Path):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="ascii")
        )

    @property
    def speller(self) -> WordEncoder:
        """The per-process word encoder."""
        return _load_word_encoder(self._definition.value)
