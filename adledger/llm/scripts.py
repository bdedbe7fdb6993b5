"""Unicode script ranges and tokenisation of text into single-script words."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adledger.llm.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    strings_to_bytes,
    to_numpy,
)

# The Unicode blocks of widely used scripts. Letters outside them all count as "Other".
SCRIPT_RANGES = {
    "Other": [],
    "Latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script IDs start at 1 in the order above; 0 is reserved for non-word characters.
NUM_SCRIPT_IDS = len(SCRIPT_RANGES) + 1

# The combining marks and uppercase letters of the scripts above are below this code point.
_MARKS_AND_CAPITALS_END = 0x3100


class _UnicodeTables(NamedTuple):
    script: np.ndarray
    is_letter: np.ndarray
    lower: np.ndarray


@cache
def _get_unicode_tables() -> _UnicodeTables:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    low_range_chars = [chr(code_point) for code_point in range(_MARKS_AND_CAPITALS_END)]
    is_letter = np.char.isalpha(code_points.view("U1"))
    is_word_char = is_letter.copy()
    is_word_char[: len(low_range_chars)] |= [
        unicodedata.category(char)[0] == "M" for char in low_range_chars
    ]
    script_ids = np.ones(len(code_points), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    code_points[: len(low_range_chars)] = [
        ord(char.lower()[0]) for char in low_range_chars
    ]
    return _UnicodeTables(script_ids * is_word_char, is_letter, code_points)


class ScriptWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    A word is a run of letters and combining marks from a single script.
    """

    texts: RaggedArray
    """Each text as a sequence of word IDs."""
    starts: np.ndarray
    """Start offset of each word occurrence within its text, in code points."""
    spellings: RaggedArray
    """Lowercase code points, indexed by word ID."""
    scripts: np.ndarray
    """Script ID, indexed by word ID."""
    letters: np.ndarray
    """Letter count, indexed by word ID."""


def split_words_by_script(texts: pa.Array) -> ScriptWords:
    """Split non-null texts at word boundaries and script changes."""
    tables = _get_unicode_tables()
    code_points = np.frombuffer(
        str(strings_to_bytes(texts).values, "utf-8").encode("utf-32-le"), np.uint32
    )
    text_offsets = lengths_to_offsets(to_numpy(pc.utf8_length(texts)))
    script_ids = tables.script.take(code_points)
    is_boundary = np.ones(len(code_points) + 1, bool)
    np.not_equal(script_ids[1:], script_ids[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = script_ids[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]

    encoded_words = to_binary_array(
        RaggedArray(code_points[script_ids > 0], lengths_to_offsets(lengths))
    ).dictionary_encode()
    vocab = strings_to_bytes(encoded_words.dictionary)
    vocab_code_points = vocab.values.view(np.uint32)
    vocab_offsets = vocab.offsets // 4
    word_ids = RaggedArray(
        to_numpy(encoded_words.indices).astype(np.intp),
        starts.searchsorted(text_offsets),
    )
    return ScriptWords(
        texts=word_ids,
        starts=starts - np.repeat(text_offsets[:-1], word_ids.lengths),
        spellings=RaggedArray(tables.lower.take(vocab_code_points), vocab_offsets),
        scripts=tables.script[vocab_code_points[vocab_offsets[:-1]]],
        letters=RaggedArray(
            tables.is_letter.take(vocab_code_points), vocab_offsets
        ).sums(),
    )
