"""Statistical tests for whether a string is drawn uniformly from an encoding's alphabet."""

import math
import re
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

import numpy as np

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "hex_upper": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base32_lower": LOWER + "234567",
    "base36": DIGITS + LOWER,
    "base36_upper": DIGITS + UPPER,
    "base58": re.sub("[0OIl]", "", DIGITS + UPPER + LOWER),
    "base62": DIGITS + UPPER + LOWER,
    "base64": "+/" + DIGITS + UPPER + LOWER,
    "base64url": "-_" + DIGITS + UPPER + LOWER,
}

# Distinguishes encoded bytes from words and numbers: a digit next to a letter, or a lowercase
# letter followed by an uppercase one.
MIXED_CHARS_PATTERN = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding whose alphabet covers `token`; None for words and numbers."""
    if not re.search(MIXED_CHARS_PATTERN, token):
        return None
    symbols = set(token)
    return next(
        (name for name, alphabet in ENCODINGS.items() if symbols.issubset(alphabet)),
        None,
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    z = (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2


def symbol_uniformity_p_value(values: np.ndarray, alphabet_size: int) -> float:
    """Return the p-value of Pearson's chi-squared test for uniform symbol frequencies.

    Keys are often shorter than their alphabet, in which case the usual degrees of freedom badly
    underestimate the tail. They are instead matched to the statistic's exact variance and skewness.
    """
    n = len(values)
    expected = len(values) / alphabet_size
    statistic = (
        float(((np.bincount(values, minlength=alphabet_size) - expected) ** 2).sum())
        / expected
    )
    variance = 2 * (alphabet_size - 1) * (n - 1) / n
    third_moment = (
        4 * (alphabet_size - 1) * (n - 1) * (alphabet_size + 2 * n - 6) / n**2
    )
    dof = 8 * variance**3 / third_moment**2
    scaled_statistic = dof + (statistic - (alphabet_size - 1)) * math.sqrt(
        2 * dof / variance
    )
    return _chi_squared_tail(scaled_statistic, dof)


def class_uniformity_p_value(values: np.ndarray, alphabet: str) -> float:
    """Return the chi-squared p-value for the counts of uppercase, lowercase and other characters.

    This has more statistical power on short strings than the per-symbol test.
    """
    char_classes = np.array(
        [symbol.isupper() + 2 * symbol.islower() for symbol in alphabet]
    )
    expected = np.bincount(char_classes, minlength=3) * len(values) / len(alphabet)
    in_alphabet = expected > 0
    residuals = np.bincount(char_classes[values], minlength=3) - expected
    return _chi_squared_tail(
        float((residuals[in_alphabet] ** 2 / expected[in_alphabet]).sum()),
        in_alphabet.sum() - 1,
    )


def runs(values: np.ndarray, alphabet_size: int) -> float:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet."""
    is_upper_half = values >= alphabet_size / 2
    num_transitions = np.count_nonzero(is_upper_half[1:] != is_upper_half[:-1])
    num_pairs = len(values) - 1
    return _two_sided_p_value(
        max(abs(num_transitions - num_pairs / 2) - 0.5, 0) / math.sqrt(num_pairs / 4)
    )


def serial_correlation_p_value(values: np.ndarray) -> float:
    """Return the p-value of the lag-1 autocorrelation of the symbols."""
    centred = values - values.mean()
    sum_of_squares = float(centred @ centred)
    if not sum_of_squares:
        return 0.0
    correlation = float(centred[1:] @ centred[:-1]) / sum_of_squares
    return _two_sided_p_value((correlation + 1 / len(values)) * math.sqrt(len(values)))


def randomness_p_value(token: str, encoding: str) -> float:
    """Run all randomness tests on `token` and combine their p-values with Simes' method."""
    alphabet = ENCODINGS[encoding]
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    values = np.frombuffer(token.encode().translate(translation_table), np.uint8)
    p_values = [
        symbol_uniformity_p_value(values, len(alphabet)),
        class_uniformity_p_value(values, alphabet),
        runs(values, len(alphabet)),
        serial_correlation_p_value(values),
    ]
    return min(p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), 1))
