"""Word shingle hashing, MinHash signatures and exact Jaccard similarity for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adledger.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
    to_numpy,
)

# MinHash signature length: the number of independently sampled shingles that represent a set.
NUM_MINHASHES = 128

# Bits of each MinHash value that are kept in a sketch (b-bit MinHash).
SKETCH_BITS = 4

_MINHASH_MULTIPLIERS = splitmix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | 1

# Shingles per MinHash batch, small enough to fit in the CPU cache.
_SHINGLES_PER_BATCH = 2**15

_COLUMNS_PER_BATCH = 2048


def hash_shingles(texts: pa.Array, words_per_shingle: int) -> RaggedArray:
    """Return the 64-bit hash of every lowercased word n-gram, in order and including duplicates.

    A text with fewer than `words_per_shingle` words yields one shingle of all its words. A text
    with no words yields none.
    """
    words, word_indices = split_words(pc.utf8_lower(texts))
    word_bytes = to_numpy(words.cast(pa.large_binary())).tolist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    lengths = word_indices.lengths
    padding = words_per_shingle - 1
    starts = lengths_to_offsets(lengths + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[word_indices.values]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(words_per_shingle):
        window_hashes *= 0x9E3779B97F4A7C15
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(lengths - padding, lengths > 0)
    return RaggedArray(
        splitmix64(window_hashes[concat_ranges(starts[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def compute_fingerprints(shingles: RaggedArray) -> list[bytes | None]:
    """Return a digest per text, equal for identical word sequences and None if it has no words."""
    return [
        xxhash.xxh3_128_digest(row) if len(row) else None for row in shingles.rows()
    ]


def compute_minhashes(shingles: RaggedArray) -> np.ndarray:
    """Return 32-bit MinHash signatures as an array of shape (texts, `NUM_MINHASHES`).

    The probability that two texts match in a given column equals their Jaccard similarity.
    """
    minhashes = np.zeros((NUM_MINHASHES, len(shingles.offsets) - 1), np.uint64)
    nonempty_rows = np.flatnonzero(shingles.lengths)
    split_points = (
        np.flatnonzero(np.diff(shingles.offsets[nonempty_rows] // _SHINGLES_PER_BATCH))
        + 1
    )
    for rows in np.split(nonempty_rows, split_points) if len(nonempty_rows) else []:
        starts = shingles.offsets[rows]
        values = shingles.values[starts[0] : shingles.offsets[rows[-1] + 1]]
        starts = starts - starts[0]
        minhashes[:, rows] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _MINHASH_MULTIPLIERS
        ]
    return splitmix64(minhashes.T).astype(np.int32, order="C")


def compute_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Pack the low `SKETCH_BITS` bits of each MinHash value into 64-bit words."""
    bits = np.hstack([(minhashes >> shift) & 1 for shift in range(SKETCH_BITS)]).astype(
        np.uint8
    )
    return np.packbits(bits, axis=1).view(np.int64)


def find_majority_shingles(shingles: RaggedArray) -> np.ndarray:
    """Return the distinct shingles that occur in more than half of the texts."""
    unique_per_text = np.concatenate([np.unique(row) for row in shingles.rows()])
    values, doc_freqs = np.unique(unique_per_text, return_counts=True)
    return values[2 * doc_freqs > len(shingles.lengths)]


def jaccard_to_set(shingles: RaggedArray, reference_set: np.ndarray) -> np.ndarray:
    """Return each text's exact Jaccard similarity to a reference set of distinct shingles."""

    def jaccard(shingle_set: np.ndarray) -> float:
        intersection_size = len(
            np.intersect1d(shingle_set, reference_set, assume_unique=True)
        )
        return intersection_size / max(
            len(shingle_set) + len(reference_set) - intersection_size, 1
        )

    return np.array([jaccard(np.unique(row)) for row in shingles.rows()])


def _first_occurrence_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(sorted_keys[0]), bool)
    mask[:1] = True
    for key in sorted_keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def jaccard_matrix(
    shingles: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between the sets at rows `left` and `right`.

    Intersection sizes are computed as a product of incidence matrices. Shingles that occur in
    exactly the same sets, such as those of a shared passage, are merged into one weighted column.
    """
    num_sets = len(shingles.offsets) - 1
    order = np.argsort(shingles.values, kind="stable")
    values = shingles.values[order]
    set_ids = np.repeat(np.arange(num_sets), shingles.lengths)[order]
    is_first = _first_occurrence_mask(values, set_ids)
    values = values[is_first]
    set_ids = set_ids[is_first]
    sizes = np.bincount(set_ids, minlength=num_sets)

    starts = np.flatnonzero(_first_occurrence_mask(values))
    doc_freqs = np.diff(starts, append=len(values))
    membership_hashes = np.add.reduceat(
        splitmix64(np.arange(1, num_sets + 1, dtype=np.uint64))[set_ids], starts
    )
    shared = np.flatnonzero(doc_freqs > 1)
    _, first_indices, weights = np.unique(
        membership_hashes[shared], return_index=True, return_counts=True
    )

    intersections = np.zeros((len(left), len(right)))
    for offset in range(0, len(first_indices), _COLUMNS_PER_BATCH):
        columns = shared[first_indices[offset : offset + _COLUMNS_PER_BATCH]]
        incidence = np.zeros((num_sets, len(columns)))
        rows = set_ids[concat_ranges(starts[columns], doc_freqs[columns])]
        incidence[rows, np.repeat(np.arange(len(columns)), doc_freqs[columns])] = 1
        intersections += (
            incidence[left] * weights[offset : offset + len(columns)]
        ) @ incidence[right].T
    intersections = np.where(left[:, None] == right, sizes[right], intersections)
    return intersections / np.maximum(
        sizes[left, None] + sizes[right] - intersections, 1
    )
