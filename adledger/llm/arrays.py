"""Arrow and NumPy helpers for the work that a task does on one batch of rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a task works on at once. Working arrays take some tens of times as much memory.
SLICE_BYTES = 2 * 2**20

# What a row counts for besides its text, so that many empty texts also fill a slice.
_ROW_OVERHEAD_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when they are laid end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class RaggedArray(NamedTuple):
    """Rows of differing length: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Each row, as a view."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sums(self) -> np.ndarray:
        """The sum of each row, 0 for an empty one."""
        sums = np.zeros(len(self.offsets) - 1)
        filled = self.lengths > 0
        sums[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=np.float64
        )
        return sums

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Replace every value by the whole row of `table` that it numbers."""
        lengths = table.lengths[self.values]
        values = table.values[concat_ranges(table.offsets[self.values], lengths)]
        return RaggedArray(values, lengths_to_offsets(lengths)[self.offsets])

    def ended_with(self, value: int) -> RaggedArray:
        """These rows, each with one more value at its end."""
        values = np.insert(self.values, self.offsets[1:], value)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def to_arrow(self) -> pa.ListArray:
        """These rows as an Arrow array of lists."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow array's values, without a copy where that is possible."""
    return values.to_numpy(zero_copy_only=False)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    values = to_numpy(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // len(vectors))


def matrices_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length that occurs among some lists: their row numbers, and their matrix."""
    lengths = to_numpy(pc.list_value_length(vectors))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, to_matrix(vectors.take(rows))


def strings_to_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of strings that are not null."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def to_binary_array(rows: RaggedArray) -> pa.Array:
    """The memory of each row as one binary value."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows.offsets) - 1, buffers)


def slice_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """A batch in runs of whole rows whose column `text` holds about `slice_bytes`."""
    sizes = to_numpy(pc.binary_length(batch["text"])) + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[1:] // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """The distinct words between ASCII white space, and each text as their numbers.

    Most words of a batch are repeats, so whatever is done per distinct word costs little.
    """
    parts = pc.ascii_split_whitespace(texts)
    words = parts.values
    offsets = to_numpy(parts.offsets).astype(np.int64)
    blank = to_numpy(pc.binary_length(words)) == 0
    if blank.any():
        words = words.filter(~blank)
        offsets = offsets - np.flatnonzero(blank).searchsorted(offsets)
    encoded = words.dictionary_encode()
    return encoded.dictionary, RaggedArray(
        to_numpy(encoded.indices).astype(np.intp), offsets
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers, by the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
