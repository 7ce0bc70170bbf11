"""Ragged arrays and NumPy helpers for vectorized batch processing within tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored as a flat array of values with row offsets.

    Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_strings(cls, column: pa.Array) -> "Ragged":
        """Build rows of bytes from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, column: pa.Array, field: str | None = None) -> "Ragged":
        """Build rows of numbers from a list column, or from one field of its struct elements.

        Null lists become empty rows, and null elements become -1.
        """
        values = column.flatten() if field is None else column.flatten().field(field)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(values.fill_null(-1).to_numpy(), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def edges(self) -> np.ndarray:
        """Return a boolean mask of length ``len(values) + 1`` that marks the row boundaries."""
        is_boundary = np.zeros(len(self.values) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into output row ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row to a float with ``ufunc``. Empty rows reduce to 0."""
    result = np.zeros(len(offsets) - 1)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    result[nonempty_rows] = ufunc.reduceat(
        values, offsets[nonempty_rows], dtype=np.float64
    )
    return result


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit values into one 64-bit hash."""
    return mix64(mix64(first) ^ second)
