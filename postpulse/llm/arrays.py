"""NumPy utilities for vectorised operations on variable-length rows."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, rows: pa.Array | Iterable[str | bytes | None]) -> "Ragged":
        """Build byte rows from strings (as UTF-8) or binary values. Nulls become empty rows."""
        if not isinstance(rows, pa.Array):
            rows = pa.array(rows, pa.large_binary())
        rows = rows.cast(pa.large_binary()).fill_null(b"")
        if not len(rows):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, values = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(values or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row in `values`."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return np.bincount(self.row_numbers(), self.values, len(self))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def view(self, dtype: np.typing.DTypeLike) -> "Ragged":
        """Reinterpret the underlying buffer as another dtype."""
        values = np.ascontiguousarray(self.values).view(dtype)
        return Ragged(values, self.offsets * self.values.itemsize // values.itemsize)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return an Arrow binary array holding the raw bytes of each row."""
        raw = self.view(np.uint8)
        buffers = [None, pa.py_buffer(raw.offsets), pa.py_buffer(raw.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> list[str]:
        """Decode each row as UTF-8, replacing invalid bytes with U+FFFD."""
        return [str(row.data, "utf-8", "replace") for row in self]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths`, with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for integers."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def pack_byte_ngrams(data: np.ndarray, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Pack the byte n-gram at each offset into one `dtype` integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,)).copy()


def sliding_windows(
    rows: Ragged, stride: int, left_context: int, right_context: int, pad_value: int
) -> Ragged:
    """Split each row into windows of `stride` values plus left and right context.

    The result's values form a matrix with one row per window. Positions outside an input row are
    filled with `pad_value`, never with another row's values. An empty row yields one window of
    padding.
    """
    window_counts = np.maximum(-(-rows.lengths // stride), 1)
    padded_offsets = lengths_to_offsets(
        left_context + window_counts * stride + right_context
    )
    padded = np.full(
        padded_offsets[-1] + left_context + stride + right_context,
        pad_value,
        rows.values.dtype,
    )
    for offset, row in zip((padded_offsets + left_context).tolist(), rows):
        padded[offset : offset + len(row)] = row
    window_starts = np.repeat(
        padded_offsets[:-1], window_counts
    ) + stride * concat_ranges(0, window_counts)
    all_windows = np.lib.stride_tricks.sliding_window_view(
        padded, left_context + stride + right_context
    )
    return Ragged.of_lengths(all_windows[window_starts], window_counts)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
