"""Ragged arrays stored as flat values and offsets, so NumPy operations are vectorized over a whole batch."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split values into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Group values by row index. ``row_indices`` must be sorted in ascending order."""
        return cls.from_lengths(values, np.bincount(row_indices, minlength=n_rows))

    @classmethod
    def from_text(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_list(cls, lists: pa.Array) -> "Ragged":
        """Build rows from a numeric Arrow list array. Nulls become empty rows."""
        return cls.from_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def heads(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        return Ragged.from_lengths(
            self.values[concat_ranges(self.offsets[row_indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(len(self), dtype)
        totals[self.lengths > 0] = np.add.reduceat(self.values, self.heads, dtype=dtype)
        return totals

    def padded(self, before: int, after: int | np.ndarray, fill_value: int) -> "Ragged":
        """Pad both ends of each row with ``fill_value``."""
        lengths = self.lengths + before + after
        result = Ragged.from_lengths(
            np.full(lengths.sum(), fill_value, self.values.dtype), lengths
        )
        result.values[concat_ranges(result.offsets[:-1] + before, self.lengths)] = (
            self.values
        )
        return result

    def window_starts(self, width: int) -> "Ragged":
        """For each row, return the start indices in ``values`` of all full sliding windows of size ``width``."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return Ragged.from_lengths(concat_ranges(self.offsets[:-1], counts), counts)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_list(self, values: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, optionally substituting ``values`` under the same offsets."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values if values is None else values
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts - ends + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changes


def factorize_columns(*columns: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct combination of column values. Values must be in ``[0, 2**31)``."""
    ids = columns[0].astype(np.int64)
    for column in columns[1:]:
        ids = pd.factorize(ids << 32 | column)[0]
    return ids


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
