"""Variable-length rows stored in a flat NumPy array, using Arrow's values-and-offsets layout."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True, eq=False)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Return a zero-copy view of each text's UTF-8 bytes. Nulls become empty rows."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Convert an Arrow array of numeric lists. Nulls become empty rows."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        return gather(self.values, self.offsets[indices], self.lengths[indices])

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row to one value with ``ufunc``. Empty rows give 0."""
        result = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def repeats(self) -> np.ndarray:
        """Return a mask of the values that equal the previous value in their row."""
        mask = np.zeros(len(self.values) + 1, bool)
        mask[1:-1] = self.values[1:] == self.values[:-1]
        mask[self.offsets] = False
        return mask[:-1]

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(~sorted_rows.repeats())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_texts(self) -> pa.Array:
        buffers = pa.py_buffer(self.offsets.astype(np.int64)), pa.py_buffer(self.values)
        return pa.LargeStringArray.from_buffers(len(self), *buffers)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return an array whose row ``i`` is ``lengths[i]`` consecutive integers from ``starts[i]``."""
    offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Gather the slices of ``values`` given by ``starts`` and ``lengths``, one per row."""
    positions = ranges(starts, lengths)
    return positions.with_values(values[positions.values])


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )
