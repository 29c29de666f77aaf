"""Ragged arrays that store texts and lists as flat NumPy arrays, for processing in bounded chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Intermediate arrays use a few dozen bytes per value, so this chunk size keeps them under 100 MB.
CHUNK_VALUES = 2**21


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, array: pa.Array) -> RaggedArray:
        """Create a zero-copy view of an Arrow array's bytes. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def stretch(self, start: int, stop: int) -> RaggedArray:
        """Slice the flat values to ``[start, stop)``, clipping each row. Rows outside the range become empty."""
        return RaggedArray(
            self.values[start:stop], self.offsets.clip(start, stop) - start
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices, which may repeat."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        result = RaggedArray.from_lengths(
            np.empty(lengths.sum(), self.values.dtype), lengths
        )
        for chunk in result.chunks():
            source_indices = np.repeat(
                starts[: len(chunk)] - chunk.offsets[:-1], chunk.lengths
            )
            source_indices += np.arange(len(source_indices))
            chunk.values[:], starts = self.values[source_indices], starts[len(chunk) :]
        return result

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def joined(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive bounds into a single row."""
        return RaggedArray(self.values, self.offsets[bounds])

    def chunks(self, max_values: int = CHUNK_VALUES) -> Iterator[RaggedArray]:
        """Yield all rows in order, in chunks of up to ``max_values`` values. A longer row gets its own chunk."""
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1,
            )
            yield self.rows(start, stop)
            start = stop

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[RaggedArray]:
    """Yield the texts from binary Arrow batches in chunks of bounded size."""
    for batch in batches:
        yield from RaggedArray.from_binary(batch).chunks()
