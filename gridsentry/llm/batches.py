"""Utilities for running NumPy kernels on text columns in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Ragged:
        """Split ``values`` into rows of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Build from an Arrow list array. Nulls become empty rows."""
        return cls.of_sizes(
            lists.flatten().to_numpy(zero_copy_only=False), _row_sizes(lists)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Ragged:
        """Build from the UTF-8 bytes of each string. Nulls become empty rows."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the rows at ``indices``, in that order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices(*columns: pa.Array, size: int = SLICE_BYTES) -> Iterator[list[pa.Array]]:
    """Split the columns at row boundaries into slices of about ``size`` bytes of text."""
    starts = sizes_to_offsets(sum(_row_sizes(column) + 1 for column in columns))[:-1]
    boundaries = np.flatnonzero(np.diff(starts // size)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(starts)]):
        yield [column.slice(start, end - start) for column in columns]


def coalesce_arrays(arrays: Iterable[pa.Array], size: int) -> Iterator[pa.Array]:
    """Concatenate consecutive arrays into batches of about ``size`` bytes."""
    pending: list[pa.Array] = []
    for array in filter(len, arrays):
        pending.append(array)
        if sum(part.nbytes for part in pending) >= size:
            batch, pending = pa.concat_arrays(pending), []
            yield batch
    if pending:
        yield pa.concat_arrays(pending)


def batched_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to :func:`slices` of its arguments."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(*batch) for batch in slices(*columns)])

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, return_type)


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)
