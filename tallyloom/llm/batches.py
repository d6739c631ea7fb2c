"""Run NumPy kernels over Arrow batches, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Kernels allocate several numbers per input byte, so this limit bounds Python worker memory.
SLICE_BYTES = 2 * 2**20


class RaggedArray(NamedTuple):
    """Numeric lists in one flat array. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return per-list sums of an integer or Boolean array aligned with ``values``."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices costing at most ``budget``, excluding their last item."""
    splits = np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // budget)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(costs)])
    )


def byte_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``SLICE_BYTES``, keeping values whole."""
    return bounded_slices(pc.binary_length(values).fill_null(0).to_numpy(), SLICE_BYTES)


def unpack(values: pa.Array, dtype=np.uint8) -> RaggedArray:
    """View a string or binary array as a ragged numeric array. Nulls become empty lists."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(
        raw.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
    )


def pack(lists: RaggedArray) -> pa.Array:
    """Pack each list into one binary value; the inverse of ``unpack``."""
    values = np.ascontiguousarray(lists.values)
    offsets = lists.offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each string."""
    joined = unpack(texts).values.tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)
    )


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply a kernel as an Arrow UDF. The kernel should return one small value per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[rows]) for rows in byte_slices(texts)])

    return arrow_udf(apply_in_slices, return_type)(sanitize_text(text))
