"""Batches of byte strings as flat NumPy arrays, and Spark functions that process such batches.

A ragged array is stored as its concatenated `values` plus `offsets`: row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Limit the input size, because kernels use a few dozen bytes of memory per input byte.
SLICE_BYTES = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as valid UTF-8 bytes, treating null as empty."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def apply_kernel(
    kernel: Kernel, values: Column, result_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `kernel` to binary `values` as an Arrow UDF, in slices of bounded size."""

    def run(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch[rows]) for rows in iter_slices(batch, slice_bytes)]
        )

    return arrow_udf(run, result_type)(values)


def iter_slices(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` bytes. A larger row gets its own slice."""
    _, offsets = flatten(strings)
    start = 0
    while start < len(strings):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of binary `strings`, and their row offsets."""
    _, offset_buffer, data = strings.buffers()
    dtype = np.int64 if pa.types.is_large_binary(strings.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype)[strings.offset :][
        : len(strings) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary string per row."""
    if values.nbytes >= 2**31:
        raise OverflowError("A single value may not be larger than 2 GiB")
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_list(strings: pa.Array) -> list[bytes]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value of a ragged array within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=np.int64
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
