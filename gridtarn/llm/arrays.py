"""Flat numpy arrays as tasks use them: ragged rows, hashing, and passage to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of all runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """The sum of each run, which is 0 for an empty one. The runs must cover all values."""
    filled = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(filled), dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``; a heavier element is a slice of its own."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of unsigned 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each run of ``values``, which are not copied."""
    borders = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(borders), pa.py_buffer(values)],
    )


def pack_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """One row per distinct key below 2**31, with that key's values of each column packed in their order."""
    order = np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    distinct, counts = np.unique(keys, return_counts=True)
    return {
        name: distinct,
        **{
            own: pack_binary(values[order], lengths_to_offsets(counts))
            for own, values in columns.items()
        },
    }


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """The numbers packed in the values of a binary column, one row after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
