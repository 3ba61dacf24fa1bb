"""Helpers for converting between Arrow batches and flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly with the SplitMix64 finalizer. Distinct inputs never collide."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a flattened array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all items."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def prefix_mask(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``counts`` elements of each item in a flattened array."""
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack((counts, lengths - counts)).ravel(),
    )


def window_start_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions in a flattened array where a window of ``width`` fits within one item."""
    return prefix_mask(lengths, np.maximum(lengths - width + 1, 0))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including ``len(data)``, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    buffers = (
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values.tobytes()),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split the items into consecutive slices, each costing less than ``budget`` plus the cost of its last item."""
    starts = np.flatnonzero(changes(lengths_to_offsets(costs)[:-1] // budget))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds at most roughly ``max_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in slice_by_cost(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
