"""NumPy views of Arrow batches for vectorized byte- and word-level processing within a task.

A ragged array is a flat array with row offsets in ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 1 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries to at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as a ragged array. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column to avoid per-element serialization in Spark."""
    offsets = (np.asarray(bounds, np.int64) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def element_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row independently, so rounding error doesn't depend on other rows. An empty row sums to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and each position where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the frequency of each element's value in ``keys``."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Test 64-bit hashes for membership in a sorted array. A prefix lookup table avoids most binary searches."""
    prefix_table = np.zeros(1 << 20, bool)
    prefix_table[(sorted_keys >> np.uint64(44)).view(np.int64)] = True
    mask = prefix_table[(keys >> np.uint64(44)).view(np.int64)]
    candidates = keys[mask]
    mask[mask] = (
        sorted_keys[
            np.searchsorted(sorted_keys, candidates).clip(max=len(sorted_keys) - 1)
        ]
        == candidates
    )
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * GOLDEN_RATIO_64 + right.astype(np.uint64, copy=False))
