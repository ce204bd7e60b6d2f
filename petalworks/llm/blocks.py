"""Arrow and NumPy helpers that keep per-task memory usage bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. Oversized items get their own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop_at_limit = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, side="right"
        )
        stop = max(start + 1, int(stop_at_limit))
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `limit` bytes of text. Oversized texts get their own."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into blocks with at most `limit` bytes in `column`, or one oversized row."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], limit):
            yield batch[row_slice]


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each maximal run of consecutive equal values."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the indices `0 .. size - 1` for each group size, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
