"""Helpers for index arithmetic on flat arrays and for rebatching Arrow streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 * 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    prefix_sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def segments_to_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return segments_to_lists(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose row sizes sum to roughly ``target_size``. Rows are never split."""
    starts = np.flatnonzero(run_starts(sizes_to_offsets(row_sizes)[:-1] // target_size))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def group_numbers(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the zero-based group index of each row in a batch sorted by ``keys``."""
    return np.cumsum(run_starts(*(batch[key].to_numpy() for key in keys))) - 1


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to roughly ``BATCH_BYTES``, skipping empty batches."""
    for batch in filter(len, batches):
        rows_per_batch = max(1, len(batch) * BATCH_BYTES // batch.nbytes)
        for start in range(0, len(batch), rows_per_batch):
            yield batch.slice(start, rows_per_batch)


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch like ``small_batches`` without splitting a group. Rows must be sorted by the integer ``keys``."""
    pending = []
    for batch in small_batches(batches):
        combined_batch = pa.concat_batches([*pending, batch])
        group_ids = group_numbers(combined_batch, keys)
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if last_group_start:
            yield combined_batch.slice(0, last_group_start)
        pending = [combined_batch.slice(last_group_start)]
    yield from pending
