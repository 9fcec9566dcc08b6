"""Partial aggregation for a correlation matrix: per-partition moments of every pair of columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PARTIAL_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, m2_a double, m2_b double, comoment double"

# A sum of squared deviations below this fraction of the sum of squares has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class PairwiseMoments(NamedTuple):
    """Square matrices whose entry [i, j] describes column i over the rows where both i and j are non-missing."""

    count: np.ndarray
    mean: np.ndarray
    m2: np.ndarray
    comoment: np.ndarray


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of double arrays to one row per column pair, holding one batch in memory at a time."""
    batch_moments = (
        compute_pairwise_moments(
            batch[0].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        )
        for batch in filter(len, batches)
    )
    first = next(batch_moments, None)
    if first is None:
        return
    count, mean, m2, comoment = reduce(merged, batch_moments, first)
    a, b = (index.astype(np.int32) for index in np.triu_indices(len(count), 1))
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": count[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "m2_a": m2[a, b],
            "m2_b": m2[b, a],
            "comoment": comoment[a, b],
        }
    )


def compute_pairwise_moments(values: np.ndarray) -> PairwiseMoments:
    """Compute the pairwise moments of a batch with four matrix products, treating NaN as missing.

    Each column is first centred on its median, so a constant column becomes exactly zero. A pair whose
    complete rows lie far from that median is recomputed separately, using the median of those rows.
    """
    present = ~np.isnan(values)
    median_index = np.maximum(present.sum(axis=0) - 1, 0) // 2
    median = np.take_along_axis(np.sort(values, axis=0), median_index[None, :], axis=0)
    centred = np.where(present, values - median, 0.0)
    mask = present.astype(np.float64)

    count = mask.T @ mask
    total = centred.T @ mask
    sum_squares = np.square(centred).T @ mask
    offset = total / np.maximum(count, 1)
    moments = PairwiseMoments(
        count=count,
        mean=np.where(count > 0, median.T + offset, 0.0),
        m2=sum_squares - total * offset,
        comoment=centred.T @ centred - total * offset.T,
    )

    imprecise = moments.m2 < sum_squares * _CANCELLATION_THRESHOLD
    for pair in np.argwhere(np.triu(imprecise | imprecise.T, 1)):
        recomputed = compute_pairwise_moments(
            values[:, pair][present[:, pair].all(axis=1)]
        )
        for matrix, pair_matrix in zip(moments, recomputed):
            matrix[pair, pair[::-1]] = pair_matrix[0, 1], pair_matrix[1, 0]
    return moments


def merged(left: PairwiseMoments, right: PairwiseMoments) -> PairwiseMoments:
    """Merge the moments of two batches (Chan, Golub and LeVeque, 1979)."""
    count = left.count + right.count
    right_fraction = right.count / np.maximum(count, 1)
    delta = right.mean - left.mean
    weight = left.count * right_fraction
    return PairwiseMoments(
        count=count,
        mean=left.mean + delta * right_fraction,
        m2=left.m2 + right.m2 + weight * delta * delta,
        comoment=left.comoment + right.comoment + weight * delta * delta.T,
    )
