"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.kernels.arrays import (
    group_numbers,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from riskframe.llm.kernels.links import label_components

PASSED_SCHEMA = "node long, space long, filter long"
VERIFIED_SCHEMA = "node long, links long, id long, other long"
FILTER_TILE_KEYS = ("space", "filter", "low", "high")

FILTERS_PASSED_PER_CODE = 2
FILTERS_PER_VECTOR = 32
MAX_WORDS_PER_BLOCK = 1024
# Shorter vectors are padded with zeros, so that each block has room for many directions.
MIN_DIMENSION = 64
_TRIALS = 4000
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CapFilters:
    """A set of product codes, each splitting a randomly rotated space into blocks with their own codewords.

    A filter combines one codeword per block, so ``words[code, block, word]`` defines many unit directions.
    A unit vector passes a filter when their inner product is at least ``height``.
    """

    words: np.ndarray
    height: float

    @classmethod
    def design(
        cls, vectors: int, dimension: int, cosine: float, miss_rate: float, seed: int
    ) -> CapFilters:
        """Build filters that target a false negative rate of ``miss_rate`` for pairs with similarity ``cosine``.

        The filter count scales with the number of ``vectors``, so unrelated vectors rarely collide.
        The recall of a single code is estimated on random pairs. Because codes are randomly rotated,
        the estimate holds for any data.
        """
        rng = np.random.default_rng(seed)
        dimension = max(dimension, MIN_DIMENSION)
        num_filters = FILTERS_PER_VECTOR * max(vectors, 32)
        num_blocks = max(2, math.ceil(math.log(num_filters, MAX_WORDS_PER_BLOCK)))
        shape = num_blocks, math.ceil(num_filters ** (1 / num_blocks)), dimension

        first, orthogonal = _l2_normalize(rng.standard_normal((2, _TRIALS, dimension)))
        orthogonal = _l2_normalize(
            orthogonal - first * (orthogonal * first).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        trial = cls(
            _random_code(rng, *shape)[None],
            math.sqrt(2 * math.log(num_filters) / dimension),
        )
        while (
            len(trial.decode(first[:_VECTOR_BATCH_SIZE])[0])
            < FILTERS_PASSED_PER_CODE * _VECTOR_BATCH_SIZE
        ):
            trial = cls(trial.words, 0.99 * trial.height)
        matched_rows = {
            row
            for row, _ in set(zip(*trial.decode(first)))
            & set(zip(*trial.decode(second)))
        }
        num_codes = math.ceil(
            math.log(miss_rate) / math.log1p(-max(len(matched_rows), 1) / (_TRIALS + 1))
        )
        return cls(
            np.stack([_random_code(rng, *shape) for _ in range(num_codes)]),
            trial.height,
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all passing pairs, without enumerating every filter.

        Codewords are selected block by block. A candidate is pruned as soon as its score cannot reach
        ``height`` even with the best codewords of the remaining blocks.
        """
        unit_vectors = unit_vectors.astype(np.float32)
        matches = []
        for code_index, code in enumerate(self.words):
            scores = unit_vectors @ code.transpose(0, 2, 1)
            max_scores = scores.max(axis=2)
            max_slack = max_scores.sum(axis=0) - self.height
            rows, filters, slack = (
                np.arange(len(unit_vectors)),
                np.full(len(unit_vectors), code_index),
                max_slack,
            )
            for block_scores, block_max in zip(scores, max_scores):
                word_rows, words = np.nonzero(
                    block_scores >= (block_max - max_slack)[:, None]
                )
                counts = np.bincount(word_rows, minlength=len(unit_vectors))
                words = words[
                    concat_ranges(sizes_to_offsets(counts)[rows], counts[rows])
                ]
                rows, filters, slack = (
                    np.repeat(array, counts[rows]) for array in (rows, filters, slack)
                )
                filters, slack = (
                    filters * code.shape[1] + words,
                    slack - block_max[rows] + block_scores[rows, words],
                )
                rows, filters, slack = (
                    rows[slack >= 0],
                    filters[slack >= 0],
                    slack[slack >= 0],
                )
            matches.append(np.stack([rows, filters]))
        return tuple(np.concatenate(matches, axis=1))

    def passed(self, batch: pa.RecordBatch) -> list:
        """Return the ``PASSED_SCHEMA`` columns, with one row per filter that an input row's ``vector`` passes."""
        matches = []
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            unit_vectors = normalize_and_pad(
                batch["vector"].slice(start, _VECTOR_BATCH_SIZE), self.words.shape[-1]
            )
            rows, filters = self.decode(unit_vectors)
            matches.append(np.stack([start + rows, filters]))
        rows, filters = np.concatenate(matches, axis=1)
        return [batch["node"].take(rows), batch["space"].take(rows), filters]


def verify_tiles(cosine: float, batch: pa.RecordBatch) -> list:
    """Return the ``VERIFIED_SCHEMA`` columns: each matched row's neighbor count and component id per tile.

    Rows must be sorted by tile and ``block``. A pair is counted only under the lowest filter shared by both
    rows' ``filters``, which deduplicates pairs without materializing them.
    """
    unit_vectors = normalize_and_pad(
        batch["vector"], pc.max(pc.list_value_length(batch["vector"])).as_py()
    )
    node, ids, copies, block, filter_ids = (
        batch[col].to_numpy() for col in ("node", "id", "copies", "block", "filter")
    )
    tile_starts = np.flatnonzero(run_starts(group_numbers(batch, FILTER_TILE_KEYS)))
    low, high = (batch[col].to_numpy()[tile_starts] for col in ("low", "high"))
    link_counts = np.zeros(len(batch), np.int64)
    component_ids = ids.copy()
    for rows, low_block, high_block in zip(
        np.split(np.arange(len(batch)), tile_starts[1:]), low, high
    ):
        left, right = rows[block[rows] == low_block], rows[block[rows] == high_block]
        is_match = (unit_vectors[left] @ unit_vectors[right].T >= cosine) & (
            left[:, None] < right
        )
        if is_match.any():
            earlier_filters = _filter_indicator_matrix(
                batch["filters"].slice(rows[0], len(rows)), filter_ids[rows[0]]
            )
            is_match &= (
                earlier_filters[left - rows[0]] @ earlier_filters[right - rows[0]].T
                == 0
            )
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            endpoints = (
                side[indices] - rows[0]
                for side, indices in zip((left, right), np.nonzero(is_match))
            )
            component_ids[rows] = ids[rows[label_components(len(rows), *endpoints)]]
    return [
        column[link_counts > 0] for column in (node, link_counts, ids, component_ids)
    ]


def normalize_and_pad(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return the vectors as a float64 matrix, L2-normalized and zero-padded to ``dimension``."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scaling by a power of two is lossless, and avoids overflow or underflow when squaring extreme values.
    return _l2_normalize(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def _filter_indicator_matrix(filters: pa.ListArray, upper_bound: int) -> np.ndarray:
    """Build a row-by-filter indicator matrix for the filter ids below ``upper_bound``."""
    filter_ids = filters.flatten().to_numpy()
    rows = np.repeat(np.arange(len(filters)), np.diff(filters.offsets))
    distinct_ids, columns = np.unique(
        filter_ids[filter_ids < upper_bound], return_inverse=True
    )
    indicators = np.zeros((len(filters), len(distinct_ids)), np.float32)
    indicators[rows[filter_ids < upper_bound], columns] = 1
    return indicators


def _random_code(
    rng: np.random.Generator, blocks: int, words: int, dimension: int
) -> np.ndarray:
    block_bases = np.array_split(
        np.linalg.qr(rng.standard_normal((dimension, dimension)))[0].T, blocks
    )
    code = [
        _l2_normalize(rng.standard_normal((words, len(basis)))) @ basis
        for basis in block_bases
    ]
    return (np.stack(code) / math.sqrt(blocks)).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
