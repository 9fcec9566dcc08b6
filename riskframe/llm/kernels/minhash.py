"""Shingling, b-bit MinHash signatures (Li and König, 2010), and exact and estimated Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.kernels.arrays import (
    lists_to_matrix,
    sizes_to_offsets,
    concat_ranges,
    matrix_to_lists,
    run_starts,
    mix64,
    segment_sums,
)
from riskframe.llm.kernels.words import hash_texts, split_words, window_hashes

SKETCH_SCHEMA = "n_shingles long, set_high long, set_low long, signature array<long>, bands array<long>"

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """Match texts whose shingles of ``shingle_words`` words have a Jaccard similarity of at least ``percent / 100``.

    The signature stores the low ``bits`` bits of each of ``minima`` min-hashes, and every ``band_rows``
    full-width min-hashes form an LSH band. With the defaults, a pair exactly at the threshold has a
    one-in-a-million chance of sharing no band, and about the same chance of being underestimated by more
    than ``margin`` standard deviations.
    """

    shingle_words: int = 5
    percent: int = 75
    minima: int = 256
    bits: int = 2
    band_rows: int = 5
    margin: float = 5.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.minima % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "a signature needs a multiple of 64 minima, and 1 to 8 bits of each"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as one flat array, with per-text offsets."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
        starts = sizes_to_offsets(words.counts() + self.shingle_words)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], words.counts())] = hash_texts(
            words.vocabulary
        )[words.codes]
        counts = np.maximum(words.counts() - self.shingle_words + 1, words.counts() > 0)
        shingles = window_hashes(padded_hashes, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]
        offsets = sizes_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_distinct = run_starts(shingles, np.repeat(np.arange(len(texts)), counts))
        return shingles[is_distinct], sizes_to_offsets(
            segment_sums(is_distinct, offsets)
        )

    def sketch(self, texts: pa.Array) -> list:
        """Return the ``SKETCH_SCHEMA`` columns: shingle count, 128-bit set digest, packed signature and band keys."""
        shingles, offsets = self.shingle_sets(texts)
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        values = (shingles >> 32).astype(np.uint32)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.minima, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((self.minima, len(texts)), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, multipliers):
            row[is_nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        # The low bits of a product depend only on the low bits of its factors, so mix the min-hashes first.
        min_hashes = mix64(
            np.ascontiguousarray(min_hashes.T)
            | np.arange(self.minima, dtype=np.uint64) << 32
        )

        bit_planes = np.unpackbits(
            min_hashes.astype(np.uint8)[:, None],
            axis=1,
            count=self.bits,
            bitorder="little",
        )
        signatures = np.packbits(bit_planes.reshape(len(texts), -1), axis=1).view(
            np.int64
        )
        bands = min_hashes[:, : self.minima - self.minima % self.band_rows].reshape(
            len(texts), -1, self.band_rows
        )
        digests = [
            segment_sums(hashes, offsets, np.uint64).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        ]
        return [
            np.diff(offsets),
            *digests,
            matrix_to_lists(signatures),
            matrix_to_lists(bands.sum(axis=2).view(np.int64)),
        ]

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from signatures, correcting for random collisions in the low bits."""
        bit_planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(len(left), self.bits, self.minima // 64)
        )
        match_rate = (
            1
            - np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(axis=1)
            / self.minima
        )
        return (match_rate - self._chance) / (1 - self._chance)

    def plausible(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that uses ``signature`` to check whether row pairs could meet the similarity threshold."""
        signatures = lists_to_matrix(batch["signature"])
        expected_match_rate = self._chance + (1 - self._chance) * self.percent / 100
        std_dev = math.sqrt(
            expected_match_rate * (1 - expected_match_rate) / self.minima
        ) / (1 - self._chance)
        min_estimate = self.percent / 100 - self.margin * std_dev
        return (
            lambda left, right: self.estimate(signatures[left], signatures[right])
            >= min_estimate
        )

    def confirmed(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that verifies ``plausible`` row pairs by the exact Jaccard similarity of their ``text``."""
        is_candidate = self.plausible(batch)
        shingles, offsets = self.shingle_sets(batch["text"])
        encoded = pa.array(shingles).dictionary_encode()
        codes = encoded.indices.to_numpy()
        sizes = np.diff(offsets)
        in_left_set = np.zeros(len(encoded.dictionary), bool)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            intersection_sizes = np.zeros(len(left), np.int64)
            candidate_pairs = np.flatnonzero(is_candidate(left, right))
            for pair_group in np.split(
                candidate_pairs, np.flatnonzero(run_starts(left[candidate_pairs]))
            )[1:]:
                left_row = left[pair_group[0]]
                right_rows = right[pair_group]
                left_codes = codes[offsets[left_row] : offsets[left_row + 1]]
                in_left_set[left_codes] = True
                is_shared = in_left_set[
                    codes[concat_ranges(offsets[right_rows], sizes[right_rows])]
                ]
                intersection_sizes[pair_group] = segment_sums(
                    is_shared, sizes_to_offsets(sizes[right_rows])
                )
                in_left_set[left_codes] = False
            return 100 * intersection_sizes >= self.percent * (
                sizes[left] + sizes[right] - intersection_sizes
            )

        return is_similar

    @property
    def _chance(self) -> float:
        return 2.0**-self.bits
