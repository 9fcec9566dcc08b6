"""Sparse word features and a cumulative-link (proportional odds) ordinal model (McCullagh, 1980)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.kernels.arrays import (
    segments_to_lists,
    matrix_to_lists,
    segment_sums,
)
from riskframe.llm.kernels.words import hash_texts, split_terms

FEATURES_SCHEMA = "features array<int>, counts array<int>"

# Feature values scale with 1 / sqrt(word count), with the count floored at SHORT_WORDS. The scale is 1 at TYPICAL_WORDS.
SHORT_WORDS = 100
TYPICAL_WORDS = 300


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model in which P(grade > ``grades[k]``) = logistic(score - ``thresholds[k]``).

    All thresholds share one score per text: the length-normalised sum of ``weights`` times ln(1 + count)
    over the word hashes in ``features``, which must be sorted.
    """

    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()
    grades: tuple[int, ...] = (0,)
    thresholds: tuple[float, ...] = ()

    def probabilities(self, texts: pa.Array) -> list:
        """Return a single column with the grade probabilities of each text."""
        rows, columns, values = design_matrix(
            *word_features(texts), np.array(self.features, np.int32)
        )
        scores = np.bincount(rows, values * np.array(self.weights)[columns], len(texts))
        tail_probs = logistic(
            scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf])
        )
        return [matrix_to_lists(tail_probs[:, :-1] - tail_probs[:, 1:])]


def word_features(texts: pa.Array) -> list:
    """Return the ``FEATURES_SCHEMA`` columns: the 32-bit hash and count of each distinct lowercased word."""
    terms = split_terms(texts)
    features = hash_texts(terms.vocabulary).astype(np.uint32)[terms.codes]
    packed_keys, counts = np.unique(terms.owners() << 32 | features, return_counts=True)
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return [
        segments_to_lists(packed_keys.astype(np.int32), offsets),
        segments_to_lists(counts.astype(np.int32), offsets),
    ]


def design_matrix(
    features: pa.ListArray, counts: pa.ListArray, chosen: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sparse COO matrix as (rows, columns, values), with one column per feature in the sorted ``chosen``."""
    flat_features = features.flatten().to_numpy()
    flat_counts = counts.flatten().to_numpy()
    entries = np.flatnonzero(pc.is_in(flat_features, pa.array(chosen, pa.int32())))
    offsets = features.offsets.to_numpy() - features.offsets[0].as_py()
    rows = np.searchsorted(offsets, entries, side="right") - 1
    scale = np.sqrt(
        TYPICAL_WORDS / np.maximum(segment_sums(flat_counts, offsets), SHORT_WORDS)
    )
    return (
        rows,
        np.searchsorted(chosen, flat_features[entries]),
        np.log1p(flat_counts[entries]) * scale[rows],
    )


def chosen_entries(chosen: np.ndarray, batch: pa.RecordBatch) -> list:
    """Return each row's ``text_key``, ``grade``, and design matrix column indices and values."""
    rows, columns, values = design_matrix(batch["features"], batch["counts"], chosen)
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    entries = segments_to_lists(columns.astype(np.int32), offsets), segments_to_lists(
        values.astype(np.float32), offsets
    )
    return [batch["text_key"], batch["grade"], *entries]


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)). Infinite inputs are supported."""
    return np.exp(-np.logaddexp(0, -values))
