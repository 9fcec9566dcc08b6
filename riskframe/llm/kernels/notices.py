"""Batch detection of text spans that align with licence templates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.kernels.alignment import patience_alignment
from riskframe.llm.kernels.words import split_terms

MATCHES_SCHEMA = "matches array<struct<license string, coverage double, first_word long, end_word long>>"
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


class Template(NamedTuple):
    """A licence notice template. A match must align all ``key_words``, which distinguish it from similar notices."""

    license: str
    key_words: str
    text: str


class _Match(NamedTuple):
    fit: float
    words: int
    license: str
    coverage: float
    first_word: int
    end_word: int


class NoticeFinder:
    """Finds spans that cover at least ``min_coverage`` of a template within ``max_stretch`` times its length."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, max_stretch: float
    ) -> None:
        terms = split_terms(
            pa.array(
                [
                    text
                    for template in templates
                    for text in (template.text, template.key_words)
                ],
                pa.string(),
            )
        )
        codes = [
            segment.tolist() for segment in np.split(terms.codes, terms.offsets[1:-1])
        ]
        self.vocabulary = terms.vocabulary
        self.templates = list(
            zip(
                [template.license for template in templates],
                codes[::2],
                map(set, codes[1::2]),
            )
        )
        if not all(words and keys <= set(words) for _, words, keys in self.templates):
            raise ValueError("every template needs words, among them its key words")
        self.min_coverage = min_coverage
        self.max_stretch = max_stretch

    def __call__(self, texts: pa.Array) -> list:
        """Return the ``MATCHES_SCHEMA`` column. Alignment is skipped only for texts with too few template words."""
        terms = split_terms(texts)
        codes = (
            pc.index_in(terms.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[terms.codes]
        )
        in_vocab = codes >= 0
        packed_keys, counts = np.unique(
            codes[in_vocab].astype(np.int64) << 32 | terms.owners()[in_vocab],
            return_counts=True,
        )
        word_codes = packed_keys >> 32
        rows = packed_keys & 0xFFFFFFFF
        matches_by_row = [[] for _ in range(len(texts))]
        for license_id, template, keys in self.templates:
            template_counts = np.bincount(template, minlength=len(self.vocabulary))
            max_overlap = np.bincount(
                rows, np.minimum(counts, template_counts[word_codes]), len(texts)
            )
            for row in np.flatnonzero(max_overlap >= self._needed(template)):
                matches_by_row[row] += self._matches(
                    codes[terms.offsets[row] : terms.offsets[row + 1]],
                    license_id,
                    template,
                    keys,
                )
        return [
            pa.array(
                [_resolve_overlaps(matches) for matches in matches_by_row],
                pa.list_(_MATCH_TYPE),
            )
        ]

    def _needed(self, template: list[int]) -> int:
        return max(1, math.ceil(self.min_coverage * len(template) - 1e-9))

    def _matches(
        self, codes: np.ndarray, license_id: str, template: list[int], keys: set[int]
    ) -> Iterator[_Match]:
        """Align the template with each window that starts with a template word and contains enough of them."""
        min_words = self._needed(template)
        window_size = int(self.max_stretch * len(template))
        hits = np.flatnonzero(np.isin(codes, template))
        is_candidate = (
            np.searchsorted(hits, hits + window_size) - np.arange(len(hits))
            >= min_words
        )
        template_counts, next_start = Counter(template), 0
        for start in hits[is_candidate].tolist():
            window = (
                codes[start : start + window_size].tolist()
                if start >= next_start
                else []
            )
            if (Counter(window) & template_counts).total() < min_words:
                continue
            pairs = patience_alignment(window, template)
            if len(pairs) >= min_words and keys <= {template[idx] for _, idx in pairs}:
                first_word = start + pairs[0][0]
                end_word = start + pairs[-1][0] + 1
                similarity = 2 * len(pairs) / (len(template) + end_word - first_word)
                yield _Match(
                    similarity,
                    len(pairs),
                    license_id,
                    len(pairs) / len(template),
                    first_word,
                    end_word,
                )
                next_start = end_word if similarity == 1 else first_word


def _resolve_overlaps(matches: list[_Match]) -> list[tuple]:
    """Greedily select non-overlapping matches, in descending order of similarity and then aligned word count."""
    covered, selected = set(), []
    for match in sorted(
        matches,
        key=lambda match: (-match.fit, -match.words, match.first_word, match.license),
    ):
        span = range(match.first_word, match.end_word)
        if covered.isdisjoint(span):
            covered.update(span)
            selected.append(
                (match.license, match.coverage, match.first_word, match.end_word)
            )
    return selected
