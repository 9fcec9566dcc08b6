"""Vectorised text quality metrics: word, symbol and repetition counts, and hashes of normalised lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.kernels.arrays import (
    segments_to_lists,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    segment_sums,
)
from riskframe.llm.kernels.words import (
    TokenizedTexts,
    hash_texts,
    split_words,
    window_hashes,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_TYPE = "struct<line_no int, line long, words int, is_phrase boolean>"
MEASURES_SCHEMA = (
    ", ".join(f"{name} long" for name in COUNT_COLUMNS) + f", lines array<{_LINE_TYPE}>"
)

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def measure_texts(texts: pa.Array) -> list:
    """Return the ``MEASURES_SCHEMA`` columns. Blank lines are omitted but count towards the zero-based ``line_no``."""
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    line_tokens = split_words(lines.values)
    words = line_tokens._replace(offsets=line_tokens.offsets[line_offsets])

    nonblank_indices = np.flatnonzero(line_tokens.counts())
    text_indices = np.searchsorted(line_offsets, nonblank_indices, side="right") - 1
    line_keys = np.sort(
        text_indices << 32
        | lines.values.dictionary_encode().indices.to_numpy()[nonblank_indices]
    )
    normalised_hashes, normalised_word_counts = _hash_normalised_lines(line_tokens)
    line_fields = {
        "line_no": (nonblank_indices - line_offsets[text_indices]).astype(np.int32),
        "line": normalised_hashes[nonblank_indices].view(np.int64),
        "words": line_tokens.counts()[nonblank_indices].astype(np.int32),
        "is_phrase": normalised_word_counts[nonblank_indices] > 1,
    }
    return [
        words.counts(),
        segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        ),
        segment_sums(
            pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[words.codes],
            words.offsets,
        ),
        np.bincount(line_keys[~run_starts(line_keys)] >> 32, minlength=len(texts)),
        _count_repeated_words(words),
        segments_to_lists(
            pa.record_batch(line_fields).to_struct_array(),
            np.searchsorted(nonblank_indices, line_offsets),
        ),
    ]


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngram_counts = np.maximum(words.counts() - REPEAT_WINDOW + 1, 0)
    ngram_starts = concat_ranges(words.offsets[:-1], ngram_counts)
    text_word_hashes = mix64(
        (words.owners() << 32 | words.codes).view(np.uint64) + np.uint64(1)
    )
    ngram_hashes = window_hashes(text_word_hashes, REPEAT_WINDOW)[ngram_starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~run_starts(ngram_hashes[order]))
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[
        ngram_starts[order[np.append(duplicate_indices, duplicate_indices - 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return segment_sums(is_covered, words.offsets)


def _hash_normalised_lines(lines: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's order-sensitive hash and word count, ignoring case, punctuation and numeric values."""
    normalised_vocab = pc.replace_substring_regex(
        pc.utf8_lower(lines.vocabulary), r"\pP+", ""
    )
    normalised_vocab = pc.replace_substring_regex(normalised_vocab, "[0-9]+", "0")
    is_nonempty = (pc.binary_length(normalised_vocab).to_numpy() > 0)[lines.codes]
    counts = segment_sums(is_nonempty, lines.offsets)
    positions = concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
    return (
        segment_sums(
            mix64(hash_texts(normalised_vocab)[lines.codes[is_nonempty]] + positions),
            sizes_to_offsets(counts),
            np.uint64,
        ),
        counts,
    )
