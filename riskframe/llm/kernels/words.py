"""Vectorised tokenization of texts into dictionary-encoded words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskframe.llm.kernels.arrays import sizes_to_offsets, mix64, segment_sums

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_non_empty).dictionary_encode()
    counts = segment_sums(is_non_empty, tokens.offsets.to_numpy())
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(counts)
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric terms."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    data, offsets = texts_to_bytes(normalised)
    return split_words(
        texts_from_bytes(data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), offsets)
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``texts_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text, deterministic across processes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words that starts at each word, zero-padding past the end."""
    hashes = mix64(word_hashes)
    for step in range(1, width):
        hashes[:-step] += word_hashes[step:]
        hashes = mix64(hashes)
    return hashes
