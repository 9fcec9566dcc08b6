"""Batch tokenization of texts into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskframe.llm.kernels.arrays import (
    segments_to_lists,
    sizes_to_offsets,
    concat_ranges,
)
from riskframe.llm.kernels.words import texts_to_bytes, texts_from_bytes

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 32 * 2**20
WORDS_PER_CALL = 256


def splits_at_spaces(definition: str) -> bool:
    """Return whether the tokenizer is byte-level and always starts a token at whitespace after a visible character."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            {" ", "\n"} & set(token["content"]) for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


class DocumentChunker:
    """Tokenizes each text, appends ``end_id`` and splits the result into chunks of at most ``capacity`` ids.

    If the tokenizer allows it, each task caches the encoding of every distinct word. This produces the
    same ids several times faster than encoding every text in full.
    """

    def __init__(self, definition: str, capacity: int, end_id: int) -> None:
        self.definition = definition
        self.by_word = splits_at_spaces(definition)
        self.capacity = capacity
        self.end_id = end_id
        self.tokenizer: Tokenizer | None = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Return each chunk's input row index, and the start, length, doc_tokens and ids columns."""
        if self.tokenizer is None:
            self._load()
        ids, offsets = (
            self._encode_by_word(texts) if self.by_word else self._encode(texts)
        )
        ids = np.insert(ids, offsets[1:], self.end_id)
        offsets = offsets + np.arange(len(offsets))
        token_counts = np.diff(offsets)
        chunk_counts = -(-token_counts // self.capacity)
        rows = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * self.capacity
        )
        chunk_offsets = np.append(offsets[rows] + starts, len(ids))
        buffers = [
            None,
            pa.py_buffer(chunk_offsets * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        return rows, [
            starts,
            np.diff(chunk_offsets),
            token_counts[rows],
            pa.Array.from_buffers(pa.large_binary(), len(rows), buffers),
        ]

    def _load(self) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self.token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = texts_to_bytes(texts)
        is_boundary = _spaces_after_words(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = texts_from_bytes(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        ids = self.known_ids.take(cache_indices[words.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode uncached words in batches, add them to the cache and return every word's cache index."""
        if self.known_words.nbytes + self.known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(uncached_words)
        )

        data, offsets = texts_to_bytes(uncached_words)
        is_batch_boundary = ~_spaces_after_words(data)[offsets] | (
            np.arange(len(offsets)) % WORDS_PER_CALL == 0
        )
        ids, _ = self._encode(texts_from_bytes(data, offsets[is_batch_boundary]))
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), offsets
        )
        self.known_words = pa.concat_arrays([self.known_words, uncached_words])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, segments_to_lists(ids, token_offsets)]
        )
        return cache_indices


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and line feeds that follow a visible ASCII character or one in U+00C0 to U+07FF."""
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & ends_visible[:-1]
    return mask
