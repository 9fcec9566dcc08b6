"""Test tokenization, cutting-stock patterns and the assignment of chunks to sequences."""

import itertools
import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from riskframe.llm.kernels import tokens
from riskframe.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from tests.llm.support import make_documents, make_random_text
from tests.support import create_df, collect_sorted_rows

FRAGMENTS = [
    *"ab é1.'\n\r\t\x00\x1c\x85\xa0 字😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize(
    ("name", "by_word"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_full_text_encoding(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5000)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    chunker = tokens.DocumentChunker(
        Path(tokenizer_path(name)).read_text(), capacity=10**6, end_id=7
    )
    assert chunker.by_word == by_word

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check_token_ids(texts):
        _, (*_, chunks) = chunker(pa.array(["skipped", *texts])[1:])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            np.frombuffer(token_ids, "<u4").tolist() for token_ids in chunks.to_pylist()
        ] == expected

    check_token_ids()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
def test_plan_has_exactly_one_slot_per_chunk(demand):
    slot_counts = Counter()
    for pattern, count in solve_cutting_stock(demand, 40).items():
        assert sum(pattern) <= 40 and count > 0
        for length in pattern:
            slot_counts[length] += count
    assert slot_counts == demand


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(4, 16), st.integers(1, 50), min_size=1, max_size=3))
def test_lp_relaxation_matches_best_basic_feasible_solution(demand):
    candidates = itertools.product(*(range(16 // length + 1) for length in demand))
    patterns = [
        pattern for pattern in candidates if 0 < np.dot(pattern, list(demand)) <= 16
    ]
    bases = [
        np.array(basis).T for basis in itertools.combinations(patterns, len(demand))
    ]
    solutions = [
        np.linalg.solve(basis, list(demand.values()))
        for basis in bases
        if abs(np.linalg.det(basis)) > 0.5
    ]
    optimum = min(solution.sum() for solution in solutions if solution.min() > -1e-9)
    assert sum(
        count for _, count in solve_lp_relaxation(demand, 16, tolerance=0)
    ) == pytest.approx(optimum, rel=1e-4)


def test_generated_patterns_beat_first_fit_decreasing():
    """First-fit decreasing pairs 51 with 27 and needs 11 sequences for every 9 in the optimal packing."""
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert solve_cutting_stock(demand, 100) == {
        (51, 26, 23): 6000,
        (27, 27, 23, 23): 3000,
    }


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("max_sizes", "excess"), [(1024, 0.001), (30, 0.06)])
def test_chunk_assignment_is_contiguous_and_independent_of_partitioning(
    spark, max_sizes, excess
):
    chunks_df = spark.range(6000).selectExpr(
        "id % 5000 AS doc_id", "if(id % 3 = 0, 23, id * 7919 % 101 + 1) AS length"
    )
    assignments = collect_sorted_rows(
        assign_chunks_to_sequences(chunks_df, 101, max_sizes).select(
            "sequence_id", "offset", "length", "doc_id"
        )
    )
    reassigned_df = assign_chunks_to_sequences(chunks_df.repartition(5), 101, max_sizes)
    assert (
        collect_sorted_rows(
            reassigned_df.select("sequence_id", "offset", "length", "doc_id")
        )
        == assignments
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length, _ in assignments:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert len(assignments) == 6000 and max(sequence_lengths.values()) <= 101
    lower_bound = sum(
        count
        for _, count in solve_lp_relaxation(
            Counter(row[2] for row in assignments), 101, tolerance=0
        )
    )
    assert len(sequence_lengths) <= math.ceil(lower_bound * (1 + excess))


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(Exception, match="length of 1 to 8"):
        assign_chunks_to_sequences(create_df("length long", [(9,)]), 8)


def test_texts_round_trip_through_packed_sequences(spark):
    texts = [None, "", "😀 é\n", *(make_random_text(n, n) for n in range(1, 40))]
    sequences = assemble_sequences(
        pack_documents(make_documents(texts), capacity=32), 32, pad_id=50256
    ).collect()
    chunks = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert token_ids[sequence.n_tokens :] == [50256] * (32 - sequence.n_tokens)
        chunks += [
            (
                chunk.doc_id,
                chunk.start,
                token_ids[chunk.offset : chunk.offset + chunk.length],
            )
            for chunk in sequence.pieces
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        *token_ids, end_id = [
            token_id
            for chunk_doc_id, _, chunk_tokens in sorted(chunks)
            if chunk_doc_id == doc_id
            for token_id in chunk_tokens
        ]
        assert (tokenizer.decode(token_ids), end_id) == (text or "", 0)
