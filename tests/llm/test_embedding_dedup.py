"""Test spherical-cap filters and embedding similarity groups against brute force."""

import itertools

import numpy as np
import pytest

from riskframe.llm.embedding_dedup import similar_embedding_groups
from riskframe.llm.kernels import caps
from tests.llm.support import find_connected_components
from tests.support import create_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(("most_words", "blocks"), [(1024, 2), (20, 3)])
def test_list_decoding_returns_exactly_the_matching_filters(
    monkeypatch, most_words, blocks
):
    monkeypatch.setattr(caps, "MAX_WORDS_PER_BLOCK", most_words)
    filters = caps.CapFilters.design(100, 70, 0.93, 0.2, seed=1)
    assert filters.words.shape[1] == blocks
    directions = np.array(
        [
            sum(codewords)
            for code in filters.words
            for codewords in itertools.product(*code)
        ]
    )
    np.testing.assert_allclose(np.linalg.norm(directions, axis=1), 1, atol=1e-5)
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(200, 70)))
    scores = vectors @ directions.T
    actual = set(zip(*filters.decode(vectors)))
    required, allowed = (
        set(zip(*np.nonzero(scores >= filters.height + margin)))
        for margin in (1e-5, -1e-5)
    )
    assert len(required) > 200 and required <= actual <= allowed


@pytest.mark.parametrize(
    ("vectors", "dimension"), [(5000, 64), (10**7, 64), (10**5, 384)]
)
def test_pairs_at_threshold_collide_and_orthogonal_pairs_rarely_do(vectors, dimension):
    rng = np.random.default_rng(3)
    filters = caps.CapFilters.design(vectors, dimension, 0.93, 1e-4, seed=4)
    base_vectors = normalize_vectors(
        rng.normal(size=(1000, dimension)) * rng.random(dimension) ** 3
    )
    base_matches = set(zip(*filters.decode(base_vectors)))

    def count_collisions(other_vectors):
        return len(
            {row for row, _ in base_matches & set(zip(*filters.decode(other_vectors)))}
        )

    assert (
        count_collisions(rotate_vectors(base_vectors, 0.93, rng)) >= 998
        and count_collisions(rotate_vectors(base_vectors, 0.0, rng)) <= 5
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("block_vectors", [512, 25])
def test_edges_and_groups_match_brute_force_for_any_block_size(block_vectors):
    """Cover a near-threshold cluster with a third of the rows, a chain, exact duplicates and borderline pairs."""
    rng = np.random.default_rng(5)
    base_vectors = normalize_vectors(rng.normal(size=(150, 48)))
    cluster = rotate_vectors(
        base_vectors[:1].repeat(200, axis=0), rng.uniform(0.94, 0.995, (200, 1)), rng
    )
    chain = list(
        itertools.accumulate(
            range(40),
            lambda prev, _: rotate_vectors(prev, 0.95, rng),
            initial=base_vectors[1:2],
        )
    )
    borderline = [
        rotate_vectors(base_vectors[10:60], 0.93 + 1e-9, rng),
        rotate_vectors(base_vectors[60:110], 0.93 - 1e-9, rng),
    ]
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, *chain, *borderline, cluster[:30].repeat(3, axis=0)]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency)
    )
    expected = [
        (i, row.sum(), component_ids[i], component_ids[i] == i)
        for i, row in enumerate(adjacency)
    ]
    embeddings_df = create_df(
        EMBEDDINGS_SCHEMA,
        [
            (i, list(vector), label)
            for i, (vector, label) in enumerate(zip(vectors, labels))
        ],
    )
    assert (
        collect_sorted_rows(
            similar_embedding_groups(
                embeddings_df, miss_rate=1e-7, block_vectors=block_vectors
            )
        )
        == expected
    )


def test_handles_null_ids_duplicate_rows_and_extreme_norms(spark):
    rows = [
        (None, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
    ]
    rows += [(3, [5e-324, 0.0], 1)]
    rows += [
        (4, [0.0, 1.0], 1),
        (5, [0.0, 1.0], 1),
        (5, [-1.0, 0.0], 1),
        (6, [-1.0, 0.0], 1),
    ]
    assert collect_sorted_rows(
        similar_embedding_groups(create_df(EMBEDDINGS_SCHEMA, rows))
    ) == [
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 1, 4, True),
        *[(5, 1, 4, False)] * 2,
        (6, 1, 4, False),
        (None, 0, None, True),
    ]
