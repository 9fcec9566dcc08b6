"""Test connected components and MinHash near-duplicate groups against brute force."""

import itertools
import random

import pyarrow as pa
import pytest

from riskframe.llm import components
from riskframe.llm.components import connected_components
from riskframe.llm.kernels.arrays import lists_to_matrix
from riskframe.llm.kernels.minhash import MinHash
from riskframe.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    find_connected_components,
    make_documents,
    make_random_text,
    replace_words,
    split_words,
)
from tests.support import create_df, recorded_calls, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def shingles_of(text):
    words = split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts):
    shingles = list(map(shingles_of, texts))
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    component_ids = find_connected_components(range(len(shingles)), edges)
    return [
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(shingles))
    ]


@pytest.mark.parametrize("links_per_task", [10**6, 150])
def test_connected_components_on_path_star_and_random_graphs(links_per_task):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        (-5, -5),
        (2**62, -(2**62)),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    components_df = connected_components(
        create_df("id long, other long", edges * 2).repartition(7), links_per_task
    )
    component_ids = find_connected_components(itertools.chain(*edges), edges)
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits):
    minhash = MinHash(bits=bits)
    for n_edits in (0, 5, 15, 40):
        texts = [make_random_text(n, 204) for n in range(100)]
        edited_texts = [
            replace_words(text, range(4, 4 + 5 * n_edits, 5), text) for text in texts
        ]
        left, right = (
            lists_to_matrix(minhash.sketch(pa.array(batch))[3])
            for batch in (texts, edited_texts)
        )
        assert left.nbytes == 100 * 256 * bits / 8
        assert minhash.estimate(left, right).mean() == pytest.approx(
            (40 - n_edits) / (40 + n_edits), abs=0.02
        )


def test_groups_pairs_at_threshold_but_not_below():
    texts = [
        " ".join(make_random_text(n, 104).split()[:n_words])
        for n in range(150)
        for n_words in (104, 79 - n % 2)
    ]
    actual = collect_sorted_rows(near_duplicate_groups(make_documents(texts)))
    assert (
        actual == brute_force_duplicate_groups(texts)
        and sum(not is_kept for *_, is_kept in actual) == 75
    )


@pytest.mark.parametrize("block_documents", [512, 6])
def test_groups_match_brute_force_for_any_block_size(block_documents):
    """Cover a chain of edits, a near-threshold cluster whose original comes last, and texts sharing a passage."""
    rng = random.Random(2)
    chain = [make_random_text(0, 100)]
    for n in range(30):
        chain.append(replace_words(chain[-1], [3 * n, 99 - n], n))
    cluster = [
        replace_words(
            make_random_text(1, 120), rng.sample(range(120), rng.randint(1, 5)), n % 9
        )
        for n in range(90)
    ]
    overlapping = [
        f"{make_random_text(2, 80)} {make_random_text(n, n)}" for n in range(5, 40)
    ]
    texts = rng.sample([*chain, *cluster, *overlapping, *cluster[:10] * 3], 186) + [
        make_random_text(1, 120)
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(make_documents(texts), block_documents=block_documents)
    ) == brute_force_duplicate_groups(texts)


def test_intermediate_row_count_is_linear_for_large_near_duplicate_cluster():
    texts = [replace_words(make_random_text(3, 150), [n % 150], n) for n in range(1500)]
    with recorded_calls(components, "map_groups") as calls:
        groups = near_duplicate_groups(
            make_documents(texts), block_documents=50
        ).collect()
    assert {row.component_id for row in groups} == {0}
    tile_sizes = [
        df.groupBy(*keys).count().toPandas()["count"]
        for (df, keys, *_), _ in calls
        if "group" in keys
    ]
    assert (
        sum(map(sum, tile_sizes)) < 80 * len(texts)
        and max(itertools.chain(*tile_sizes)) < 150
    )


def test_handles_null_and_duplicate_ids():
    text_a, text_b, text_c = (make_random_text(n, 30) for n in range(3))
    rows = [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b),
    ]
    rows += [(4, text_c), (4, None)]
    docs = create_df("doc_id long, text string", rows)
    groups = set(collect_sorted_rows(near_duplicate_groups(docs).drop("n_shingles")))
    assert groups == {
        (None, None, True),
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
    }
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (1, text_a),
        (4, text_c),
        (None, text_a),
        (None, text_a),
    ]
