"""Test patience alignment and license detection. The modified notices are synthetic."""

import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm.kernels.alignment import patience_alignment
from riskframe.llm.kernels.notices import Template
from riskframe.llm.license_templates import TEMPLATES
from riskframe.llm.licenses import find_licenses
from tests.llm.support import make_documents, make_random_text, replace_words
from tests.support import collect_sorted_rows

MIT_GRANT = TEMPLATES[0].text
words = st.lists(st.integers(0, 6), max_size=20)


def collect_licenses(texts):
    return [
        licenses
        for _, licenses in collect_sorted_rows(
            find_licenses(make_documents(texts)).select("doc_id", "licenses")
        )
    ]


@given(words, words)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j
        for (i, j), (next_i, next_j) in itertools.pairwise(pairs)
    )
    assert len(patience_alignment(text, text)) == len(text)


@given(st.permutations(range(8)))
def test_distinct_words_align_on_longest_increasing_subsequence(text):
    subsequences = (
        subseq for size in range(9) for subseq in itertools.combinations(text, size)
    )
    assert len(patience_alignment(text, range(8))) == max(
        len(subseq) for subseq in subsequences if list(subseq) == sorted(subseq)
    )


def test_repeated_words_become_anchors_within_gaps():
    assert patience_alignment("xaybzaw", "aba") == [(1, 0), (3, 1), (5, 2)]


def test_each_template_matches_only_its_own_license(spark):
    commented_notices = [
        template.text.upper().replace(" ", "\n * ") for template in TEMPLATES
    ]
    texts = [
        f"{make_random_text(n, 40)} {notice} {make_random_text(-n, 40)}"
        for n, notice in enumerate(commented_notices)
    ]
    assert collect_licenses(texts) == [[template.license] for template in TEMPLATES]


def test_detects_edited_notice_at_end_of_long_text_and_reports_coverage(spark):
    template = Template("own", "", make_random_text("template", 100))
    edited_notice = replace_words(template.text, range(5, 100, 10)).replace(
        " ", " also ", 3
    )
    (row,) = find_licenses(
        make_documents([f"{make_random_text(1, 200_000)} {edited_notice}"]), [template]
    ).collect()
    assert (row.license, row.coverage, list(map(tuple, row.matches))) == (
        "own",
        0.9,
        [("own", 0.9, 200_000, 200_103)],
    )


def test_near_miss_texts_do_not_match(spark):
    texts = [
        " ".join(reversed(MIT_GRANT.split())),
        " filler ".join(MIT_GRANT.split()),
        MIT_GRANT[: len(MIT_GRANT) // 2],
        "Released under the Acme License. Licensed under the Apache License, Version 1.1.",
        "All of the rights to the seats were reserved.",
        "the license the license " * 20_000,
    ]
    assert collect_licenses(texts) == [[]] * len(texts)


def test_reports_all_notices_in_document(spark):
    text = f"{MIT_GRANT} Images: licensed under CC BY-SA 4.0. All rights reserved. All rights reserved."
    (row,) = find_licenses(make_documents([text])).collect()
    assert [match.license for match in row.matches] == [
        "MIT",
        "CC-BY-SA-4.0",
        *["LicenseRef-All-Rights-Reserved"] * 2,
    ]


def test_rejects_template_missing_its_keywords(spark):
    with pytest.raises(ValueError, match="key words"):
        find_licenses(make_documents([]), [Template("own", "absent", "some words")])
