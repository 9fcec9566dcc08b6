"""Tests for text metrics against a brute-force reference, and for per-host boilerplate removal."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs, jobs_sql
from riskframe.llm.kernels.measures import measure_texts
from riskframe.llm.quality import QualityRules, apply_quality_rules
from tests.llm.support import (
    assert_same_rows,
    make_documents,
    make_random_text,
    run_corpus_sql,
    split_words,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab#é😀\xa0\x1c   \n\n\r\v", max_size=60), min_size=1))
def test_text_metrics_match_brute_force(texts):
    for text, *actual in zip(
        texts, *measure_texts(pa.array(["skipped", *texts])[1:])[:5]
    ):
        words = split_words(text)
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        lines = [line for line in text.split("\n") if split_words(line)]
        assert actual == [
            len(words),
            len("".join(words)),
            text.count("#"),
            len(lines) - len(set(lines)),
            len(repeated_positions),
        ]


def test_counts_normalized_lines_per_host(spark):
    footers = [
        "Page 1 of 9.",
        "page 22 of 9",
        "PAGE  3 - of 10!",
        " Page 4, of 9\r",
        "Page 5 of 9",
    ]
    rows = [
        (n, f"{make_random_text(n, 60)}\n{footer}\n", None)
        for n, footer in enumerate(footers)
    ]
    rows += [
        (10 + n, f"{make_random_text(n, 60)}\n{footer}\n{footer}", "other")
        for n, footer in enumerate(footers[:4])
    ]
    result_df = apply_quality_rules(
        create_df("doc_id long, text string, site string", rows), host="site"
    )
    expected = [(n, f"{make_random_text(n, 60)}\n", 1, True) for n in range(5)] + [
        (n, text, 0, True) for n, text, _ in rows[5:]
    ]
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", "text", "n_removed_lines", "kept")
        )
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates():
    boilerplate = make_random_text("notice", 70)
    texts = [
        f"{boilerplate}\n{make_random_text(n_words, n_words)}"
        for n_words in (300, 200, 70, 69, 1)
    ] + [make_random_text("copied", 60)] * 30
    actual = collect_sorted_rows(
        apply_quality_rules(make_documents(texts)).select(
            "doc_id", "base_failed", "depleted", "kept"
        )
    )
    assert actual == [(n, False, n in (3, 4), n not in (3, 4)) for n in range(35)]


def test_removes_single_word_lines_only_above_max_host_share(spark):
    texts = [
        f"{make_random_text(n, 5)}\n{'common' if n < 11 else 'rare' if n < 21 else ''}"
        for n in range(100)
    ]
    result_df = apply_quality_rules(
        make_documents(texts), rules=QualityRules(max_share=0.1)
    )
    assert collect_sorted_rows(
        result_df.filter("n_removed_lines > 0").select("doc_id")
    ) == [(n,) for n in range(11)]


def test_removes_frequent_multi_word_lines_regardless_of_host_size(spark, tmp_path):
    # The footers are synthetic. For this host, the share threshold equals ten documents.
    removed_footers = ["All rights reserved."] * 5 + ["Read more"] * 5 + ["Menu"] * 11
    retained_footers = ["Thanks for reading"] * 4 + ["Yes", "yes !"] * 5
    footers = [
        *removed_footers,
        *retained_footers,
        *[""] * (2000 - len(removed_footers) - len(retained_footers)),
    ]
    rows = [
        (n, f"{make_random_text(n, 5)}\n{footer}", "en", "web")
        for n, footer in enumerate(footers)
    ]
    corpus_dir = write_corpus(tmp_path, {"documents": rows})
    result = jobs.judge_quality(spark, corpus_dir).toArrow().sort_by("doc_id")
    assert [
        footers[row["doc_id"]] for row in result.to_pylist() if row["n_removed_lines"]
    ] == removed_footers
    assert_same_rows(result, run_corpus_sql(corpus_dir, jobs_sql.QUALITY_VERDICTS))


def test_evaluates_rows_with_duplicate_ids_independently(spark):
    rows = [
        (doc_id, text, "web")
        for doc_id in (1, None)
        for text in (make_random_text(1, 50), make_random_text(1, 50), "short", None)
    ]
    result_df = apply_quality_rules(
        create_df("doc_id long, text string, source string", rows)
    )
    assert Counter(
        collect_sorted_rows(result_df.select("doc_id", "text", "kept"))
    ) == Counter(
        (doc_id, text, text == make_random_text(1, 50)) for doc_id, text, _ in rows
    )
