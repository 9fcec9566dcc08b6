"""Test upsampling and downsampling of documents to target source weights."""

from collections import Counter
from dataclasses import replace

import pytest

from riskframe.llm.mixing import (
    Mixture,
    mix_sources,
    named_weights,
    plan_mixture,
    cyclic_weights,
    compute_source_rates,
)
from tests.support import collect_sorted_rows

MIXTURE = Mixture(named_weights({"web": 1, "books": 2, None: 5}), size="tokens")


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id < 14000 THEN 'web' WHEN id < 18000 THEN 'books' WHEN id < 19000 THEN 'spam' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "id % 2 * 10 + 5 AS tokens"
    )


def test_small_source_is_capped_and_remainder_is_redistributed(docs):
    assert collect_sorted_rows(
        compute_source_rates(docs, MIXTURE).select("source", "target", "rate")
    ) == [
        ("books", pytest.approx(170_000 * 2 / 3), pytest.approx(17 / 6)),
        ("spam", 0, 0),
        ("web", pytest.approx(170_000 / 3), pytest.approx(17 / 42)),
        (None, 30_000, 3),
    ]


def test_oversized_mixture_caps_weighted_sources_at_max_repeats(docs):
    rates_df = compute_source_rates(
        docs, replace(MIXTURE, total_share=50, max_repeats=2.5)
    )
    assert dict(rates_df.select("source", "rate").collect()) == {
        "web": 2.5,
        "books": 2.5,
        None: 2.5,
        "spam": 0,
    }


def test_output_rows_meet_targets_and_match_plan(docs):
    mixed_rows = collect_sorted_rows(mix_sources(docs, MIXTURE))
    tokens_by_source = Counter()
    for _, source, tokens, _ in mixed_rows:
        tokens_by_source[source] += tokens
    assert tokens_by_source == pytest.approx(
        {"web": 170_000 / 3, "books": 170_000 * 2 / 3, None: 30_000}, rel=0.03
    )
    plan_rows = collect_sorted_rows(
        plan_mixture(docs.repartition(7), MIXTURE).select("doc_id", "copies")
    )
    expected_copies = [
        (doc_id, n + 1) for doc_id, copies in plan_rows for n in range(copies)
    ]
    assert [(row[0], row[-1]) for row in mixed_rows] == expected_copies
    assert (
        collect_sorted_rows(mix_sources(docs, replace(MIXTURE, seed=1))) != mixed_rows
    )


def test_small_sources_approximate_targets_without_document_size_bias(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "string(id DIV 40) AS source", "1 + id % 4 * 9 AS tokens"
    )
    plan_pdf = plan_mixture(
        docs, Mixture(cyclic_weights([1]), size="tokens", total_share=0.4)
    ).toPandas()
    target_ratios = (
        (plan_pdf.copies * plan_pdf.tokens / plan_pdf.target)
        .groupby(plan_pdf.source)
        .sum()
    )
    assert (
        target_ratios.between(0.9, 1.1).all()
        and plan_pdf.groupby("tokens").copies.mean().between(0.36, 0.44).all()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_high_cardinality_sources_with_hot_key(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id < 3000, 'hot', string(id)) AS source", "'a b' AS text"
    )
    plan_df = plan_mixture(docs, Mixture(cyclic_weights([1])))
    assert collect_sorted_rows(plan_df.groupBy("source_size", "rate").count()) == [
        (2, pytest.approx(9000 / 6001), 6000),
        (6000, pytest.approx(3 / 6001), 3000),
    ]
