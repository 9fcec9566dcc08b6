"""Tests for ordinal regression: parameter recovery and held-out accuracy. The toxic vocabulary is synthetic."""

import random

import numpy as np
import pytest

from riskframe.llm.jobs import read_corpus_table
from riskframe.llm.ordinal_fit import fit_cumulative_link
from riskframe.llm.toxicity import (
    fit_severity,
    load_model,
    predict_severity,
    save_model,
)
from tests.llm.support import make_documents, make_random_text
from tests.support import data_dir, create_df, collect_sorted_rows

TOXIC_WORDS_BY_GRADE = [[], ["grumble", "mutter"], ["snarl", "sneer"], ["roar", "rage"]]
GRADES_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 1.0, 3.0])
    features = rng.random((30_000, 4)) * 2 * (rng.random((30_000, 4)) < 0.4)
    labels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=30_000))
    fitted_params = fit_cumulative_link(
        (*np.nonzero(features), features[features != 0]), labels, 4, l1=0.0, l2=1e-3
    )
    np.testing.assert_allclose(
        np.concatenate(fitted_params), [*weights, *thresholds], atol=0.08
    )


def test_classifies_four_grades_on_held_out_texts(spark, tmp_path):
    rng = random.Random(2)
    neutral_words = make_random_text("vocabulary", 300).split()
    doc_tokens = [
        rng.choices(neutral_words, k=60)
        + rng.choices(TOXIC_WORDS_BY_GRADE[n % 4] or neutral_words, k=3)
        for n in range(1200)
    ]
    docs_df = make_documents(list(map(" ".join, doc_tokens)))
    model = fit_severity(
        docs_df, create_df(GRADES_SCHEMA, [(n, n % 4) for n in range(800)])
    )
    assert model == fit_severity(
        docs_df.repartition(5),
        create_df(GRADES_SCHEMA, [(n, n % 4) for n in range(800)] * 2),
    )
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )
    save_model(spark, model, f"{tmp_path}/model.json")
    assert load_model(spark, f"{tmp_path}/model.json") == model

    predictions = predict_severity(docs_df.where("doc_id >= 800"), model).toPandas()
    true_grades = predictions.doc_id % 4
    assert (predictions.grade == true_grades).mean() > 0.95 and (
        predictions.toxic == (true_grades > 0)
    ).mean() > 0.98
    assert (predictions.expected_severity - true_grades).abs().mean() < 0.15


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    holdout_df = docs_df.where("pmod(xxhash64(text), 4) = 0")
    model = fit_severity(
        docs_df,
        labels_df.join(holdout_df, "doc_id", "anti").selectExpr(
            "doc_id", "toxic AS grade"
        ),
    )
    ground_truth_df = labels_df.selectExpr("doc_id", "toxic = 1 AS truth")
    predictions = (
        predict_severity(holdout_df, model).join(ground_truth_df, "doc_id").toPandas()
    )
    assert (
        predictions.toxic[predictions.truth].mean() > 0.85
        and predictions.toxic[~predictions.truth].mean() < 0.01
    )


@pytest.mark.parametrize(
    ("grades", "expected"),
    [([], 0), ([(0, None), (None, 1)], 0), ([(0, 0), (0, 2), (1, 2)], 2)],
)
def test_fits_constant_model_with_fewer_than_two_grades(spark, grades, expected):
    docs_df = make_documents(["some words", "other words", "", None])
    predictions_df = predict_severity(
        docs_df, fit_severity(docs_df, create_df(GRADES_SCHEMA, grades))
    )
    assert set(collect_sorted_rows(predictions_df.drop("doc_id"))) == {
        (expected > 0, expected > 0, expected, expected)
    }


def test_max_documents_limits_training_sample(spark):
    docs_df = make_documents([make_random_text(n, 5) for n in range(40)])
    assert (
        len(
            fit_severity(
                docs_df,
                create_df(GRADES_SCHEMA, [(n, n) for n in range(40)]),
                max_documents=6,
            ).grades
        )
        == 6
    )
