"""Tests for gradient-boosted trees on synthetic data with a known signal."""

import threading
import time
from dataclasses import replace

import numpy as np
import pytest

from riskframe.models import training
from riskframe.models.risk_model import RiskModel
from riskframe.models.settings import (
    BASELINE,
    FULL,
    MAIN,
    WEIGHTED,
    Budget,
    TreeSettings,
)
from riskframe.operators.encoding import one_hot_matrix
from riskframe.operators.matrix import FeatureMatrix
from riskframe.sources.storage import OutputFolder
from tests.support import (
    create_df,
    pairwise_auc,
    get_physical_plan,
    recorded_calls,
    collect_sorted_rows,
)

SMALL_TREE_SETTINGS = TreeSettings(
    rounds=6, learning_rate=0.3, patience=2, max_depth=2, column_share=1.0
)
LEVELS = {"kind": ["a", "b"]}


def make_synthetic_data(seed, signal=1.0):
    """Build a feature matrix where only ``risk`` and the missingness of ``gappy`` predict the label."""
    rng = np.random.default_rng(seed)
    risk, noise, nullable_values = rng.normal(size=(3, 1500))
    is_missing = rng.random(1500) < 0.3
    labels = signal * (2 * risk + 3 * is_missing) + rng.normal(size=1500) > 1
    rows = [
        (
            i,
            int(labels[i]),
            "ab"[i % 2],
            risk[i],
            noise[i],
            None if is_missing[i] else nullable_values[i],
            1.0,
        )
        for i in range(1500)
    ]
    df = create_df(
        "id int, y int, kind string, risk double, noise double, gappy double, constant double",
        rows,
    )
    return training.partition_for_training(
        FeatureMatrix.pack(df, ["id", "y", "kind"]), ["id"]
    )


def compute_model_auc(model, matrix):
    scores = model.predict(matrix).toPandas()
    return pairwise_auc(scores.y, scores.probability)


@pytest.fixture(scope="module")
def train(spark):
    return one_hot_matrix(make_synthetic_data(1), LEVELS)


@pytest.fixture(scope="module")
def valid(spark):
    return one_hot_matrix(make_synthetic_data(2), LEVELS)


@pytest.fixture(scope="module")
def model(train):
    return training.train_weighted(train, "y", SMALL_TREE_SETTINGS)


def test_model_learns_signal_from_values_and_missingness(model, valid):
    assert compute_model_auc(model, valid) > 0.9
    importance = model.feature_importance(top=2).toPandas().set_index("feature")
    assert set(importance[importance.in_top].index) == {"risk", "gappy"}
    assert importance.split_count["constant"] == 0
    assert (
        importance.split_count.sum() == (model.trees.totalNumNodes - model.rounds) / 2
    )
    assert (
        importance.split_share.sum() == pytest.approx(1) == importance.gain_share.sum()
    )


def test_validation_curve_matches_auc_of_truncated_models(model, valid):
    curve = collect_sorted_rows(training.validation_curve(model, valid, "y"))
    assert curve == [
        (rounds, pytest.approx(compute_model_auc(model.first_trees(rounds), valid)))
        for rounds in range(1, 7)
    ]
    assert collect_sorted_rows(
        training.validation_curve(model, valid, "y", every=3)
    ) == [curve[2], curve[5]]
    assert "Exchange" not in get_physical_plan(model.staged_scores(valid))


def test_reloaded_model_encodes_categoricals_and_predicts_identically(
    spark, model, valid, tmp_path
):
    truncated = replace(model.first_trees(4), levels=LEVELS)
    assert not RiskModel.is_saved(f"{tmp_path}/model")
    loaded = RiskModel.load(truncated.save(OutputFolder(spark, str(tmp_path))))
    assert RiskModel.is_saved(f"{tmp_path}/model")
    assert (loaded.rounds, loaded.settings) == (4, SMALL_TREE_SETTINGS)
    assert loaded.agrees_with(truncated) and not loaded.agrees_with(
        replace(model, levels=LEVELS)
    )
    assert collect_sorted_rows(
        loaded.predict(make_synthetic_data(2))
    ) == collect_sorted_rows(truncated.predict(valid))


def test_training_stops_early_on_random_labels(spark):
    train, valid = (
        one_hot_matrix(make_synthetic_data(seed, signal=0.0), LEVELS) for seed in (3, 4)
    )
    model, curve = training.train_early_stopping(
        train, valid, "y", replace(SMALL_TREE_SETTINGS, rounds=5000)
    )
    assert curve[-1].round_no == curve[-1].best_round + SMALL_TREE_SETTINGS.patience
    assert model.rounds == curve[-1].best_round and model.settings.rounds == 5000
    assert (
        compute_model_auc(model, valid) == pytest.approx(curve[-1].best_auc)
        and abs(curve[-1].best_auc - 0.5) < 0.08
    )


def test_training_continues_while_validation_auc_improves(spark):
    features = np.random.default_rng(5).normal(size=(2000, 12))
    rows = [(i, int(row.sum() > 0), list(row)) for i, row in enumerate(features)]
    matrix = FeatureMatrix(
        create_df("id int, y int, features array<double>", rows), tuple("abcdefghijkl")
    )
    stump_settings = replace(SMALL_TREE_SETTINGS, rounds=12, patience=1, max_depth=1)
    with recorded_calls(training, "train_weighted") as train_calls:
        model, curve = training.train_early_stopping(
            matrix, matrix, "y", stump_settings
        )
    assert model.rounds == curve[-1].best_round > 4
    assert [fitted.rounds for _, fitted in train_calls] == [4, 12]


def test_single_class_validation_set_returns_empty_curve(train, valid):
    single_class = valid.transform(lambda df: df.where("y = 0"))
    model, curve = training.train_early_stopping(
        train, single_class, "y", replace(SMALL_TREE_SETTINGS, rounds=2)
    )
    assert (model.rounds, curve) == (2, [])


def test_early_stopping_does_not_count_tied_auc_as_improvement():
    curve = training.truncate_at_early_stop([0.6, 0.7, 0.7, 0.65, 0.9], patience=2)
    assert curve == [
        (1, 0.6, 1, 0.6),
        (2, 0.7, 2, 0.7),
        (3, 0.7, 2, 0.7),
        (4, 0.65, 2, 0.7),
    ]


def test_lower_positive_class_weight_reduces_predicted_probabilities(model, train):
    downweighted = training.train_weighted(
        train, "y", replace(SMALL_TREE_SETTINGS, positive_weight=0.2)
    )
    means = [
        fitted.predict(train).selectExpr("avg(probability)").first()[0]
        for fitted in (downweighted, model)
    ]
    assert means[0] < means[1] - 0.05


@pytest.mark.parametrize("preset", [BASELINE, MAIN], ids=["baseline", "main"])
def test_model_learns_rare_segment_that_always_defaults(spark, preset):
    columns = (
        "id",
        "int(id % 100 = 0 OR id % 13 = 0) AS y",
        "int(id % 100 = 0) AS rare",
        "hash(id) AS noise",
    )
    matrix = FeatureMatrix.pack(
        spark.range(0, 6000, numPartitions=1).selectExpr(*columns), ["id", "y"]
    )
    fitted = training.train_weighted(matrix, "y", preset.within(Budget(2)))
    assert fitted.feature_importance().where("feature = 'rare'").first().split_count > 0
    assert (
        fitted.predict(matrix)
        .where("id % 100 = 0")
        .selectExpr("min(probability)")
        .first()[0]
        > 0.8
    )


def test_max_bins_and_min_split_gain_limit_splits(model, train):
    two_bin_model = training.train_weighted(
        train, "y", replace(SMALL_TREE_SETTINGS, max_bins=2)
    )
    assert (
        len(
            {
                tuple(node["cut"])
                for node in two_bin_model.nodes.to_pylist()
                if node["feature"] == 0
            }
        )
        == 1
    )
    assert len(
        training.train_weighted(
            train, "y", replace(SMALL_TREE_SETTINGS, min_split_gain=0.1)
        ).nodes
    ) < len(model.nodes)


def test_training_partition_count_is_independent_of_core_count(spark, monkeypatch):
    matrix = FeatureMatrix(
        spark.range(5000).selectExpr("id", "array(1D) AS features"), ("x",) * 1000
    )
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        assert (
            training.partition_for_training(matrix, ["id"]).rows.rdd.getNumPartitions()
            == 7
        )


def test_large_matrix_uses_few_large_partitions(spark):
    df = spark.range(5000).selectExpr("id", "array(1D) AS features")
    matrices = [
        training.partition_for_training(FeatureMatrix(df, ("x",) * width), ["id"])
        for width in (10_000, 60_000, 360_000)
    ]
    assert [matrix.rows.rdd.getNumPartitions() for matrix in matrices] == [12, 12, 45]


@pytest.mark.parametrize(("cells_per_core", "at_once"), [(10, 1), (100, 2), (1000, 4)])
def test_fit_concurrency_is_limited_by_memory_budget(
    spark, monkeypatch, cells_per_core, at_once
):
    def fake_fit(item):
        time.sleep(0.3)
        return item, threading.get_ident()

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(training, "CACHED_CELLS_PER_CORE", cells_per_core)
    matrix = FeatureMatrix(spark.range(100).selectExpr("array(1D) AS features"), ("x",))
    items, thread_ids = zip(*training.map_fits(matrix, fake_fit, "abcd"))
    assert items == tuple("abcd") and len(set(thread_ids)) == at_once


def test_training_budget_caps_rounds_and_adjusts_learning_rate():
    assert BASELINE.within(FULL) == BASELINE
    assert BASELINE.within(Budget(20)) == replace(
        BASELINE, rounds=20, learning_rate=0.25, patience=5
    )
    assert BASELINE.within(Budget(20, 0.1, 9)) == replace(
        BASELINE, rounds=20, learning_rate=0.1, patience=9
    )
    assert WEIGHTED.within(Budget(800, patience=3)) == replace(WEIGHTED, rounds=800)
