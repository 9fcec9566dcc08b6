"""End-to-end tests for the model jobs, from source tables to output directory."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from riskframe.cli import discover_jobs
from riskframe.models import training
from riskframe.models.risk_model import RiskModel
from riskframe.models.settings import FULL, QUICK, Budget
from riskframe.models.training import NoLabelledRows
from riskframe.plans import sampling, studies
from riskframe.plans.matrices_sql import MATRIX_TARGET_CORRELATION
from riskframe.plans.tables_sql import source_table_sql
from riskframe.streaming.applications import stream_score_applications
from tests.support import (
    data_dir,
    pairwise_auc,
    recorded_calls,
    collect_sorted_rows,
    run_sql,
    write_sources,
)

SMALL_BUDGET = Budget(rounds=3)
MEDIUM_BUDGET = Budget(rounds=8)


@pytest.fixture(scope="module")
def large_sources():
    """Return the path to a dataset with enough loan defaults to evaluate a model."""
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def large_runs(spark, large_sources, tmp_path_factory):
    """Map each job tested for accuracy to a future of its result and output directory.

    The jobs run concurrently because a single fit leaves most cores idle.
    """
    budgets = {
        studies.default_risk_study: QUICK,
        studies.score_unlabelled: QUICK,
        studies.weighted_model_study: QUICK,
        studies.train_on_oversampled: QUICK,
        studies.cross_validate_model: QUICK,
        stream_score_applications: QUICK,
        studies.validation_curve: MEDIUM_BUDGET,
        studies.train_baseline_model: MEDIUM_BUDGET,
        studies.compare_models: MEDIUM_BUDGET,
        studies.tune_tree_settings: MEDIUM_BUDGET,
    }

    def run_job(job, output_dir):
        options = (
            {}
            if job is studies.cross_validate_model
            else {"output_dir": str(output_dir)}
        )
        return (
            job(spark, large_sources, budget=budgets[job], **options).toPandas(),
            output_dir,
        )

    with ThreadPoolExecutor(3) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("study"))
            for job in budgets
        }


def load_known_gender_applicants(sources, table_name="application_train"):
    sql = (
        f"FROM {source_table_sql(table_name)} WHERE code_gender IS DISTINCT FROM 'XNA'"
    )
    return run_sql(sources, sql).to_pandas().set_index("sk_id_curr")


def validate_scores_and_auc(scores, sources, group_col="split", auc_col="auc"):
    """Check for one score per labelled applicant, verify the reported AUCs and return the AUC of each group."""
    assert (
        dict(zip(scores.sk_id_curr, scores.target))
        == load_known_gender_applicants(sources).target.to_dict()
    )
    assert scores.sk_id_curr.is_unique and scores.probability.between(0, 1).all()
    auc_by_group = {
        name: pairwise_auc(group.target, group.probability)
        for name, group in scores.groupby(group_col)
    }
    assert scores[auc_col].tolist() == pytest.approx(
        scores[group_col].map(auc_by_group).tolist(), nan_ok=True
    )
    return auc_by_group


def test_default_risk_study_scores_and_artifacts(spark, large_sources, large_runs):
    scores, output_dir = large_runs[studies.default_risk_study].result()
    assert validate_scores_and_auc(scores, large_sources)["valid"] >= 0.80
    expected_splits = (
        sampling.holdout_split(spark, large_sources)
        .toPandas()
        .set_index("sk_id_curr")
        .split
    )
    assert scores.split.tolist() == expected_splits[scores.sk_id_curr].tolist()

    top_features = pd.read_parquet(output_dir / "top_features")
    assert len(top_features) <= 80 and {
        "payment_ratio",
        "years_employed",
        "yr_phone_change",
    } <= set(top_features.feature)
    assert top_features.feature.str.match("bureau_|previous_|pos_|instal_").any()
    unlabelled = pd.read_parquet(output_dir / "unlabelled")
    assert "target" not in unlabelled and len(unlabelled) == len(
        load_known_gender_applicants(large_sources, "application_test")
    )
    shapes = pd.read_parquet(output_dir / "table_shapes")
    assert shapes.stage.value_counts().to_dict() == {
        "loaded": 8,
        "pruned": 6,
        "joined": 2,
    }
    assert (
        shapes.set_index("table_name").column_count["feature_matrix"]
        == unlabelled.shape[1] + 1
    )
    assert pd.read_parquet(output_dir / "class_balance").percent.sum() == pytest.approx(
        100
    )
    model = RiskModel.load(f"{output_dir}/model")
    assert model.settings.max_depth == 6 and not {"sk_id_curr", "target"} & set(
        model.features
    )
    curve = pd.read_parquet(output_dir / "validation_curve")
    assert (curve.best_round.max(), curve.best_auc.max()) == (
        model.rounds,
        pytest.approx(scores.auc.min(), abs=1e-4),
    )


@pytest.mark.parametrize(
    "job",
    [studies.score_unlabelled, stream_score_applications],
    ids=lambda job: job.__name__,
)
def test_unlabelled_applicants_get_plausible_scores(large_sources, large_runs, job):
    scores = large_runs[job].result()[0].set_index("sk_id_curr")
    applications = load_known_gender_applicants(large_sources, "application_test")
    assert sorted(scores.index) == sorted(applications.index)
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert (
        0.5
        < scores.probability.mean()
        / load_known_gender_applicants(large_sources).target.mean()
        < 2
    )
    assert (
        scores.probability.corr(
            applications.amt_annuity / applications.amt_credit.where(lambda x: x != 0)
        )
        > 0.1
    )


def test_saved_model_reproduces_scores_and_scores_new_data(
    spark, large_sources, awkward_sources, large_runs
):
    scores, output_dir = large_runs[studies.score_unlabelled].result()
    rescored_df = studies.score_unlabelled(
        spark, large_sources, model_dir=f"{output_dir}/model"
    )
    assert collect_sorted_rows(rescored_df) == sorted(
        scores.itertuples(index=False, name=None)
    )
    new_scores = studies.score_unlabelled(
        spark, awkward_sources, model_dir=f"{output_dir}/model"
    ).toPandas()
    assert sorted(new_scores.sk_id_curr) == sorted(
        load_known_gender_applicants(awkward_sources, "application_test").index
    )
    assert new_scores.probability.between(0, 1).all()


def test_weighted_model_study_scores_and_artifacts(large_sources, large_runs):
    scores, output_dir = large_runs[studies.weighted_model_study].result()
    assert validate_scores_and_auc(scores, large_sources)["valid"] >= 0.80
    counts = pd.crosstab(scores.target, scores.split)
    assert ((counts.valid - 0.3 * counts.sum(axis=1)).abs() <= 0.5).all()
    assert (
        pd.read_parquet(output_dir / "training_classes")
        .set_index("target")
        .total.to_dict()
        == counts.train.to_dict()
    )
    assert RiskModel.load(f"{output_dir}/model").settings.positive_weight == 0.8
    class_aucs = {
        split: pairwise_auc(group.target, group.prediction)
        for split, group in scores.groupby("split")
    }
    assert dict(
        pd.read_parquet(output_dir / "class_outcomes").set_index("split").class_auc
    ) == pytest.approx(class_aucs)


def test_training_on_oversampled_rows(large_sources, large_runs):
    scores, output_dir = large_runs[studies.train_on_oversampled].result()
    assert validate_scores_and_auc(scores, large_sources)["valid"] >= 0.75
    original_counts = scores[scores.split == "train"].target.value_counts()
    assert pd.read_parquet(output_dir / "training_classes").set_index(
        ["balancing", "target"]
    ).total.to_dict() == {
        ("before", 0): original_counts[0],
        ("before", 1): original_counts[1],
        ("after", 0): original_counts[0],
        ("after", 1): original_counts[0],
    }


def test_cross_validation(large_sources, large_runs):
    scores, _ = large_runs[studies.cross_validate_model].result()
    auc_by_fold = validate_scores_and_auc(scores, large_sources, "fold", "fold_auc")
    assert (
        list(auc_by_fold) == [1, 2, 3, 4, 5] and sum(auc_by_fold.values()) / 5 >= 0.75
    )


def test_baseline_model_is_saved_at_best_validation_round(large_sources, large_runs):
    curve, output_dir = large_runs[studies.validation_curve].result()
    curve = curve.sort_values("round_no")
    last = curve.iloc[-1]
    assert curve.round_no.tolist() == list(
        range(1, int(min(last.best_round + last.patience, last.round_budget)) + 1)
    )
    assert curve.best_auc.tolist() == curve.valid_auc.cummax().tolist()
    assert RiskModel.load(f"{output_dir}/model").rounds == last.best_round
    scores, _ = large_runs[studies.train_baseline_model].result()
    assert (
        validate_scores_and_auc(scores, large_sources)["valid"]
        == pytest.approx(last.best_auc)
        and last.best_auc >= 0.75
    )


def test_compared_and_tuned_models_meet_auc_thresholds(large_sources, large_runs):
    scores, _ = large_runs[studies.compare_models].result()
    for variant, group in scores.groupby("variant"):
        assert validate_scores_and_auc(group, large_sources)["valid"] >= (
            0.75 if variant == "applications" else 0.78
        )
    assert large_runs[studies.tune_tree_settings].result()[0].valid_auc.max() >= 0.75


def test_jobs_default_to_full_training_budget():
    budget_params = [
        inspect.signature(job).parameters.get("budget")
        for job in discover_jobs().values()
    ]
    assert [param.default for param in budget_params if param] == [FULL] * 12


@pytest.mark.parametrize(
    "job",
    [
        studies.default_risk_study,
        studies.validation_curve,
        studies.cross_validate_model,
        studies.compare_models,
        studies.weighted_model_study,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_empty_result_without_labelled_applicants(
    spark, empty_sources, large_runs, job
):
    result = job(spark, empty_sources).toPandas()
    assert result.empty and result.dtypes.equals(large_runs[job].result()[0].dtypes)


def test_tuning_raises_without_labelled_applicants(spark, empty_sources):
    with pytest.raises(NoLabelledRows):
        studies.tune_tree_settings(spark, empty_sources)


def collect_applicant_ids(*matrices):
    return {
        row.sk_id_curr
        for matrix in matrices
        for row in matrix.rows.select("sk_id_curr").collect()
    }


def test_held_out_fold_is_excluded_from_training_and_early_stopping(
    spark, small_sources
):
    with recorded_calls(studies, "train_early_stopping") as train_calls:
        scores = studies.cross_validate_model(
            spark, small_sources, Budget(1)
        ).toPandas()
    held_out_ids = {
        frozenset(scores.sk_id_curr) - collect_applicant_ids(*args[:2])
        for args, _ in train_calls
    }
    assert held_out_ids == {
        frozenset(group.sk_id_curr) for _, group in scores.groupby("fold")
    }


def test_cross_validation_divides_tasks_across_folds(spark, tmp_path, monkeypatch):
    applications = [
        {"sk_id_curr": key, "target": key % 2, "own_car_age": key % 2}
        for key in range(300)
    ]
    sources = write_sources(tmp_path, {"application_train": applications})
    monkeypatch.setattr(training, "MIN_PARTITION_CELLS", 1)
    with recorded_calls(studies, "train_early_stopping") as train_calls:
        scores = studies.cross_validate_model(spark, sources, Budget(1)).toPandas()
    assert [args[0].rows.rdd.getNumPartitions() for args, _ in train_calls] == [5] * 5
    assert validate_scores_and_auc(
        scores, sources, "fold", "fold_auc"
    ) == dict.fromkeys(range(1, 6), 1.0)


def test_validation_rows_do_not_leak_into_imputation_or_smote(spark, small_sources):
    with recorded_calls(studies, "oversample_smote") as smote_calls, recorded_calls(
        studies, "fit_means"
    ) as impute_calls:
        scores = studies.train_on_oversampled(
            spark, small_sources, budget=Budget(1)
        ).toPandas()
    input_ids = collect_applicant_ids(
        *(args[0] for args, _ in [*smote_calls, *impute_calls])
    )
    assert input_ids == set(scores[scores.split == "train"].sk_id_curr)


def test_feature_importance_ranks_all_features_and_preserves_names(
    spark, awkward_sources
):
    ranking = (
        studies.feature_importance(spark, awkward_sources, SMALL_BUDGET)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert sorted(ranking.feature) == sorted(
        run_sql(awkward_sources, MATRIX_TARGET_CORRELATION)["feature"].to_pylist()
    )
    sort_keys = list(zip(-ranking.split_count, ranking.feature))
    assert sort_keys == sorted(sort_keys) and ranking.importance_rank.tolist() == list(
        range(1, len(ranking) + 1)
    )
    assert (ranking.in_top == (ranking.split_count > 0)).all()


@pytest.mark.parametrize(
    ("job", "variants"),
    [
        (
            studies.compare_models,
            {"applications", "all_tables", "mean_filled", "fixed_budget"},
        ),
        (studies.compare_revised_models, {"applications", "all_tables"}),
    ],
    ids=["listed", "revised"],
)
def test_compared_models_use_same_train_validation_split(
    spark, small_sources, tmp_path, job, variants
):
    scores = job(spark, small_sources, str(tmp_path), SMALL_BUDGET).toPandas()
    summary = pd.read_parquet(tmp_path / "variants").set_index("variant")
    assert set(scores.variant) == set(summary.index) == variants
    assert (scores.groupby("sk_id_curr").split.nunique() == 1).all()
    for variant, group in scores.groupby("variant"):
        reported_aucs = {
            "train": summary.train_auc[variant],
            "valid": summary.valid_auc[variant],
        }
        assert validate_scores_and_auc(group, small_sources) == pytest.approx(
            reported_aucs
        )
        assert json.loads(summary.settings[variant])["max_depth"] == (
            5 if variant == "fixed_budget" else 7
        )
    top_features = pd.read_parquet(tmp_path / "top_features")
    uses_histories = (
        top_features.feature.str.contains("__")
        .groupby(top_features.variant, observed=True)
        .any()
    )
    assert uses_histories["all_tables"] and not uses_histories["applications"]


def test_tuning_selects_hyperparameters_with_best_validation_auc(
    spark, small_sources, tmp_path
):
    grid = studies.tune_tree_settings(
        spark, small_sources, str(tmp_path), SMALL_BUDGET
    ).toPandas()
    assert len(grid) == 6 and set(grid.labelled_rows) == {
        len(load_known_gender_applicants(small_sources))
    }
    ranked = grid.sort_values(
        ["valid_auc", "max_depth", "row_percent"], ascending=[False, True, True]
    )
    assert ranked.is_best.tolist() == [True] + [False] * 5
    settings = RiskModel.load(f"{tmp_path}/model").settings
    assert (settings.max_depth, settings.row_share * 100) == tuple(
        ranked.iloc[0][["max_depth", "row_percent"]]
    )
    for row in grid.itertuples():
        scores = pd.read_parquet(
            tmp_path / f"scores/max_depth={row.max_depth}/row_percent={row.row_percent}"
        )
        validation_scores = scores[scores.split == "valid"]
        assert pairwise_auc(
            validation_scores.target, validation_scores.probability
        ) == pytest.approx(row.valid_auc)
