"""Default-risk modelling jobs that turn source tables into scores, saved models and feature rankings.

Every job takes a ``budget``. The default runs the presets unchanged; a smaller one uses fewer boosting rounds
and a higher learning rate. If there are no labelled applicants, jobs that return one row per labelled applicant
or per round return an empty DataFrame, and all others raise ``NoLabelledRows``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import wraps
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.scalar import recode
from riskframe.functions.sql import literal
from riskframe.models.risk_model import RiskModel
from riskframe.models.settings import (
    BASELINE,
    FIXED_BUDGET,
    FULL,
    MAIN,
    WEIGHTED,
    Budget,
    TreeSettings,
)
from riskframe.models.training import (
    CurvePoint,
    NoLabelledRows,
    partition_for_training,
    map_fits,
    train_early_stopping,
    train_weighted,
)
from riskframe.operators.cleaning import filter_rows
from riskframe.operators.columns import derive
from riskframe.operators.encoding import Levels, fit_levels, one_hot_matrix
from riskframe.operators.evaluation import class_outcomes, roc_auc
from riskframe.operators.imputation import fit_means
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.neighbours import FOREST_TREES
from riskframe.operators.oversampling import oversample_smote
from riskframe.operators.profiling import class_balance, table_shapes
from riskframe.operators.reshaping import (
    labelled_rows,
    union_by_name,
    union_with_source,
    unlabelled_rows,
)
from riskframe.operators.splitting import (
    SPLIT_COLUMN,
    SPLIT_SEED,
    TRAIN,
    VALID,
    assign_folds,
    holdout_split,
    split_side,
    stratified_split,
)
from riskframe.plans.applications import (
    clean_curated_applications,
    clean_revised_applications,
)
from riskframe.plans.matrices import (
    CURATED_TABLES,
    build_curated_matrix,
    build_main_matrix,
    build_revised_matrix,
    build_scoring_matrix,
    pack_application_features,
)
from riskframe.session import run_concurrently
from riskframe.sources.schemas import (
    APPLICANT_ID,
    HISTORY_TABLES,
    LABEL_COLUMN,
    SOURCE_TABLES,
)
from riskframe.sources.storage import OutputFolder, checkpointed, create_lookup_table
from riskframe.sources.tables import union_applications, read_applications, read_tables

MAIN_TOP_FEATURES = 80
VARIANT_TOP_FEATURES = 50
NUM_FOLDS = 5
MAX_DEPTH_GRID = (5, 6, 7)
SUBSAMPLE_PERCENT_GRID = (50, 90)

_SCORES_SCHEMA = f"{APPLICANT_ID} bigint, {LABEL_COLUMN} int, {SPLIT_COLUMN} string, probability double"
_LEARNING_CURVE_SCHEMA = (
    "round_no int, valid_auc double, best_round int, best_auc double"
)

Job = Callable[..., DataFrame]


class ModelVariant(NamedTuple):
    """The data, settings and fill values for one of several models fitted on the same split."""

    rows: FeatureMatrix
    settings: TreeSettings
    fills: Mapping[str, float] | None = None


def _return_empty_if_unlabelled(schema: str) -> Callable[[Job], Job]:
    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except NoLabelledRows:
                return create_lookup_table(spark, [], schema)

        return wrapper

    return decorator


def prepare_holdout_split(matrix: FeatureMatrix, fits: int = 1) -> FeatureMatrix:
    """Return the labelled applicants with 20% marked for validation, partitioned for ``fits`` model fits."""
    return partition_for_training(
        matrix.transform(labelled_rows, LABEL_COLUMN).transform(
            holdout_split, APPLICANT_ID
        ),
        [APPLICANT_ID],
        fits,
    )


def fit_on_split(
    rows: FeatureMatrix,
    settings: TreeSettings,
    fills: Mapping[str, float] | None = None,
) -> tuple[RiskModel, list[CurvePoint]]:
    """Fit on the training set, with early stopping on the validation set if ``settings.patience`` is set."""
    train = rows.transform(split_side, TRAIN)
    valid = rows.transform(split_side, VALID)
    if settings.patience is None:
        return train_weighted(train, LABEL_COLUMN, settings, fills), []
    return train_early_stopping(train, valid, LABEL_COLUMN, settings, fills)


@_return_empty_if_unlabelled(f"{_SCORES_SCHEMA}, auc double")
def default_risk_study(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Run the main job: build the pruned matrix, fit a model with early stopping and score the labelled applicants.

    Also writes the model, its validation curve, its top 80 features by split count, the class balance, the
    table shapes at each stage and the features of the unlabelled applicants.
    """
    output = OutputFolder(spark, output_dir)
    tables = read_tables(spark, source_dir, SOURCE_TABLES)
    stages = build_main_matrix(tables)

    def write_input_reports() -> None:
        matrices = {
            "joined_matrix": stages.joined.to_wide(),
            "feature_matrix": stages.pruned.to_wide(),
        }
        tables_by_stage = {
            "loaded": tables,
            "pruned": stages.pruned_sources,
            "joined": matrices,
        }
        output.write_all(
            {
                "table_shapes": union_with_source(
                    {
                        stage: table_shapes(dfs)
                        for stage, dfs in tables_by_stage.items()
                    },
                    "stage",
                ),
                "class_balance": class_balance(
                    tables["application_train"], LABEL_COLUMN
                ),
                "unlabelled": stages.pruned.transform(
                    unlabelled_rows, LABEL_COLUMN
                ).to_wide(),
            }
        )

    def fit_and_score() -> DataFrame:
        split_matrix = prepare_holdout_split(stages.pruned)
        model, curve = fit_on_split(split_matrix, MAIN.within(budget))
        top_features_df = model.feature_importance(MAIN_TOP_FEATURES).filter("in_top")
        return _save_and_score(
            replace(model, levels=stages.levels),
            curve,
            split_matrix,
            output,
            top_features=top_features_df,
        )

    scores_df, _ = run_concurrently(spark, fit_and_score, write_input_reports)
    return scores_df.drop("prediction")


def score_unlabelled(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save the main model, then reload it and score the unlabelled applicants.

    If ``model_dir`` is given, skip training and use the main model saved there by an earlier run.
    """
    output = OutputFolder(spark, output_dir)
    if model_dir:
        model = RiskModel.load(model_dir)
        unlabelled = build_scoring_matrix(
            read_tables(spark, source_dir, ["application_test", *HISTORY_TABLES])
        )
    else:
        stages = build_main_matrix(read_tables(spark, source_dir, SOURCE_TABLES))
        fitted_model, curve = fit_on_split(
            prepare_holdout_split(stages.pruned), MAIN.within(budget)
        )
        output.write(
            "validation_curve",
            create_lookup_table(spark, curve, _LEARNING_CURVE_SCHEMA),
        )
        model = _save_and_reload_model(
            replace(fitted_model, levels=stages.levels), output
        )
        unlabelled = stages.pruned.transform(unlabelled_rows, LABEL_COLUMN)
    return output.write(
        "scores",
        model.predict(unlabelled).select(APPLICANT_ID, "probability", "prediction"),
    )


def feature_importance(
    spark: SparkSession, source_dir: str, budget: Budget = FULL
) -> DataFrame:
    """Rank every feature of the main model by the number of tree splits that use it."""
    matrix = build_main_matrix(read_tables(spark, source_dir, SOURCE_TABLES)).pruned
    model, _ = fit_on_split(prepare_holdout_split(matrix), MAIN.within(budget))
    return model.feature_importance(MAIN_TOP_FEATURES).drop("gain_share")


@_return_empty_if_unlabelled(f"{_SCORES_SCHEMA}, auc double")
def train_baseline_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Fit and save a model using only the application features, and score the labelled applicants."""
    matrix, levels = _build_baseline_matrix(spark, source_dir)
    split_matrix = prepare_holdout_split(matrix)
    model, curve = fit_on_split(split_matrix, BASELINE.within(budget))
    output = OutputFolder(spark, output_dir)
    return _save_and_score(
        replace(model, levels=levels), curve, split_matrix, output
    ).drop("prediction")


@_return_empty_if_unlabelled(
    f"{_LEARNING_CURVE_SCHEMA}, round_budget int, patience int, learning_rate double"
)
def validation_curve(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Return the baseline model's validation AUC per boosting round, and save the model at its best round."""
    settings = BASELINE.within(budget)
    matrix, levels = _build_baseline_matrix(spark, source_dir)
    model, curve = fit_on_split(prepare_holdout_split(matrix), settings)
    replace(model, levels=levels).save(OutputFolder(spark, output_dir))
    budget = {
        "round_budget": settings.rounds,
        "patience": settings.patience,
        "learning_rate": settings.learning_rate,
    }
    return derive(
        create_lookup_table(spark, curve, _LEARNING_CURVE_SCHEMA),
        {name: literal(value) for name, value in budget.items()},
    )


@_return_empty_if_unlabelled(
    f"{APPLICANT_ID} bigint, {LABEL_COLUMN} int, fold int, probability double, fold_auc double"
)
def cross_validate_model(
    spark: SparkSession, source_dir: str, budget: Budget = FULL
) -> DataFrame:
    """Return out-of-fold baseline scores for five folds. The held-out fold is not used for early stopping."""
    matrix, _ = _build_baseline_matrix(spark, source_dir)
    matrix_with_folds = matrix.transform(labelled_rows, LABEL_COLUMN).transform(
        assign_folds, APPLICANT_ID, NUM_FOLDS
    )
    cv_matrix = partition_for_training(
        matrix_with_folds, [APPLICANT_ID], fits=NUM_FOLDS
    )

    def score_fold(fold: int) -> DataFrame:
        train_folds = cv_matrix.transform(filter_rows, "fold", fold, negate=True)
        train_folds = train_folds.transform(
            holdout_split, APPLICANT_ID, seed=SPLIT_SEED + fold
        )
        model, _ = fit_on_split(train_folds, BASELINE.within(budget))
        return model.predict(cv_matrix.transform(filter_rows, "fold", fold)).drop(
            "prediction"
        )

    scores_df = checkpointed(
        union_by_name(map_fits(cv_matrix, score_fold, range(1, NUM_FOLDS + 1)))
    )
    return _add_auc_column(
        scores_df, _compute_auc_by_group(scores_df, "fold"), "fold", "fold_auc"
    )


def tune_tree_settings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Grid-search the baseline model's max depth and subsample rate on one split, and save the best model."""
    output = OutputFolder(spark, output_dir)
    matrix, levels = _build_baseline_matrix(spark, source_dir)
    grid = list(product(MAX_DEPTH_GRID, SUBSAMPLE_PERCENT_GRID))
    split_matrix = prepare_holdout_split(matrix, fits=len(grid))

    def evaluate_params(params: tuple[int, int]) -> tuple[RiskModel, dict]:
        depth, percent = params
        model, _ = fit_on_split(
            split_matrix,
            replace(BASELINE, max_depth=depth, row_share=percent / 100).within(budget),
        )
        scores_df = output.write(
            f"scores/max_depth={depth}/row_percent={percent}",
            model.predict(split_matrix),
        )
        return model, _compute_auc_by_group(scores_df, SPLIT_COLUMN)

    models, aucs = zip(*map_fits(split_matrix, evaluate_params, grid))
    best_index = max(range(len(grid)), key=lambda i: aucs[i].get(VALID, -1.0))
    replace(models[best_index], levels=levels).save(output)
    labelled_count = split_matrix.rows.count()
    return create_lookup_table(
        spark,
        [
            (
                *grid[i],
                labelled_count,
                models[i].rounds,
                aucs[i].get(TRAIN),
                aucs[i].get(VALID),
                i == best_index,
            )
            for i in range(len(grid))
        ],
        "max_depth int, row_percent int, labelled_rows bigint, rounds int, "
        "train_auc double, valid_auc double, is_best boolean",
    )


@_return_empty_if_unlabelled(f"variant string, {_SCORES_SCHEMA}, auc double")
def compare_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Fit four models on one split of the curated matrix to assess history features, mean imputation and a fixed budget."""
    tables = read_tables(spark, source_dir, CURATED_TABLES)
    matrix, levels = _one_hot_encode(build_curated_matrix(tables))
    split_matrix = prepare_holdout_split(matrix, fits=4)
    application_matrix = one_hot_matrix(
        pack_application_features(
            clean_curated_applications(union_applications(tables))
        ),
        levels,
    )
    without_anomaly_flag = split_matrix.drop(["days_employed_anomaly"])
    means = fit_means(without_anomaly_flag.transform(split_side, TRAIN))
    variants = {
        "applications": ModelVariant(
            split_matrix.select(application_matrix.names), BASELINE.within(budget)
        ),
        "all_tables": ModelVariant(split_matrix, BASELINE.within(budget)),
        "mean_filled": ModelVariant(
            without_anomaly_flag, BASELINE.within(budget), means
        ),
        "fixed_budget": ModelVariant(
            without_anomaly_flag, FIXED_BUDGET.within(budget), means
        ),
    }
    return _compare_variants(variants, OutputFolder(spark, output_dir))


@_return_empty_if_unlabelled(f"variant string, {_SCORES_SCHEMA}, auc double")
def compare_revised_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Compare models fitted with and without history features on one split of the revised matrix."""
    tables = read_tables(spark, source_dir, CURATED_TABLES)
    matrix, levels = _one_hot_encode(build_revised_matrix(tables))
    split_matrix = prepare_holdout_split(matrix, fits=2)
    application_matrix = one_hot_matrix(
        pack_application_features(
            clean_revised_applications(union_applications(tables))
        ),
        levels,
    )
    variants = {
        "applications": ModelVariant(
            split_matrix.select(application_matrix.names), BASELINE.within(budget)
        ),
        "all_tables": ModelVariant(split_matrix, BASELINE.within(budget)),
    }
    return _compare_variants(variants, OutputFolder(spark, output_dir))


@_return_empty_if_unlabelled(f"{_SCORES_SCHEMA}, prediction int, auc double")
def weighted_model_study(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Fit a class-weighted model on a stratified 70/30 split of the revised matrix, and predict classes."""
    output = OutputFolder(spark, output_dir)
    matrix, levels = _one_hot_encode(
        build_revised_matrix(read_tables(spark, source_dir, CURATED_TABLES))
    )
    split_matrix = partition_for_training(
        matrix.transform(labelled_rows, LABEL_COLUMN), [APPLICANT_ID]
    ).transform(stratified_split, APPLICANT_ID, LABEL_COLUMN)
    output.write(
        "training_classes",
        class_balance(split_side(split_matrix.rows, TRAIN), LABEL_COLUMN),
    )
    model, curve = fit_on_split(split_matrix, WEIGHTED.within(budget))
    scores_df = _save_and_score(
        replace(model, levels=levels), curve, split_matrix, output
    )
    output.write(
        "class_outcomes",
        class_outcomes(scores_df, LABEL_COLUMN, "prediction", [SPLIT_COLUMN]),
    )
    return scores_df


@_return_empty_if_unlabelled(f"{_SCORES_SCHEMA}, auc double")
def train_on_oversampled(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL,
) -> DataFrame:
    """Fit on a training set balanced with SMOTE, and score the original labelled applicants.

    The data is split first so that validation rows do not leak into imputation or oversampling.
    """
    output = OutputFolder(spark, output_dir)
    matrix, levels = _one_hot_encode(
        build_curated_matrix(read_tables(spark, source_dir, CURATED_TABLES))
    )
    split_matrix = prepare_holdout_split(matrix)
    train = split_matrix.transform(split_side, TRAIN)
    valid = split_matrix.transform(split_side, VALID)
    fills = dict.fromkeys(split_matrix.names, 0.0) | fit_means(train)
    oversampled = oversample_smote(
        train.fill(fills), APPLICANT_ID, LABEL_COLUMN, trees=FOREST_TREES
    )
    oversampled = partition_for_training(oversampled, [APPLICANT_ID, "gap"])
    class_balances = {
        "before": class_balance(train.rows, LABEL_COLUMN),
        "after": class_balance(oversampled.rows, LABEL_COLUMN),
    }
    output.write("training_classes", union_with_source(class_balances, "balancing"))
    model, curve = train_early_stopping(
        oversampled, valid, LABEL_COLUMN, BASELINE.within(budget), fills
    )
    return _save_and_score(
        replace(model, levels=levels), curve, split_matrix, output
    ).drop("prediction")


def _one_hot_encode(matrix: FeatureMatrix) -> tuple[FeatureMatrix, Levels]:
    levels = fit_levels(matrix.rows)
    return one_hot_matrix(matrix, levels), levels


def _build_baseline_matrix(
    spark: SparkSession, source_dir: str
) -> tuple[FeatureMatrix, Levels]:
    return _one_hot_encode(
        pack_application_features(
            clean_curated_applications(read_applications(spark, source_dir))
        )
    )


def _compare_variants(
    variants: Mapping[str, ModelVariant], output: OutputFolder
) -> DataFrame:
    """Fit the variants concurrently and write the scores, validation curve, top features and summary of each."""

    def evaluate_variant(name: str) -> tuple[DataFrame, tuple]:
        model, curve = fit_on_split(*variants[name])
        output.write(
            f"validation_curve/variant={name}",
            create_lookup_table(output.spark, curve, _LEARNING_CURVE_SCHEMA),
        )
        output.write(
            f"top_features/variant={name}",
            model.feature_importance(VARIANT_TOP_FEATURES).filter("in_top"),
        )
        scores_df = output.write(
            f"scores/variant={name}", model.predict(variants[name].rows)
        )
        auc_by_split = _compute_auc_by_group(scores_df, SPLIT_COLUMN)
        summary = (
            name,
            json.dumps(asdict(model.settings)),
            model.rounds,
            auc_by_split.get(TRAIN),
            auc_by_split.get(VALID),
        )
        return _add_auc_column(scores_df, auc_by_split, SPLIT_COLUMN), summary

    widest_matrix = max(
        (variant.rows for variant in variants.values()),
        key=lambda rows: len(rows.names),
    )
    scores, summaries = zip(*map_fits(widest_matrix, evaluate_variant, variants))
    summary_schema = "variant string, settings string, kept_rounds int, train_auc double, valid_auc double"
    scores = union_with_source(dict(zip(variants, scores)), "variant")
    outcomes_df = class_outcomes(
        scores, LABEL_COLUMN, "prediction", ["variant", SPLIT_COLUMN]
    )
    output.write_all(
        {
            "variants": create_lookup_table(output.spark, summaries, summary_schema),
            "class_outcomes": outcomes_df,
        }
    )
    return scores.drop("prediction")


def _save_and_reload_model(model: RiskModel, output: OutputFolder) -> RiskModel:
    reloaded_model = RiskModel.load(model.save(output))
    if not reloaded_model.agrees_with(model):
        raise RuntimeError(
            f"the model read back from {output.root} differs from the one fitted"
        )
    return reloaded_model


def _save_and_score(
    model: RiskModel,
    curve: Sequence[CurvePoint],
    rows: FeatureMatrix,
    output: OutputFolder,
    **reports: DataFrame,
) -> DataFrame:
    def score() -> DataFrame:
        scores_df = output.write("scores", model.predict(rows))
        return _add_auc_column(
            scores_df, _compute_auc_by_group(scores_df, SPLIT_COLUMN), SPLIT_COLUMN
        )

    if model.settings.patience:
        reports["validation_curve"] = create_lookup_table(
            output.spark, curve, _LEARNING_CURVE_SCHEMA
        )
    return run_concurrently(
        output.spark,
        score,
        lambda: model.save(output),
        lambda: output.write_all(reports),
    )[0]


def _compute_auc_by_group(scores_df: DataFrame, by: str) -> dict:
    """Return the AUC of each split or fold that contains both classes."""
    return dict(
        roc_auc(scores_df, LABEL_COLUMN, "probability", [by])
        .filter("auc IS NOT NULL")
        .select(by, "auc")
        .collect()
    )


def _add_auc_column(
    scores_df: DataFrame, auc_by_group: Mapping, by: str, name: str = "auc"
) -> DataFrame:
    return derive(scores_df, {name: f"double({recode(by, auc_by_group)})"})
