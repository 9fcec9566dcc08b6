"""Train boosted trees for a fixed number of rounds or with early stopping on validation AUC."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from riskframe.functions.sql import literal, quoted
from riskframe.models.risk_model import MISSING, RiskModel, assemble_features
from riskframe.models.settings import TreeSettings
from riskframe.operators.columns import project
from riskframe.operators.evaluation import roc_auc
from riskframe.operators.matrix import FEATURES, FeatureMatrix
from riskframe.session import MAX_CONCURRENT_ACTIONS, Item, Result, map_concurrently
from riskframe.sources.storage import checkpointed, get_shared_dir

# At every tree level, each partition shuffles a histogram per node and feature, regardless of its row count. That costs
# about as much as aggregating 16 million cells, so use few partitions until each holds 160 MB of binned features.
MIN_PARTITION_CELLS = 750_000
MAX_PARTITION_CELLS = 40_000_000
DEFAULT_PARTITIONS = 12

# Concurrent fits saturate the cluster together, so this many tasks are divided among them.
SHARED_TASKS = 24

# A running fit caches about 8 bytes per cell. Anything that spills to disk is read again at every tree level.
CACHED_CELLS_PER_CORE = 100_000_000

_PROBE_PATIENCE_MULTIPLIER = 4


class NoLabelledRows(ValueError):
    """Raised when there are no labelled rows to train on."""


class CurvePoint(NamedTuple):
    """The validation AUC after one round, and the best round and AUC so far."""

    round_no: int
    valid_auc: float
    best_round: int
    best_auc: float


def partition_for_training(
    matrix: FeatureMatrix, keys: Sequence[str], fits: int = 1
) -> FeatureMatrix:
    """Evenly repartition, sort and checkpoint the rows once, for use by up to ``fits`` concurrent fits.

    MLlib samples rows by position. Persisting the order makes a fit independent of the source file
    layout and the number of cores, and lets a replacement executor recompute exactly the
    sample that was lost.
    """
    n_rows = matrix.rows.count()
    if not n_rows:
        raise NoLabelledRows("a model needs labelled rows, and there are none")
    n_cells = n_rows * len(matrix.names)
    target_partitions = min(DEFAULT_PARTITIONS, SHARED_TASKS / fits)
    n_partitions = math.ceil(
        max(
            min(n_cells / MIN_PARTITION_CELLS, target_partitions),
            n_cells / MAX_PARTITION_CELLS,
            1,
        )
    )
    sorted_rows = matrix.rows.repartition(n_partitions, *keys).sortWithinPartitions(
        *keys
    )
    return FeatureMatrix(checkpointed(sorted_rows), matrix.names)


def map_fits(
    matrix: FeatureMatrix, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one fit per item on rows of the matrix, limiting concurrency to what fits in cluster memory."""
    spark = matrix.rows.sparkSession
    n_cells = max(matrix.rows.count() * len(matrix.names), 1)
    max_cached_fits = (
        spark.sparkContext.defaultParallelism * CACHED_CELLS_PER_CORE // n_cells
    )
    return map_concurrently(
        spark,
        fit_fn,
        items,
        at_once=min(max(max_cached_fits, 1), MAX_CONCURRENT_ACTIONS),
    )


def train_weighted(
    train: FeatureMatrix,
    label: str,
    settings: TreeSettings,
    fills: Mapping[str, float] | None = None,
) -> RiskModel:
    """Fit all ``settings.rounds`` trees, weighting rows with label 1 by ``settings.positive_weight``.

    Missing values are imputed from ``fills``. Features with no fill value use a sentinel that trees can split on.
    """
    # MLlib truncates the growing lineage of its residuals only if the session has a checkpoint directory.
    get_shared_dir(train.rows.sparkSession)
    fills = {name: (fills or {}).get(name, MISSING) for name in train.names}
    weight_expr = (
        f"if({quoted(label)} = 1, {literal(float(settings.positive_weight))}, 1D)"
    )
    rows = project(
        assemble_features(train, fills),
        {"label": quoted(label), "weight": weight_expr},
        keep=[FEATURES],
    )
    estimator = GBTClassifier(
        weightCol="weight",
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=settings.min_split_gain,
        maxBins=settings.max_bins,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.column_share)),
        seed=settings.seed,
    )
    return RiskModel(estimator.fit(rows), settings, fills)


def train_early_stopping(
    train: FeatureMatrix,
    valid: FeatureMatrix,
    label: str,
    settings: TreeSettings,
    fills: Mapping[str, float] | None = None,
) -> tuple[RiskModel, list[CurvePoint]]:
    """Train until validation AUC has not improved for ``settings.patience`` rounds, and keep the best round.

    Returns the model and the validation curve up to the stopping round. If a class is missing from the
    validation set, the curve is empty and all fitted trees are kept.

    MLlib can neither stop early on AUC nor resume training, so a short probe model is fitted first. The
    full number of rounds is trained only if the probe does not trigger early stopping.
    """
    patience = settings.patience or settings.rounds
    for rounds in sorted(
        {min(_PROBE_PATIENCE_MULTIPLIER * patience, settings.rounds), settings.rounds}
    ):
        model = replace(
            train_weighted(train, label, replace(settings, rounds=rounds), fills),
            settings=settings,
        )
        curve = truncate_at_early_stop(
            [auc for _, auc in sorted(validation_curve(model, valid, label).collect())],
            patience,
        )
        if not curve:
            return model, curve
        if curve[-1].round_no - curve[-1].best_round >= patience:
            break
    return model.first_trees(curve[-1].best_round), curve


def validation_curve(
    model: RiskModel, valid: FeatureMatrix, label: str, every: int = 1
) -> DataFrame:
    """Return the exact ``valid_auc`` by ``round_no``, or no rows if a class is missing from the validation set."""
    scores = model.staged_scores(valid).filter(f"round_no % {every} = 0")
    auc_by_round = roc_auc(scores, label, "score", ["round_no"])
    return auc_by_round.filter("auc IS NOT NULL").selectExpr(
        "round_no", "auc AS valid_auc"
    )


def truncate_at_early_stop(
    auc_by_round: Sequence[float], patience: int
) -> list[CurvePoint]:
    """Return the curve up to the first point where AUC has not strictly improved for ``patience`` rounds."""
    curve = []
    best_round, best_auc = 0, -math.inf
    for round_no, auc in enumerate(auc_by_round, 1):
        if auc > best_auc:
            best_round, best_auc = round_no, auc
        curve.append(CurvePoint(round_no, auc, best_round, best_auc))
        if round_no - best_round >= patience:
            break
    return curve
