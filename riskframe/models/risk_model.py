"""A fitted model and the preprocessing metadata needed to score new rows."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, posexplode

from riskframe.functions.sql import quoted
from riskframe.models.settings import TreeSettings
from riskframe.operators.encoding import Levels, one_hot_matrix
from riskframe.operators.matrix import FEATURES, FeatureMatrix
from riskframe.sources.storage import (
    OutputFolder,
    exists,
    read_text,
    create_lookup_table,
    write_text,
)

# The name of a job's model in its output directory.
MODEL = "model"

# MLlib trees do not support missing values. A sentinel below all real values lets a single split isolate them.
MISSING = -1e30

_IMPORTANCE_SCHEMA = "feature string, split_count bigint, split_share double, importance_rank int, in_top boolean, gain_share double"


def assemble_features(
    matrix: FeatureMatrix, fills: Mapping[str, float] | None = None
) -> DataFrame:
    """Return the rows with ``features`` as an MLlib vector, imputing missing values from ``fills`` or ``MISSING``."""
    imputed = matrix.fill(dict.fromkeys(matrix.names, MISSING) | dict(fills or {}))
    return imputed.rows.withColumn(FEATURES, array_to_vector(FEATURES))


@dataclass(frozen=True)
class RiskModel:
    """Boosted trees with their settings, fill values in feature order, and the levels of categorical inputs."""

    trees: GBTClassificationModel
    settings: TreeSettings
    fills: dict[str, float]
    levels: Levels = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return list(self.fills)

    @property
    def rounds(self) -> int:
        return self.trees.getNumTrees

    @cached_property
    def nodes(self) -> pa.Table:
        """All nodes in preorder, with their 0-based ``tree`` and either ``feature`` and ``cut`` or ``leaf_value``.

        MLlib exposes nodes only in its saved model data, so the trees are written to the shared directory once.
        """
        temp_dir = OutputFolder(SparkSession.active())
        self.trees.write().save(temp_dir.path("trees"))
        node_data = temp_dir.spark.read.parquet(temp_dir.path("trees/data")).selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "if(nodeData.leftChild >= 0, nodeData.split.featureIndex, NULL) AS feature",
            "nodeData.split.leftCategoriesOrThreshold AS cut",
            "if(nodeData.leftChild >= 0, NULL, nodeData.prediction) AS leaf_value",
        )
        return node_data.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])

    def predict(self, matrix: FeatureMatrix) -> DataFrame:
        """Return the non-feature columns, the ``probability`` of label 1 and the 0/1 ``prediction``.

        Also supports streaming input.
        """
        rows = self._inputs(matrix)
        other_columns = [quoted(name) for name in rows.columns if name != FEATURES]
        scored = self.trees.transform(rows).select(
            *other_columns, vector_to_array("probability")[1].alias("probability")
        )
        return scored.selectExpr("*", "int(probability > 0.5) AS prediction")

    def staged_scores(self, matrix: FeatureMatrix) -> DataFrame:
        """Return the non-feature columns and the cumulative ``score`` after each ``round_no``.

        A single pass finds each row's leaf in every tree and sums the leaf values within the row, without a shuffle.
        """
        leaves = self.nodes.filter(pc.field("leaf_value").is_valid())
        leaf_scores = (
            leaves["leaf_value"].to_numpy()
            * np.array(self.trees.treeWeights)[leaves["tree"].to_numpy()]
        )
        tree_offsets = np.searchsorted(
            leaves["tree"].to_numpy(), np.arange(self.rounds)
        )

        @arrow_udf("array<double>")
        def accumulate_scores(predicted_leaves: pa.Array) -> pa.Array:
            leaf_indices = (
                predicted_leaves.flatten()
                .to_numpy()
                .astype(int)
                .reshape(-1, len(tree_offsets))
            )
            row_offsets = np.arange(len(leaf_indices) + 1, dtype=np.int32) * len(
                tree_offsets
            )
            return pa.ListArray.from_arrays(
                row_offsets,
                leaf_scores[tree_offsets + leaf_indices].cumsum(axis=1).ravel(),
            )

        rows = self._inputs(matrix)
        other_columns = [quoted(name) for name in rows.columns if name != FEATURES]
        with_leaves = self.trees.transform(rows, {self.trees.leafCol: "leaves"})
        staged = with_leaves.select(
            *other_columns,
            posexplode(accumulate_scores(vector_to_array("leaves"))).alias(
                "tree", "score"
            ),
        )
        return staged.selectExpr(*other_columns, "tree + 1 AS round_no", "score")

    def first_trees(self, rounds: int) -> RiskModel:
        """Return the model truncated to ``rounds`` trees. Only MLlib's JVM class can be built from a list of trees."""
        if rounds >= self.rounds:
            return self
        java_model = self.trees._java_obj
        model_class = (
            SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        truncated = model_class(
            java_model.uid(),
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
            len(self.fills),
        )
        model = replace(self, trees=GBTClassificationModel(truncated))
        vars(model)["nodes"] = self.nodes.filter(pc.field("tree") < rounds)
        return model

    def feature_importance(self, top: int = 50) -> DataFrame:
        """Return each feature's split count, split share, rank by split count, ``in_top`` flag and gain share."""
        split_counts = Counter(self.nodes["feature"].drop_null().to_pylist())
        gains = self.trees.featureImportances.toArray()
        ranked = sorted(
            enumerate(self.features), key=lambda item: (-split_counts[item[0]], item[1])
        )
        split_shares = {
            idx: split_counts[idx] / split_counts.total() if split_counts else None
            for idx, _ in ranked
        }
        rows = [
            (
                name,
                split_counts[idx],
                split_shares[idx],
                rank,
                rank <= top and idx in split_counts,
                gains[idx],
            )
            for rank, (idx, name) in enumerate(ranked, 1)
        ]
        return create_lookup_table(SparkSession.active(), rows, _IMPORTANCE_SCHEMA)

    def save(self, output: OutputFolder, name: str = MODEL) -> str:
        """Save the trees in MLlib format and the metadata as ``model.json``, and return the model's path."""
        path = output.claim(name)
        self.trees.write().overwrite().save(f"{path}/trees")
        metadata = {
            "settings": asdict(self.settings),
            "kept_rounds": self.rounds,
            "fills": self.fills,
            "levels": self.levels,
        }
        write_text(output.spark, f"{path}/model.json", json.dumps(metadata, indent=1))
        return path

    @classmethod
    def load(cls, path: str) -> RiskModel:
        """Load a model written by ``save``."""
        metadata = json.loads(read_text(SparkSession.active(), f"{path}/model.json"))
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            trees,
            TreeSettings(**metadata["settings"]),
            metadata["fills"],
            metadata["levels"],
        )

    @staticmethod
    def is_saved(path: str) -> bool:
        """Return whether a ``save`` to ``path`` has completed."""
        return exists(SparkSession.active(), f"{path}/model.json")

    def agrees_with(self, other: RiskModel) -> bool:
        """Return whether both models have exactly the same inputs and trees, and so score every row identically."""
        same_inputs = (
            list(self.fills.items()) == list(other.fills.items())
            and self.levels == other.levels
        )
        return (
            same_inputs
            and self.trees.treeWeights == other.trees.treeWeights
            and self.nodes.equals(other.nodes)
        )

    def _inputs(self, matrix: FeatureMatrix) -> DataFrame:
        unencoded = {
            name: levels
            for name, levels in self.levels.items()
            if name in matrix.other_columns
        }
        if unencoded:
            matrix = one_hot_matrix(matrix, unencoded)
        return assemble_features(matrix.select(self.features), self.fills)
