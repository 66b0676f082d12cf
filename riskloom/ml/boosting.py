"""Gradient-boosted tree model and trainer. Trees are fitted with Spark ML and exported to a NumPy node array."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features import LABEL
from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.functions.sparse import to_ml_vector
from riskloom.ml import oversampling, trees
from riskloom.ml.encoding import Encoder
from riskloom.ml.splits import choose_by_label
from riskloom.ml.training_sets import TrainingSet
from riskloom.ml.trees import LEAF
from riskloom.session import checkpoint, collect_bounded, new_scratch_path

N_TREES = 300
MAX_NODES = 250_000


@dataclass(frozen=True)
class BoostedModel:
    encoder: Encoder
    trees: np.ndarray
    n_fit: int | None = None
    positive_weight: float | None = None

    def first_trees(self, n_trees: int) -> BoostedModel:
        """Return the model truncated to its first ``n_trees``, as if training had stopped there."""
        return replace(self, trees=self.trees[:n_trees])

    def margin(self) -> Column:
        """Return the log-odds of default, computing only the inputs used in a split."""
        compact_trees, used_positions = trees.compact_to_used_inputs(self.trees)
        return trees.margin(compact_trees, self.encoder.vector(used_positions))

    def contributions(self) -> Column:
        """Return each input's Shapley contribution to the margin, in encoder input order."""
        return self._contributions_by(range(len(self.encoder.inputs)))

    def feature_contributions(self) -> Column:
        """Return contributions summed per feature, with features ordered by their first input."""
        features = list(self.encoder.positions_by_feature())
        return self._contributions_by(
            [features.index(model_input.feature) for model_input in self.encoder.inputs]
        )

    def strongest_features(self, n_features: int) -> Column:
        """Return the top ``(feature, contribution)`` pairs by absolute contribution, breaking ties by input order.

        A feature's one-hot inputs are summed first, so it cannot appear twice or be understated.
        """
        features = list(self.encoder.positions_by_feature())

        def to_sort_struct(contribution: Column, index: Column) -> Column:
            return F.struct(
                -F.abs(contribution),
                index,
                F.lit(features)[index].alias("feature"),
                contribution.alias("contribution"),
            )

        return F.slice(
            F.sort_array(F.transform(self.feature_contributions(), to_sort_struct)),
            1,
            n_features,
        )

    def _contributions_by(self, output_indices: Sequence[int]) -> Column:
        compact_trees, used_positions = trees.compact_to_used_inputs(self.trees)
        return trees.contributions(
            compact_trees,
            self.encoder.vector(used_positions),
            [output_indices[i] for i in used_positions],
            max(output_indices) + 1,
        )


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer with log loss that handles class imbalance by weighting or oversampling.

    Each tree is fitted to the residuals of the previous trees, without row or feature subsampling.
    """

    n_trees: int = N_TREES
    seed: int = DEFAULT_SEED
    depth: int = 4
    learning_rate: float = 0.05
    # Spark ML has no penalty on leaf values, so a minimum leaf size provides the regularization.
    min_leaf_rows: int = 20

    def fit_weighted(
        self, training_set: TrainingSet, n_tasks: int | None = None
    ) -> BoostedModel:
        """Fit with defaults weighted by the ratio of repaid to defaulted training rows."""
        train_df, counts, encoder = training_set
        encoded_df = _repartition_evenly(train_df, training_set, n_tasks).select(
            LABEL, encoder.ml_vector().alias("features")
        )
        return self._fit(encoder, encoded_df, counts.repaid / counts.defaulted)

    def fit_oversampled(
        self, training_set: TrainingSet, n_tasks: int | None = None
    ) -> BoostedModel:
        """Fit after balancing the classes with synthetic rows, which are used only for this fit."""
        train_df, counts, encoder = training_set
        balanced_df = oversampling.balanced_rows(
            oversampling.encode(train_df, encoder), counts, self.seed
        )
        features = to_ml_vector(F.col("vector"), len(encoder.inputs)).alias("features")
        return self._fit(
            encoder,
            _repartition_evenly(balanced_df, training_set, n_tasks).select(
                LABEL, features
            ),
            positive_weight=1.0,
        )

    def _fit(
        self, encoder: Encoder, encoded_df: DataFrame, positive_weight: float
    ) -> BoostedModel:
        examples_df = encoded_df.select(
            F.col(LABEL).cast("double").alias("label"),
            choose_by_label(1.0, positive_weight).alias("weight"),
            "features",
        )
        # Checkpoint to truncate the lineage; otherwise every task in 1,200 passes would carry the full upstream plan.
        gbt_model = GBTClassifier(
            weightCol="weight",
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        ).fit(checkpoint(examples_df))
        fitted_trees = export_trees(encoded_df.sparkSession, gbt_model)
        # A root node's cover is the number of rows the model was actually trained on.
        return BoostedModel(
            encoder, fitted_trees, int(fitted_trees["cover"][0, 1]), positive_weight
        )


def _repartition_evenly(
    df: DataFrame, training_set: TrainingSet, n_tasks: int | None
) -> DataFrame:
    """Repartition ``df`` evenly to avoid stragglers in each pass, capped at the training set's partition count."""
    max_partitions = training_set.rows.rdd.getNumPartitions()
    return df.repartition(min(n_tasks or max_partitions, max_partitions))


def export_trees(spark: SparkSession, gbt_model: GBTClassificationModel) -> np.ndarray:
    """Export the trees by saving the model and reading it back, since only the saved format exposes node cover."""
    model_path = new_scratch_path(spark, "trees")
    gbt_model.write().save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    saved_nodes = {
        (node["treeID"], node["id"]): node
        for node in collect_bounded(nodes_df, MAX_NODES, "tree nodes")
    }

    weights = gbt_model.treeWeights
    exported_nodes = {}
    stack = [(tree_no, 1, 0) for tree_no in range(len(weights))]
    while stack:
        tree_no, node_no, saved_id = stack.pop()
        node = saved_nodes[tree_no, saved_id]
        if node["leftChild"] < 0:
            # Spark's raw prediction is half the log-odds.
            exported_nodes[tree_no, node_no] = (
                LEAF,
                0.0,
                2 * weights[tree_no] * node["prediction"],
                node["rawCount"],
            )
        else:
            # Spark branches left on value <= threshold, which is equivalent to value < the next double.
            split_value = math.nextafter(
                node["split"]["leftCategoriesOrThreshold"][0], math.inf
            )
            exported_nodes[tree_no, node_no] = (
                node["split"]["featureIndex"],
                split_value,
                0.0,
                node["rawCount"],
            )
            stack += [
                (tree_no, 2 * node_no, node["leftChild"]),
                (tree_no, 2 * node_no + 1, node["rightChild"]),
            ]
    return trees.build_trees_from_nodes(exported_nodes)
