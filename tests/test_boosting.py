"""Tests that exported gradient-boosted trees reproduce Spark ML's predictions."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from riskloom.functions.lending import margin_to_probability
from riskloom.ml import trees
from riskloom.ml.boosting import export_trees
from riskloom.operators.ranking import compute_ranking_metrics


def test_exported_trees_match_spark_scores_including_at_split_thresholds(spark):
    def make_feature_grid(step):
        grid_df = spark.range(400).selectExpr(
            f"array(id % 10 * {step}D, id % 7 * {step}D) AS vector", "id"
        )
        return grid_df.withColumn("features", array_to_vector("vector"))

    train_df = make_feature_grid(1).withColumn(
        "label", F.expr("double(vector[0] + vector[1] + id % 3 > 9)")
    )
    model = GBTClassifier(maxIter=3, maxDepth=4, stepSize=0.05).fit(train_df)
    exported_probability = margin_to_probability(
        trees.margin(export_trees(spark, model), F.col("vector"))
    )
    scores = np.array(
        model.transform(make_feature_grid(0.5))
        .select(vector_to_array("probability")[1], exported_probability)
        .collect()
    )
    assert np.allclose(scores[:, 0], scores[:, 1], rtol=0, atol=1e-12)
