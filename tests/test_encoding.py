"""Tests for encoding features as Spark ML vectors."""

from riskloom.features import FeatureTypes
from riskloom.ml.encoding import Encoder
from tests.helpers import get_physical_plan


def test_small_ml_vector_avoids_python_udf_and_matches_sparse_vector(spark):
    df = spark.range(40).selectExpr(
        "nullif(id % 7, 3) AS amount", "string(nullif(id % 5, 0)) AS kind", "'' AS note"
    )
    encoder = Encoder.fit(df.filter("kind != '4'"), FeatureTypes.of(df))
    assert "Python" not in get_physical_plan(df.select(encoder.ml_vector()))
    for dense, sparse in df.select(
        encoder.ml_vector(), encoder.sparse_vector()
    ).collect():
        assert list(dense.toArray()) == [sparse.get(index, 0) for index in range(5)]
