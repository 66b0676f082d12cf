"""Tests for exact key counts with bounded partition sizes."""

from collections import Counter

from pyspark.sql import functions as F

from riskloom.operators import counting
from riskloom.operators.joins import find_hot_keys


def test_count_keys_bounds_partition_size_and_counts_hot_key_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "TASK_ROWS", 1000)
    keys_df = spark.range(30_000).selectExpr(
        "string(IF(id % 3 = 0, -1, id % 29000)) AS key"
    )
    assert find_hot_keys(keys_df, ["key"])
    counts = (
        counting.count_keys(keys_df, "n")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in counts) == sorted(
        Counter(row.key for row in keys_df.collect()).items()
    )
    assert max(Counter(row.task for row in counts).values()) <= 1000
