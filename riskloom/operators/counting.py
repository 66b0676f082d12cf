"""Exact counts of high-cardinality keys, with bounded memory per task at any input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import find_hot_keys

TASK_ROWS = 250_000


def count_keys(keys: DataFrame, name: str) -> DataFrame:
    """Return each distinct row of ``keys`` with its occurrence count in column ``name``.

    A plain ``groupBy`` does a partial aggregation within each file split. For unique keys that saves nothing
    and needs a hash table of the whole split. Instead, keys are hash-partitioned first, with the partition
    count scaled to the row count. Only hot keys, which would skew those partitions, are aggregated map-side.
    """
    n_partitions = max(
        keys.sparkSession.sparkContext.defaultParallelism,
        math.ceil(keys.count() / TASK_ROWS),
    )
    is_hot = F.xxhash64(*keys.columns).isin(list(find_hot_keys(keys, keys.columns)))
    key_dfs = keys.filter(is_hot), keys.filter(~is_hot).repartition(
        n_partitions, *keys.columns
    )
    hot_counts_df, other_counts_df = (
        df.groupBy(*keys.columns).agg(F.count("*").alias(name)) for df in key_dfs
    )
    return hot_counts_df.union(other_counts_df)
