"""Reshaping helpers for profiling many columns in a single pass over a table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one ``(*keep, column_name, value)`` row per non-null value."""
    cast_df = df.selectExpr(
        *[f"`{name}` AS `_kept_{name}`" for name in keep],
        *[f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns],
    )
    return (
        cast_df.unpivot(
            [f"_kept_{name}" for name in keep], list(columns), "column_name", "value"
        )
        .toDF(*keep, "column_name", "value")
        .filter(F.col("value").isNotNull())
    )


def with_column_share(
    df: DataFrame, count_col: str, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add each value's share of its ``column_name`` total, grouped by the low-cardinality columns in ``per``.

    A column can have any number of distinct values, so totals are joined back rather than computed
    with a window. The broadcast table has one row per profiled column and ``per`` group.
    """
    df, keys = checkpoint(df), ["column_name", *per]
    totals = df.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    return (
        df.join(F.broadcast(totals), keys)
        .withColumn(output_col, F.col(count_col) / F.col("_total"))
        .drop("_total")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
