"""Row numbers, running totals and exact quantiles, without sorting any group in a single task.

A window such as ``partitionBy(model).orderBy(score)`` sends a whole group to one task. Here rows
are range-partitioned instead, so a large group spans many tasks. Each partition is summed locally,
and only the partition totals are combined to compute offsets. The partitioned data is read twice, so
it is materialized first to keep the range boundaries consistent even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpoint, stage

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition ID above them.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> NumberedRows:
    """Add consecutive row numbers starting at 1 as ``output_col``. ``order_by`` must not have ties."""
    sorted_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    # Safe to collect: one row per shuffle partition, regardless of input size.
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    local_index = F.col("_place").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return NumberedRows(
        sorted_df.withColumn(output_col, offset + local_index + 1).drop("_place"),
        offsets[-1],
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str | Column,
    weights: Sequence[str],
) -> DataFrame:
    """For each weight column ``w``, add its inclusive running total ``w_cum`` and its group total ``w_total``.

    Both are computed within the ``group_by`` groups. Aggregate ties first: ``df`` must have one row per
    group and ``order_by`` value, which also prevents a frequent value from skewing its partition.
    """
    partition_key = F.struct(*group_by, F.spark_partition_id().alias("_range"))
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, order_by).withColumn("_cell", partition_key)
    )

    group_window = Window.partitionBy(*[F.col("_cell")[key] for key in group_by])
    prior_window = group_window.orderBy("_cell._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy("_cell")
        .agg(*[F.sum(weight).alias(weight) for weight in weights])
        .select(
            "_cell",
            *[
                F.coalesce(F.sum(weight).over(prior_window), F.lit(0)).alias(
                    f"_before_{weight}"
                )
                for weight in weights
            ],
            *[
                F.sum(weight).over(group_window).alias(f"{weight}_total")
                for weight in weights
            ],
        )
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumns(
            {f"{weight}_cum": F.sum(weight).over(running_window) for weight in weights}
        )
        .join(offsets, "_cell")
        .withColumns(
            {
                f"{weight}_cum": F.col(f"{weight}_cum") + F.col(f"_before_{weight}")
                for weight in weights
            }
        )
        .drop("_cell", *[f"_before_{weight}" for weight in weights])
    )


def rank_distinct_values(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each group's distinct non-null values in ascending order, adding ``n``, ``n_cum`` and ``n_total``."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("n"))
    )
    return with_running_totals(counts, group_by, value_col, ["n"])


def quantile_position(p: Fraction) -> Column:
    """Return the zero-based position ``floor(p * (n_total - 1))`` in ranked values, using integer arithmetic."""
    return F.expr(f"({p.numerator} * (n_total - 1)) DIV {p.denominator}")


def quantile_weight(p: Fraction) -> Column:
    """Return a ranked value's weight in the interpolated quantile, scaled by ``p.denominator``."""
    position = quantile_position(p)
    remainder = F.expr(f"({p.numerator} * (n_total - 1)) % {p.denominator}")
    first_pos = F.expr("n_cum - n")
    last_pos = F.expr("n_cum - 1")
    lower_weight = F.when(
        position.between(first_pos, last_pos), p.denominator - remainder
    ).otherwise(0)
    return lower_weight + F.when(
        (position + 1).between(first_pos, last_pos), remainder
    ).otherwise(0)


def quantile(value_col: str, p: Fraction) -> Column:
    """Return an aggregate expression for the exact, linearly interpolated quantile of ranked values."""
    return F.sum(F.col(value_col) * (quantile_weight(p) / p.denominator))
