"""Aggregates that are well defined on constant and empty groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero_if_constant(agg_func: str, column: str) -> Column:
    # Merging partial moments introduces floating-point error, which would look like a small nonzero variance.
    return F.expr(
        f"{agg_func}(`{column}`) * IF(min(`{column}`) = max(`{column}`), 0, 1)"
    )


def sample_variance(column: str) -> Column:
    """Return the sample variance: exactly 0 for constant values, null for fewer than two values."""
    return _zero_if_constant("var_samp", column)


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation: exactly 0 for constant values, null for fewer than two values."""
    return _zero_if_constant("stddev_samp", column)


def population_stddev(column: str) -> Column:
    """Return the population standard deviation: exactly 0 for constant values, null if there are no values."""
    return _zero_if_constant("stddev_pop", column)


def mean(column: str) -> Column:
    """Return the mean as a double. ``avg`` would round a decimal column's mean to the input scale plus four."""
    return F.expr(f"try_divide(CAST(sum(`{column}`) AS DOUBLE), count(`{column}`))")
