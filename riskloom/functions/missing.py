"""Missing value handling. Spark orders NaN above every number, so convert it to null before any comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in float_cols}
    )
