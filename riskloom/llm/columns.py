"""Column helpers for whitespace tokenization and for isolating working columns from input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PASSTHROUGH_PREFIX = "_carried_"


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace, keeping empty tokens. Normalizes to spaces first, as splitting on a space is fastest."""
    return F.split(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " "), " "
    )


def words(text: Column) -> Column:
    """Return the non-empty tokens delimited by ASCII whitespace, or an empty array for null text."""
    return F.array_remove(split_on_whitespace(text), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def with_working_columns(frame: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and prefix the input columns to avoid name collisions."""
    return frame.select("*", *working_cols.values()).toDF(
        *[_PASSTHROUGH_PREFIX + name for name in frame.columns], *working_cols
    )


def _passthrough_col(name: str) -> Column:
    """Return the prefixed input column originally called ``name``."""
    return F.col(f"`{_PASSTHROUGH_PREFIX}{name.replace('`', '``')}`")


def restore(frame: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns. Each result replaces the column of the same name, or is appended if there is none."""
    names = [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in frame.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    columns = [
        results.pop(name.lower(), _passthrough_col(name)).alias(name) for name in names
    ]
    return frame.select(
        *columns, *[column.alias(name) for name, column in results.items()]
    )


def with_columns_no_inline(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Catalyst may inline a plain projection into downstream filters and into the body of a higher-order
    function, where it would be re-evaluated for every array element. It never inlines a generator.
    """
    return frame.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )
