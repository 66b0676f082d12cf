"""Label counts, and holdout and cross-validation splits derived from a single seeded, stratified shuffle."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.features import LABEL
from riskloom.functions.randomness import DEFAULT_SEED, random_sort_key
from riskloom.operators.ordering import assign_row_numbers

N_FOLDS = 5
HOLDOUT_FRACTION = Fraction(1, 5)


class LabelCounts(NamedTuple):
    repaid: int
    defaulted: int

    @classmethod
    def of(cls, df: DataFrame) -> LabelCounts:
        return cls(
            *df.agg(
                F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
            ).first()
        )

    @property
    def minority_label(self) -> int:
        """The less frequent label, or 1 (defaulted) on a tie."""
        return 0 if self.repaid < self.defaulted else 1

    def require_both(self) -> LabelCounts:
        if not all(self):
            raise ValueError(
                f"a model needs both repaid and defaulted loans to learn from, not {self}"
            )
        return self


def choose_by_label(repaid_value: float, defaulted_value: float) -> Column:
    return F.when(F.col(LABEL) == 1, defaulted_value).otherwise(repaid_value)


def assign_splits(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``in_holdout`` and ``fold`` columns to labelled loans, stratified by label with exact split sizes.

    The default rate drifts with load order, so rows are shuffled within each label before splitting.
    The result is materialized, so it can be reused without recomputing the joins upstream of ``df``.
    """
    shuffled_df = assign_row_numbers(
        df, [LABEL, random_sort_key(seed, "split", "loan_id")], "_row_no"
    ).rows
    counts = LabelCounts.of(shuffled_df)
    index_in_label = F.col("_row_no") - 1 - choose_by_label(0, counts.repaid)
    holdout_size = choose_by_label(
        *(math.ceil(count * HOLDOUT_FRACTION) for count in counts)
    )
    split_cols = {
        "in_holdout": index_in_label < holdout_size,
        "fold": (F.col("_row_no") % N_FOLDS).cast("int"),
    }
    return shuffled_df.withColumns(split_cols).drop("_row_no")


def assign_load_order_blocks(
    df: DataFrame, output_col: str, n_blocks: int = N_FOLDS
) -> DataFrame:
    """Split rows by load order into equal-sized blocks numbered from 0. Earlier blocks get the remainder rows."""
    numbered_df, n_rows = assign_row_numbers(df, ["loan_id"], output_col)
    block_size, remainder = divmod(n_rows, n_blocks)
    block_ends = [
        block * block_size + min(block, remainder) for block in range(1, n_blocks)
    ]
    return numbered_df.withColumn(
        output_col,
        sum(((F.col(output_col) > end).cast("int") for end in block_ends), F.lit(0)),
    )
