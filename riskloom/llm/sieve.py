"""A Spark SQL Bloom filter that drops non-matching rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets four bits of one 64-bit word. At four keys per word, the false positive rate is about 0.5%.
KEYS_PER_WORD = 4
MAX_WORDS = 2**21


def bloom_filter_condition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every row whose ``keys`` are in ``df``, plus a few false positives.

    ``df`` should be materialized. The filter is sent to every task, so its size is capped at 16 MB. For
    larger inputs the predicate is always true, and the downstream join does all the filtering.
    """
    n_words = df.count() // KEYS_PER_WORD + 1
    if n_words > MAX_WORDS:
        return F.lit(True)
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"int(pmod({hash_expr} >> 24, {n_words}))")
    bit_mask = F.expr(
        " | ".join(
            f"(1L << int(({hash_expr} >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    bitset_df = (
        df.select(word_index.alias("word_no"), bit_mask.alias("bits"))
        .union(df.sparkSession.range(n_words).select("id", F.lit(0)))
        .groupBy("word_no")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word_no", "bits")))["bits"])
    )
    return bitset_df.scalar()[word_index].bitwiseAND(bit_mask) == bit_mask
