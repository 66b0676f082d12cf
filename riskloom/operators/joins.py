"""Many-to-one joins that handle skew from hot keys, such as a broker's pooled account or a capital city."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import fits_broadcast

# Hot keys are detected from a sample. Sampling only affects partitioning, not the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 4
MAX_HOT_KEYS = 2_000

_SALT = "_salt"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter a large table with a broadcast semi join on a small set of join keys, avoiding a shuffle."""
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would fill over half a shuffle partition to its salt bucket count."""
    counts = (
        facts.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .filter(F.col("count") >= MIN_SAMPLE_COUNT)
        .orderBy(F.desc("count"))
    )
    sample_counts = dict(counts.take(MAX_HOT_KEYS + 1))
    n_sampled = sample_counts.pop(None, 0)
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = {
        key: math.ceil(2 * n_partitions * count / n_sampled)
        for key, count in sample_counts.items()
    }
    return {key: n_buckets for key, n_buckets in bucket_counts.items() if n_buckets > 1}


def _salt_bucket_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    key_hash = F.xxhash64(*keys)
    bucket_counts = F.expr(
        f"map({', '.join(f'{key}L, {n_buckets}' for key, n_buckets in hot_keys.items())})"
    )
    return F.when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)


def join_on(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Equi-join on ``keys`` without duplicating the key columns, leaving broadcasts and skew to Spark."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return facts.join(
        table.withColumnsRenamed(aliases), reduce(and_, conditions), how
    ).drop(*aliases.values())


def join_lookup_tables(
    facts: DataFrame,
    *tables: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts`` to lookup tables that each have at most one row per join key ``on``.

    Tables within the broadcast limit are broadcast. For larger ones, hot keys are salted by
    ``row_id`` into task-sized buckets, and only the lookup rows for those keys are replicated.
    All tables share that partitioning, so ``facts`` is shuffled once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an 'inner' or 'left' join, not {how!r}")
    key_types = {tuple(dict(df.dtypes)[key] for key in on) for df in (facts, *tables)}
    if len(key_types) > 1:
        raise TypeError(
            f"the key types {sorted(key_types)} differ, so equal keys would hash apart"
        )

    broadcastable = [fits_broadcast(table) for table in tables]
    hot_keys = {} if all(broadcastable) else find_hot_keys(facts, on)
    if hot_keys:
        n_buckets = _salt_bucket_count(on, hot_keys)
        facts = facts.withColumn(
            _SALT, F.pmod(F.xxhash64(row_id), n_buckets).cast("int")
        )
    for table, can_broadcast in zip(tables, broadcastable):
        if can_broadcast:
            facts = join_on(facts, F.broadcast(table), on, how, nulls_match)
        elif hot_keys:
            salted_table = table.withColumn(
                _SALT, F.explode(F.sequence(F.lit(0), n_buckets - 1))
            )
            facts = join_on(facts, salted_table, [*on, _SALT], how, nulls_match)
        else:
            facts = join_on(facts, table, on, how, nulls_match)
    return facts.drop(_SALT)
