"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Rows and queries are partitioned into blocks of bounded size. Each task builds a sorted list per dimension
for one row block, runs one query block against those lists, and emits only k rows per query.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import read_table
from riskloom.session import stage

QUANTIZATION_SCALE = 64
N_RESULTS = 20
QUERY_INTERVAL = 20
BLOCK_SIZE = 16_384
QUERIES_PER_SCAN = 128


def quantize(vector: Column, scale: int = QUANTIZATION_SCALE) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x)),
    )


class SortedListIndex:
    """Index of ``rows`` with one sorted list per dimension. Score ties are broken in favor of the earlier row."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray) -> None:
        self.rows, self.ids = rows, ids
        self.order = np.argsort(rows, axis=0)
        self.values = np.take_along_axis(rows, self.order, axis=0)

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top k ``score * n_rows - row`` keys, padded with ``-inf``, and its count of scored rows.

        Each iteration doubles the scan depth and scores any rows not yet seen. Lists are read from the
        top where a query's component is positive and from the bottom where it is negative. Queries share
        these accesses, but each stops as soon as the upper bound computed from the last values read
        cannot beat its k-th result.
        """
        n_rows = len(self.rows)
        top_keys = np.full((len(queries), k), -np.inf, self.rows.dtype)
        n_scored = np.zeros(len(queries), np.int64)
        active = np.arange(len(queries))
        seen = np.zeros(n_rows, bool)
        depth = 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            next_depth = min(n_rows, 2 * depth + 1)
            accessed = np.zeros(n_rows, bool)
            accessed[
                self.order[
                    n_rows - next_depth : n_rows - depth,
                    (active_queries > 0).any(axis=0),
                ]
            ] = True
            accessed[self.order[depth:next_depth, (active_queries < 0).any(axis=0)]] = (
                True
            )
            # Row order acts as an extra sorted list for tie-breaking.
            accessed[depth:next_depth] = True
            new_rows = np.flatnonzero(accessed & ~seen)
            seen |= accessed

            keys = (active_queries * n_rows) @ self.rows[new_rows].T - new_rows
            keys[query_ids[active, None] == self.ids[new_rows]] = -np.inf
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
            n_scored[active] += len(new_rows)

            upper_bound = (
                active_queries
                * np.where(
                    active_queries > 0,
                    self.values[n_rows - next_depth],
                    self.values[next_depth - 1],
                )
            ).sum(axis=1)
            active = active[
                upper_bound * n_rows - next_depth > top_keys[active].min(axis=1)
            ]
            depth = next_depth
        return top_keys, n_scored


def top_k_search(
    rows: DataFrame,
    queries: DataFrame,
    k: int = N_RESULTS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top k inner products as ``(query_id, rank, vec_id, score)``, breaking ties by smaller id.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    a row with its own id. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate rows are separate candidates, while queries are deduplicated by id, keeping the
    maximum vector. Scores are exact, but clamped to the bigint range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_valid = "vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    rows, n_row_blocks = _assign_blocks(rows.filter(is_valid), block_size, "row_block")
    queries = (
        queries.filter(is_valid).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    queries, n_query_blocks = _assign_blocks(queries, block_size, "query_block")

    tile_key = ("row_block", "query_block")
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = min(
        2 * n_row_blocks * n_query_blocks,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    rows, queries = (
        df.withColumn(
            block_col, F.expr(f"explode(sequence(0, {n_blocks - 1}))")
        ).repartition(n_partitions, *tile_key)
        for df, block_col, n_blocks in (
            (rows, "query_block", n_query_blocks),
            (queries, "row_block", n_row_blocks),
        )
    )
    candidates = (
        rows.groupBy(*tile_key)
        .cogroup(queries.groupBy(*tile_key))
        .applyInArrow(
            partial(_search_tile, k), "query_id bigint, vec_id bigint, score bigint"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all quantized embeddings, using every 20th embedding as a query."""
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k_search(rows, rows.filter(F.col("vec_id") % QUERY_INTERVAL == 0))


def _assign_blocks(
    vectors: DataFrame, block_size: int, name: str
) -> tuple[DataFrame, int]:
    """Assign rows to blocks by hashing their materialized position, so that duplicates also spread evenly."""
    staged_df = stage(
        vectors.select("vec_id", "vector", F.monotonically_increasing_id().alias(name))
    )
    n_blocks = max(1, math.ceil(staged_df.count() / block_size))
    return (
        staged_df.withColumn(
            name, F.pmod(F.xxhash64(name), F.lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _to_exact_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a zero-padded matrix, using float64 if it represents every search key exactly, else Python integers."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    magnitude_bound = max(int(matrix.max()), -int(matrix.min())) + 1
    return matrix.astype(
        np.float64 if magnitude_bound**2 * matrix.size < 2**53 else object
    )


def _search_tile(k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(rows) and len(queries):
        rows, query_ids, int64_limits = (
            rows.sort_by("vec_id"),
            queries["vec_id"].to_numpy(),
            np.iinfo(np.int64),
        )
        vectors = [
            chunk.cast(pa.list_(pa.int64()))
            for table in (rows, queries)
            for chunk in table["vector"].chunks
        ]
        row_matrix, query_matrix = np.split(
            _to_exact_matrix(pa.chunked_array(vectors)), [len(rows)]
        )
        index = SortedListIndex(row_matrix, rows["vec_id"].to_numpy())
        for start in range(0, len(queries), QUERIES_PER_SCAN):
            batch_slice = slice(start, start + QUERIES_PER_SCAN)
            top_keys, _ = index.search(
                query_matrix[batch_slice], query_ids[batch_slice], k
            )
            query_indices, key_indices = np.nonzero(top_keys > -np.inf)
            row_indices = -top_keys[query_indices, key_indices] % len(rows)
            scores = np.clip(
                (top_keys[query_indices, key_indices] + row_indices) // len(rows),
                int64_limits.min,
                int64_limits.max,
            )
            results.append(
                np.stack(
                    [
                        query_ids[batch_slice][query_indices],
                        index.ids[row_indices.astype(int)],
                        scores.astype(np.int64),
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
