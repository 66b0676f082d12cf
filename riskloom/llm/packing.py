"""Pack document pieces into as few training sequences as possible, without splitting them further.

Packing is global across the corpus. Spark computes a histogram of piece lengths, the driver builds a
plan from it, and each piece looks up its position in the plan by its rank in length order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.llm.columns import with_working_columns, restore
from riskloom.llm.packing_plan import N_GROUPS, Run, plan_sequences
from riskloom.llm.tables import read_documents
from riskloom.llm.tokens import MAX_SEQUENCE_LENGTH, tokenize_pieces
from riskloom.operators.ordering import assign_row_numbers
from riskloom.session import collect_bounded, stage


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    n_groups: int = N_GROUPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame with ``doc_id``, ``piece`` and ``length`` columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned
    in seeded random order. Every row gets a unique position, including duplicates and rows with a null id.
    A length outside 1 to ``capacity`` raises an error. Existing output columns are overwritten.
    """
    rows = with_working_columns(
        pieces, length=F.col("length"), draw=F.xxhash64(F.lit(seed), "doc_id", "piece")
    )
    rows = stage(rows.withColumn("row_id", F.monotonically_increasing_id()))
    counts = collect_bounded(
        rows.groupBy("length").count(), capacity, "different lengths"
    )
    histogram = {row["length"]: row["count"] for row in counts}
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    # The plan is small enough to broadcast: a few slots per length, regardless of the number of pieces.
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_table(plan_sequences(histogram, capacity, n_groups))
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_positions(ranks: pa.Array) -> pa.Array:
        slots = broadcast_plan.value
        ranks = ranks.to_numpy()
        first_rank, length, first_sequence, copies, offset = slots[
            :, np.searchsorted(slots[0], ranks, "right") - 1
        ]
        sequence_idx, copy_idx = np.divmod(ranks - first_rank, copies)
        positions = {
            "sequence_id": first_sequence + sequence_idx,
            "offset": offset + copy_idx * length,
        }
        return pa.record_batch(positions).to_struct_array()

    packed = assign_row_numbers(
        rows, ["length", "draw", "row_id"], "rank"
    ).rows.withColumn("place", lookup_positions("rank"))
    return restore(
        packed, sequence_id=F.col("place.sequence_id"), offset=F.col("place.offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def build_packing_manifest(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the sequence and offset of each piece. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces = tokenize_pieces(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents, using sequences of 4,096 tokens."""
    return build_packing_manifest(read_documents(spark, data_dir))


def _build_slot_table(runs: list[Run]) -> np.ndarray:
    """Build a lookup table with one column per ``(length, copies)`` entry of each run, sorted by length.

    The rows are first rank, length, first sequence, copies and offset.
    """
    slots, first_sequence = [], 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            slots.append(
                (length, first_sequence, copies, offset, copies * run.n_sequences)
            )
            offset += length * copies
        first_sequence += run.n_sequences
    *fields, n_pieces = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    return np.stack([1 + np.cumsum(n_pieces) - n_pieces, *fields])
