"""Learn word vectors by random indexing (Sahlgren, 2005) and pool them into document features.

Each word has a fixed sparse index vector of a few random signs. Its learned vector is the sum of the
index vectors of its neighbours across the corpus. Words are hashed into a fixed number of buckets,
so the table size is independent of the corpus. Runs of digits and of punctuation also count as words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.llm.batches import (
    get_bytes_and_offsets,
    iter_batch_slices,
    configure_arrow_batch_size,
)

N_HASH_BUCKETS = 2**15
N_DIMENSIONS = 32
N_PROJECTION_SIGNS = 4

BYTES_PER_CHUNK = 256 * 1024
WORDS_PER_CHUNK = 4096

_SPACE, _LETTER, _DIGIT, _PUNCTUATION = range(4)
_BYTE_TO_CHAR_CLASS = np.full(256, _LETTER, np.uint8)
_BYTE_TO_CHAR_CLASS[list(string.whitespace.encode())] = _SPACE
_BYTE_TO_CHAR_CLASS[list(string.digits.encode())] = _DIGIT
_BYTE_TO_CHAR_CLASS[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_PAIR_HASHES = np.random.default_rng(0).integers(
    2**16, size=2**16, dtype=np.uint16
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return each word's hash bucket, computed from its byte bigrams, and document index."""
    data, offsets = get_bytes_and_offsets(texts)
    if not len(data):
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    char_classes = _BYTE_TO_CHAR_CLASS.take(data)
    is_boundary = np.concatenate(
        ([True], char_classes[1:] != char_classes[:-1], [True])
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    prev_bytes = np.roll(data, 1).astype(np.uint16)
    prev_bytes[starts] = 0
    hashes = np.add.reduceat(
        _BYTE_PAIR_HASHES.take(prev_bytes << 8 | data), starts, dtype=np.uint16
    )
    is_word = char_classes[starts] != _SPACE
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts[is_word], offsets))
    )
    return (hashes[is_word] % N_HASH_BUCKETS).astype(np.intp), doc_indices


def learn_word_vectors(docs_df: DataFrame, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Learn a unit vector per hash bucket from the left and right neighbours of each word in ``text``.

    Each task accumulates integer sums and emits one row per bucket, so the result does not depend on the
    partitioning. The mean context vector is subtracted. Unseen buckets get a zero vector.
    """
    rng = np.random.default_rng(seed)
    # Each word has separate index vectors as a left neighbour and as a right neighbour.
    shape = (2, N_PROJECTION_SIGNS, N_HASH_BUCKETS)
    dims = rng.integers(N_DIMENSIONS, size=shape, dtype=np.uint8)
    signs = rng.choice(np.int8([-1, 1]), shape)
    column_names = ["slot", "n_uses", *(f"sum_{i}" for i in range(N_DIMENSIONS))]

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(N_HASH_BUCKETS * N_DIMENSIONS, np.int64)
        counts = np.zeros(N_HASH_BUCKETS, np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_batch_slices(batch["text"], BYTES_PER_CHUNK)
        ):
            buckets, doc_indices = hash_words(texts)
            is_same_doc = doc_indices[:-1] == doc_indices[1:]
            left = buckets[:-1][is_same_doc]
            right = buckets[1:][is_same_doc]
            for side, (word, neighbour) in enumerate(((right, left), (left, right))):
                counts += np.bincount(word, minlength=N_HASH_BUCKETS)
                row_offset = word * N_DIMENSIONS
                for dim, sign in zip(dims[side], signs[side]):
                    np.add.at(
                        sums,
                        row_offset + dim.take(neighbour),
                        sign.take(neighbour).astype(np.int64),
                    )
        used_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [
                used_buckets,
                counts[used_buckets],
                *sums.reshape(N_HASH_BUCKETS, -1)[used_buckets].T,
            ],
            column_names,
        )

    configure_arrow_batch_size(docs_df.sparkSession)
    partial_sums_df = docs_df.select("text").mapInArrow(
        sum_context_vectors, ", ".join(f"{name} bigint" for name in column_names)
    )
    totals = partial_sums_df.groupBy("slot").sum(*column_names[1:]).toArrow()
    table = np.zeros((N_HASH_BUCKETS, 1 + N_DIMENSIONS))
    table[totals["slot"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    counts, sums = table[:, :1], table[:, 1:]
    vectors = sums - counts * sums.sum(axis=0) / max(counts.sum(), 1)
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    ).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool the vectors of all words in each text into one feature row.

    The features are the per-dimension mean and standard deviation, the norm of the mean, the mean cosine
    similarity of adjacent words, and the expected norm of the mean for the same number of unrelated words.
    """
    sums, squared_sums = np.zeros((2, len(texts), vectors.shape[1]))
    n_words, cosine_sums = np.zeros((2, len(texts)))
    for chunk in iter_batch_slices(texts, BYTES_PER_CHUNK):
        buckets, doc_indices = hash_words(texts[chunk])
        next_buckets = np.roll(buckets, -1)
        has_next = np.diff(doc_indices, append=-1) == 0
        for block_start in range(0, len(buckets), WORDS_PER_CHUNK):
            block = slice(block_start, block_start + WORDS_PER_CHUNK)
            block_vectors = vectors.take(buckets[block], axis=0)
            doc_starts = np.flatnonzero(np.diff(doc_indices[block], prepend=-1))
            rows = chunk.start + doc_indices[block][doc_starts]
            sums[rows] += np.add.reduceat(block_vectors, doc_starts)
            squared_sums[rows] += np.add.reduceat(np.square(block_vectors), doc_starts)
            cosines = (
                np.einsum(
                    "ij,ij->i", block_vectors, vectors.take(next_buckets[block], axis=0)
                )
                * has_next[block]
            )
            cosine_sums[rows] += np.add.reduceat(cosines, doc_starts)
            n_words[rows] += np.diff(doc_starts, append=len(block_vectors))
    n_words = np.maximum(n_words, 1)
    means = sums / n_words[:, None]
    stddevs = np.sqrt(np.maximum(squared_sums / n_words[:, None] - np.square(means), 0))
    return np.column_stack(
        [
            means,
            stddevs,
            np.linalg.norm(means, axis=1),
            cosine_sums / n_words,
            n_words**-0.5,
        ]
    )
