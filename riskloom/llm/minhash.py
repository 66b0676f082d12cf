"""Shingle sets, MinHash signatures, and Bayesian candidate pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.batches import iter_batch_slices, split_words

# A pair with similarity 0.8 misses all 32 bands with a probability of three in a million.
N_BANDS = 32
HASHES_PER_BAND = 5
N_HASHES = N_BANDS * HASHES_PER_BAND
HASHES_PER_STEP = 32
# Each MinHash value is truncated to 16 bits. Collisions can only retain a pair, never prune it.
HASH_DTYPE = np.dtype(np.uint16)

BYTES_PER_CHUNK = 2 * 1024**2
SHINGLES_PER_CHUNK = 1024

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = (
    np.random.default_rng(0).integers(2**32, size=(N_HASHES, 1), dtype=np.uint32) | 1
)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    A shingle is ``width`` consecutive lowercased words. A text with fewer words yields a single shingle.
    """
    for batch in iter_batch_slices(texts, BYTES_PER_CHUNK):
        vocabulary, word_indices, offsets = split_words(pc.utf8_lower(texts[batch]))
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[word_indices]
        for start, end in pairwise(offsets.tolist()):
            n_words = min(width, end - start)
            shingles = hashes[start : end - n_words + 1].copy()
            for word_idx in range(1, n_words):
                shingles *= _WORD_HASH_MULTIPLIER
                shingles += hashes[start + word_idx : start + word_idx + len(shingles)]
            shingles.sort()
            yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def compute_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum of the shingle set under each permutation."""
    values = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.full(N_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), SHINGLES_PER_CHUNK):
        np.minimum(
            min_hashes,
            (_PERMUTATIONS * values[start : start + SHINGLES_PER_CHUNK]).min(axis=1),
            out=min_hashes,
        )
    return (min_hashes >> 1).astype(HASH_DTYPE)


def signatures_to_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary signatures into a matrix with one row of hashes per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), HASH_DTYPE).reshape(
        -1, N_HASHES
    )


def compute_min_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Return, per pruning step, the minimum match count for which P(similarity > threshold) >= ``tolerance``.

    With a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1) posterior.
    Its mass above the threshold equals the probability of at most m successes in n + 1 trials with
    success probability ``threshold``.
    """
    min_matches = []
    for n in range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP):
        cdf = accumulate(
            math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            for m in range(n)
        )
        min_matches.append(sum(prob < tolerance for prob in cdf))
    return tuple(min_matches)


def prune_candidates(
    signatures: np.ndarray,
    query_idx: int,
    candidates: np.ndarray,
    min_matches: Sequence[int],
) -> np.ndarray:
    """Return the ``candidates`` that pass pruning against ``query_idx``. Comparison stops early for pruned pairs."""
    matches = np.zeros(len(candidates), np.intp)
    for step, required_matches in enumerate(min_matches):
        if not len(candidates):
            break
        hashes = signatures[:, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP]
        matches += (hashes[candidates] == hashes[query_idx]).sum(axis=1)
        keep_mask = matches >= required_matches
        candidates = candidates[keep_mask]
        matches = matches[keep_mask]
    return candidates


def pairs_pass_pruning(
    left: np.ndarray, right: np.ndarray, min_matches: Sequence[int]
) -> np.ndarray:
    """Return a boolean mask of the row-aligned signature pairs that pass every pruning step."""
    matches = (
        (left == right)
        .reshape(len(left), len(min_matches), HASHES_PER_STEP)
        .sum(axis=2)
    )
    return (matches.cumsum(axis=1) >= min_matches).all(axis=1)
