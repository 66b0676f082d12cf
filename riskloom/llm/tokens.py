"""Tokenize documents and split those that exceed the training sequence length."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.batches import (
    concat_ranges,
    iter_batch_slices,
    split_words,
    configure_arrow_batch_size,
)

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

BYTES_PER_CALL = 64 * 1024
BYTES_PER_BATCH = 1024**2
MAX_CACHED_RUNS = 500_000

# Matches a run of Latin letters with an optional suffix starting with punctuation or a digit, or any other word.
_WORD_PARTS_PATTERN = (
    r"(?s)^(?:(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>(?:[!-@].*)?)|(?P<other>.*))$"
)
_PROBE_TEXT = (
    "  The quick\tfox's  12 Émails,\n\nsent (twice)!\r\nGRÖßER voilà2 unbelievablest . "
)


class _TokenIdBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
    ) -> _TokenIdBatch:
        ids = [np.zeros(0, "<u4")]
        counts = [np.zeros(0, np.int64)]
        for batch_slice in iter_batch_slices(texts, BYTES_PER_CALL):
            encoded = encode(texts[batch_slice].to_pylist())
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            counts.append(np.fromiter(map(len, encoded), np.int64))
        return cls(np.concatenate(ids), np.concatenate(counts))

    def then(self, other: _TokenIdBatch) -> _TokenIdBatch:
        return _TokenIdBatch(*map(np.concatenate, zip(self, other)))

    def take(self, indices: np.ndarray) -> _TokenIdBatch:
        starts = np.cumsum(self.counts) - self.counts
        counts = self.counts[indices]
        return _TokenIdBatch(self.ids[concat_ranges(starts[indices], counts)], counts)


def get_default_tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents into one ``PIECE_SCHEMA`` row per piece; ``ids`` holds little-endian uint32 token ids.

    Each document is encoded as its full ``text`` followed by ``eos_token_id``, so a null or empty text
    yields one token. Documents over ``capacity`` tokens are split, and only the last piece may be shorter
    than ``capacity``. Duplicate rows produce duplicate pieces, and other columns are ignored. The tokenizer
    file is read once on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    path = Path(tokenizer_file or get_default_tokenizer_path())
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for batch_slice, ids, text_ends in encoder.encode_texts(batch["text"]):
                doc_ends = text_ends + np.arange(1, len(text_ends) + 1)
                yield _split_into_pieces(
                    batch["doc_id"][batch_slice],
                    np.insert(ids, text_ends, eos_token_id),
                    doc_ends,
                    capacity,
                )
            pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(docs.sparkSession)
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


class _Encoder:
    """Per-task tokenizer, with a fast path for lowercasing, byte-level tokenizers that split at letter boundaries.

    Such tokenizers encode each word independently and spend most of their time on normalization and
    pre-tokenization. A run of Latin letters needs neither, so each new run goes directly to the model and
    is cached; only the remainder of each distinct word goes through the full pipeline. The fast path is
    enabled only if it matches the full pipeline on a probe text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        byte_level = ByteLevel(add_prefix_space=False)
        self._as_bytes = {
            code: byte_level.pre_tokenize_str(chr(code))[0][0]
            for code in range(ord("a"), ord("ÿ") + 1)
        }
        self._forget_runs()
        fast_path_tokens = self._encode_words(pa.array(_PROBE_TEXT.split()))
        expected_tokens = _TokenIdBatch.of(pa.array([_PROBE_TEXT]), self._encode)
        self._has_shortcut = np.array_equal(fast_path_tokens.ids, expected_tokens.ids)

    def encode_texts(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield slices of ``texts``, each with its concatenated token ids and the end offset of each text."""
        if self._has_shortcut:
            distinct_words, segment_indices, offsets = split_words(texts)
            segment_tokens = self._encode_words(distinct_words)
        else:
            segment_indices = np.arange(len(texts))
            offsets = np.arange(len(texts) + 1)
            segment_tokens = _TokenIdBatch.of(texts.fill_null(""), self._encode)
        for batch_slice in iter_batch_slices(texts, BYTES_PER_BATCH):
            ids, counts = segment_tokens.take(
                segment_indices[offsets[batch_slice.start] : offsets[batch_slice.stop]]
            )
            yield batch_slice, ids, np.cumsum(counts)[
                offsets[batch_slice.start + 1 : batch_slice.stop + 1]
                - offsets[batch_slice.start]
                - 1
            ]

    def _encode_words(self, words: pa.Array) -> _TokenIdBatch:
        if len(self._runs) > MAX_CACHED_RUNS:
            self._forget_runs()
        parts = pc.extract_regex(words.cast(pa.string()), _WORD_PARTS_PATTERN)
        n_cached = len(self._runs)
        runs = pa.concat_arrays(
            [self._runs, pc.utf8_lower(parts.field("letters"))]
        ).dictionary_encode()
        self._runs, self._run_ids = runs.dictionary, self._run_ids.then(
            _TokenIdBatch.of(runs.dictionary[n_cached:], self._merge)
        )
        remainders = pc.binary_join_element_wise(
            parts.field("tail"), parts.field("other"), ""
        ).dictionary_encode()
        part_indices = np.column_stack(
            [
                runs.indices[n_cached:].to_numpy(),
                remainders.indices.to_numpy() + len(self._runs),
            ]
        )
        ids, counts = self._run_ids.then(
            _TokenIdBatch.of(remainders.dictionary, self._encode)
        ).take(part_indices.ravel())
        return _TokenIdBatch(ids, counts[::2] + counts[1::2])

    def _forget_runs(self) -> None:
        self._runs = pa.array([], pa.string())
        self._run_ids = _TokenIdBatch.of(self._runs, self._merge)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _merge(self, runs: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(run.translate(self._as_bytes))]
            for run in runs
        ]


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_ends: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(doc_ends, prepend=0)
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    piece_bytes = pa.array(
        [
            piece.tobytes()
            for piece in np.split(token_ids, np.cumsum(piece_lengths)[:-1])
        ],
        pa.binary(),
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        piece_lengths,
        piece_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
