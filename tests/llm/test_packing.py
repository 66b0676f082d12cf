"""Tests for sequence packing: plans are checked against known optima and naive best-fit, and sequences round-trip."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import packing, packing_plan, tokens
from tests.llm.helpers import (
    assert_preserves_clashing_columns,
    make_documents_df,
    make_edge_case_rows,
    run_corpus_sql,
    table,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
TRICKY_TEXT = " It's ΟΔΟΣ\x1c İ\N{NO-BREAK SPACE}x \N{COMBINING ACUTE ACCENT}e 1234<|endoftext|>a\x85b ' s\v--\f"
TRICKY_TEXT += " ".join(
    f"a{chr(code)} {chr(code)}b a{chr(code)}b." for code in range(1, 0x370)
)


def _validate_and_count_sequences(runs, histogram, capacity):
    """Assert that the runs contain every piece without exceeding capacity, and return the number of sequences."""
    packed_counts = Counter()
    for run in runs:
        assert run.n_sequences > 0 and 0 <= run.room == capacity - sum(
            length * n for length, n in run.contents
        )
        for length, count in run.contents:
            packed_counts[length] += count * run.n_sequences
    assert packed_counts == Counter(histogram)
    return sum(run.n_sequences for run in runs)


def _expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def _assert_contiguous(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12)),
    st.integers(1, 30),
    st.sampled_from([0.1, 0.25]),
)
def test_plan_packs_every_piece(histogram, n_groups, large_share):
    n_sequences = _validate_and_count_sequences(
        packing_plan.plan_sequences(histogram, 60, n_groups, large_share), histogram, 60
    )
    # The optimum is within twice the volume bound. Rounding lengths up costs one group; integer rounding costs one sequence per group.
    volume = sum(length * n for length, n in histogram.items()) / 60
    assert n_sequences <= 2 * volume + 1 + sum(histogram.values()) / n_groups + n_groups


def test_linear_groups_have_equal_counts_and_are_keyed_by_max_length():
    groups = packing_plan.group_lengths_linearly(
        Counter({90: 1, 80: 4, 70: 2, 60: 2}), n_groups=3
    )
    assert groups == {90: {90: 1, 80: 2}, 80: {80: 2, 70: 1}, 70: {70: 1, 60: 2}}


def test_linear_program_finds_optimum_that_best_fit_misses():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert (
        _validate_and_count_sequences(
            packing_plan.pack_best_fit_decreasing([], histogram, 1000), histogram, 1000
        )
        == 1100
    )
    assert (
        _validate_and_count_sequences(
            packing_plan.plan_sequences(histogram, 1000, large_share=0.2),
            histogram,
            1000,
        )
        == 900
    )


def test_best_fit_on_runs_matches_naive_best_fit():
    lengths = np.random.default_rng(0).integers(1, 70, 400).tolist()
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=100,
        )
        if remaining < 100:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    runs = packing_plan.pack_best_fit_decreasing([], Counter(lengths), 100)
    assert [run.room for run in runs for _ in range(run.n_sequences)] == sorted(
        remaining_capacities
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(1).lognormal(6.4, 1, 200_000).astype(int) % 4096 + 1
    histogram = {length: n * 100_003 for length, n in Counter(lengths.tolist()).items()}
    runs = packing_plan.plan_sequences(histogram, 4096)
    assert len(runs) < 3 * 4096
    assert (
        _validate_and_count_sequences(runs, histogram, 4096)
        < 1.005 * sum(length * n for length, n in histogram.items()) / 4096
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rows = [
        *make_edge_case_rows(0),
        (20, TRICKY_TEXT),
        (21, "a " * 255),
        (22, "a " * 256),
    ]
    tokenizer_file = Path(os.environ["TOKENIZER_DIR"], name)
    pieces = tokens.tokenize_pieces(
        with_clashing_columns(make_documents_df(spark, rows)),
        tokenizer_file,
        capacity=256,
    ).collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in pieces) == Counter(
        _expected_pieces(rows, tokenizer_file, 256)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_assembled_sequences_round_trip_to_pieces(spark):
    packed_df = packing.pack_pieces(
        tokens.tokenize_pieces(
            make_documents_df(spark, make_edge_case_rows(0)), capacity=512
        ),
        capacity=512,
    )
    actual = Counter()
    for row in packing.assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (piece.tobytes() for piece in pieces)))
    assert actual == Counter(
        (row[0], row[4])
        for row in _expected_pieces(
            make_edge_case_rows(0), tokens.get_default_tokenizer_path(), 512
        )
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packs_each_duplicate_row_and_preserves_columns(spark):
    pieces_df = with_clashing_columns(
        table(spark, [(7, 0)] * 200 + [(None, None)] * 100, "doc_id bigint, piece int")
    )
    pieces_df = pieces_df.withColumnRenamed("length", "other").selectExpr(
        "*", "IF(doc_id = 7, 30, 40) AS length"
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=100)
    _assert_contiguous(packed_df.collect(), 100)
    assert packed_df.select("sequence_id").distinct().count() == 100
    assert_preserves_clashing_columns(
        packed_df.drop("length").withColumnRenamed("other", "length").collect()
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 100 tokens"):
        packing.pack_pieces(table(spark, [(1, 0, length)], PIECES_SCHEMA), capacity=100)


def test_empty_input(spark):
    assert packing.build_packing_manifest(make_documents_df(spark, [])).collect() == []


def test_sample_documents_are_packed_densely(spark, small_book):
    rows = [
        tuple(row.values())
        for row in run_corpus_sql(small_book, "SELECT doc_id, text FROM documents")
    ]
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in _expected_pieces(rows, tokens.get_default_tokenizer_path(), 4096)
    ]
    packed_rows = packing.packed_documents(spark, small_book).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    _assert_contiguous(packed_rows, 4096)
    assert (
        max(row.sequence_id for row in packed_rows)
        <= sum(row.length for row in packed_rows) / 4096 + 1
    )
