"""End-to-end tests of each pipeline stage's output on a synthetic corpus with known defects and edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.session import stage
from tests.llm.helpers import (
    assert_preserves_clashing_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)

BOILERPLATE_LINE = "the banner of the site"
CLEAN_ROWS = [
    (i, generate_text(i, 120, lang), lang, f"site {i % 3}")
    for i, lang in enumerate(["en", "de"] * 45, 100)
]
DIRTY_ROWS = [
    (200, "404 404 404", "en", "site 0"),
    (201, CLEAN_ROWS[0][1], "en", "site 0"),
    (202, f"{CLEAN_ROWS[2][1]} and so on", "en", "site 1"),
    *[
        (i, f"{BOILERPLATE_LINE}\n{generate_text(i, 120)}", "en", "site 2")
        for i in range(210, 215)
    ],
]


@pytest.fixture(scope="module")
def results(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows(0))
    )
    results = {}
    input_dtypes = docs_df.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    return results


def _count_ids(rows):
    return Counter(row[0] for row in rows)


def test_language_id_drops_texts_without_a_language(results):
    assert _count_ids(CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows(0)) - _count_ids(
        results["language_id"]
    ) == Counter([200, 1, 2, 3, None])


def test_line_dedup_removes_only_boilerplate(results):
    expected = Counter(
        (row.doc_id, row.text.removeprefix(f"{BOILERPLATE_LINE}\n"))
        for row in results["language_id"]
    )
    assert Counter(row[:2] for row in results["line_dedup"]) == expected


def test_near_dedup_drops_only_later_duplicates(results):
    assert _count_ids(results["line_dedup"]) - _count_ids(
        results["near_duplicates"]
    ) == Counter([0, 201, 202])


def test_source_mixing_emits_unchanged_documents_at_most_twice(results):
    repeats = Counter(row[:5] for row in results["source_mixing"])
    assert set(repeats) <= {row[:5] for row in results["near_duplicates"]} and set(
        repeats.values()
    ) == {1, 2}
    assert_preserves_clashing_columns(results["source_mixing"])


def test_packing_includes_every_repeated_document(results):
    mixed_rows = results["source_mixing"]
    packed_rows = results["packing"]
    assert _count_ids(row for row in packed_rows if row.piece == 0) == _count_ids(
        mixed_rows
    )
    assert sum(row.length for row in packed_rows) > sum(
        len(words(row.text)) for row in mixed_rows
    )
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
