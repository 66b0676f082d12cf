"""Tests for the similarity join against a brute-force all-pairs comparison, plus unit tests for its building blocks."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import minhash, sieve, similarity
from riskloom.llm.components import connected_components
from riskloom.session import stage
from tests.llm.helpers import (
    assert_preserves_clashing_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    table,
    with_clashing_columns,
    words,
)


def _shingles(text):
    tokens = words(text.lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    }


def _brute_force_clusters(rows):
    """Cluster rows by pairwise Jaccard similarity and return a Counter of ``(doc_id, class_id, n_links)``."""
    shingle_sets = {
        i: _shingles(text) for i, (_, text, *_) in enumerate(rows) if text is not None
    }
    labels, n_links = list(range(len(rows))), Counter()
    for left, right in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if 5 * n_shared >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            n_links.update((left, right))
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    member_ids = [
        [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    ]
    return Counter(
        (row[0], min(member_ids[i], default=None), n_links[i])
        for i, row in enumerate(rows)
    )


def _apply_random_edits(text, seed, n_edits):
    tokens = words(text)
    for position in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def _make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_pruning_thresholds_match_posterior():
    similarities = np.linspace(0, 1, 200_001)[1:-1]

    def posterior(n_matches, n_hashes):
        density = similarities**n_matches * (1 - similarities) ** (n_hashes - n_matches)
        return density[similarities >= 0.8].sum() / density.sum()

    for step, min_matches in enumerate(minhash.compute_min_matches(0.8, 1e-6), 1):
        assert (
            posterior(min_matches - 1, 32 * step)
            < 1e-6
            <= posterior(min_matches, 32 * step)
        )
    assert set(minhash.compute_min_matches(0.8, 0)) == {0}


@pytest.mark.parametrize("n_shared, n_own, n_survivors", [(160, 20, 400), (80, 60, 0)])
def test_signature_matches_are_binomial_and_only_dissimilar_pairs_are_pruned(
    n_shared, n_own, n_survivors
):
    starts = [1000 * pair + shift for pair in range(400) for shift in (0, n_own)]
    texts = pa.array(
        [_make_number_text(start, start + n_shared + n_own + 4) for start in starts]
    )
    signatures = np.stack(
        [
            minhash.compute_signature(shingles)
            for shingles in minhash.iter_shingle_sets(texts, 5)
        ]
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = n_shared / (n_shared + 2 * n_own)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.006)
    assert estimates.std() == pytest.approx(
        math.sqrt(jaccard * (1 - jaccard) / minhash.N_HASHES), rel=0.15
    )
    min_matches = minhash.compute_min_matches(0.8, 1e-6)
    candidates = [
        minhash.prune_candidates(signatures, i, np.array([i + 1]), min_matches)
        for i in range(0, 800, 2)
    ]
    assert sum(map(len, candidates)) == n_survivors
    assert (
        minhash.pairs_pass_pruning(signatures[::2], signatures[1::2], min_matches).sum()
        == n_survivors
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(24)),
        *[(150, leaf) for leaf in range(100, 200)],
        (500, 500),
        (3, 2),
    ]
    assignments = connected_components(
        table(spark, edges, "node bigint, other bigint")
    ).collect()
    components = {
        frozenset(node for node, label in assignments if label == component)
        for _, component in assignments
    }
    assert len(assignments) == 125 and components == {
        frozenset(range(24)),
        frozenset(range(100, 200)),
        frozenset([500]),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_groups_chains_and_edge_cases_match_brute_force(spark):
    original = generate_text("original", 150)
    passage = generate_text("passage", 80)
    texts = [original.upper()] * 60 + [
        _apply_random_edits(original, seed, 1 + seed % 4) for seed in range(60)
    ]
    texts += [f"{passage} {generate_text(seed, 50)}" for seed in range(30)]
    texts += [_make_number_text(start, start + 104) for start in range(0, 200, 10)]
    # One pair exactly at the similarity threshold and one just below it.
    texts += [
        _make_number_text(1000, 1084),
        _make_number_text(1000, 1104),
        _make_number_text(2000, 2083),
        _make_number_text(2000, 2104),
    ]
    texts += ["a b", "A\tb", "a"]
    rows = [
        *enumerate(texts, 100),
        *make_edge_case_rows(0),
        (None, original),
        (50, _apply_random_edits(generate_text("long", 60_000), 0, 300)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    actual = similarity.similarity_join(
        docs_df, similarity.SimilarityConfig(block_nodes=16)
    ).collect()
    assert Counter(map(tuple, actual)) == _brute_force_clusters(rows)


@pytest.mark.parametrize("most_edits", [1, 12])
def test_many_near_duplicates_match_brute_force(spark, most_edits):
    original = generate_text("crowd", 300)
    texts = [
        original,
        *(
            _apply_random_edits(original, seed, 1 + seed % most_edits)
            for seed in range(100)
        ),
    ]
    rows = list(enumerate([*texts, *texts[::7], generate_text("apart", 300)]))
    docs_df = make_documents_df(spark, rows)
    config = similarity.SimilarityConfig(block_nodes=16)
    expected = _brute_force_clusters(rows)
    assert (
        Counter(map(tuple, similarity.similarity_join(docs_df, config).collect()))
        == expected
    )
    deduped_rows = similarity.drop_near_duplicates(docs_df, config).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {class_id for _, class_id, _ in expected}
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    original = generate_text("original", 200)
    rows = [
        (30, _apply_random_edits(original, 1, 1)),
        (31, original),
        (None, original),
        *make_edge_case_rows(0),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = similarity.drop_near_duplicates(docs_df)
    deduped_rows = deduped_df.collect()
    expected_dropped = Counter([rows[1], rows[2], rows[3][:2], (3, " \n\t\r\n")])
    assert deduped_df.columns == docs_df.columns
    assert (
        Counter(row[:2] for row in deduped_rows)
        == Counter(row[:2] for row in rows) - expected_dropped
    )
    assert_preserves_clashing_columns(deduped_rows)


def test_rejects_out_of_range_config():
    with pytest.raises(ValueError, match="out of range"):
        similarity.SimilarityConfig(threshold=0)


def test_sample_documents_match_brute_force(spark, small_book):
    rows = [
        tuple(row.values())
        for row in run_corpus_sql(small_book, "SELECT doc_id, text FROM documents")
    ]
    assert Counter(
        map(tuple, similarity.similar_documents(spark, small_book).collect())
    ) == _brute_force_clusters(rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = stage(df.filter("key IS NULL OR key % 10 = 0"))
    filtered_df = df.filter(sieve.bloom_filter_condition(keys_df, ["key"]))
    assert (
        keys_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < 2_000 + 0.02 * 18_000
    )
    monkeypatch.setattr(sieve, "MAX_WORDS", 10)
    assert df.filter(sieve.bloom_filter_condition(keys_df, ["key"])).count() == 20_000
