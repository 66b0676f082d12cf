"""Tests for word vectors, the quality classifier and temperature scaling. The junk texts are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import classifier, word_vectors
from tests.helpers import collect_sorted_rows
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

LABELS_SCHEMA = "doc_id bigint, quality int"


def _get_word_slots(text):
    return word_vectors.hash_words(pa.array([text]))[0]


def _generate_junk_text(seed, n_words=80):
    return " ".join(f"{word}$$$" for word in words(generate_text(seed, n_words)))


def test_word_hash_is_independent_of_position():
    texts = ["über 12,5%!", None, "", "a", "über\ta"]
    slots, text_indices = word_vectors.hash_words(pa.array(["skipped", *texts])[1:])
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in re.findall(r"\d+|\w+|[,%!]+", text or "")
    ]
    assert list(zip(text_indices, slots)) == [
        (i, _get_word_slots(word).item()) for i, word in expected
    ]


def test_words_with_same_context_get_similar_vectors(spark):
    rng = random.Random(0)
    texts = [
        f"my {rng.choice(['cat', 'dog'])} sleeps but {rng.choice(['rain', 'snow'])} falls"
        for _ in range(200)
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    vectors = word_vectors.learn_word_vectors(docs_df)
    cat, dog, rain, snow, unseen = vectors[_get_word_slots("cat dog rain snow unseen")]
    assert (
        min(cat @ dog, rain @ snow) > 0.99
        and abs(cat @ rain) < 0.6
        and not unseen.any()
    )
    assert np.array_equal(
        word_vectors.learn_word_vectors(docs_df.repartition(5)), vectors
    )


def test_pooling_covers_every_word_of_long_texts():
    vectors = np.random.default_rng(0).normal(size=(word_vectors.N_HASH_BUCKETS, 3))
    texts = [
        generate_text(0, 7),
        generate_text(1, 70_000),
        "one",
        generate_text(2, 5000),
    ]
    for text, features in zip(
        texts, word_vectors.pool_word_vectors(vectors, pa.array(texts))
    ):
        embeddings = vectors[_get_word_slots(text)]
        mean = embeddings.mean(axis=0)
        adjacent_similarity = (embeddings[1:] * embeddings[:-1]).sum() / len(embeddings)
        assert features == pytest.approx(
            [
                *mean,
                *embeddings.std(axis=0),
                np.linalg.norm(mean),
                adjacent_similarity,
                len(embeddings) ** -0.5,
            ]
        )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(600, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = classifier.fit_network(100 + 7 * features[:400], labels[:400], seed=0)
    assert (
        np.mean((network.logits(100 + 7 * features[400:]) > 0) == labels[400:]) > 0.93
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < classifier.sigmoid(logits)).astype(float)
    assert classifier.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_handles_edge_case_rows_and_invalid_labels(spark):
    rows = [
        (i, _generate_junk_text(i) if i % 3 == 0 else generate_text(i, 80))
        for i in range(100, 250)
    ] + make_edge_case_rows(0)
    labels = [(i, int(i % 3 > 0)) for i in range(100, 220)]
    labels += [(0, 1), (0, 1), (0, 0), (1, 0), (4, None), (5, 7), (None, 1), (999, 0)]
    rows.append((300, f"{generate_text(1, 500)} {_generate_junk_text(2, 20_000)}"))
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    model = classifier.fit_quality_model(
        docs_df,
        with_clashing_columns(table(spark, labels, LABELS_SCHEMA)),
        max_examples=100,
    )
    scored = classifier.score_quality(docs_df, model).collect()
    assert_preserves_clashing_columns(scored)
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    by_id = {row.doc_id: row for row in scored}
    assert all(
        by_id[doc_id].predicted == (doc_id % 3 > 0)
        for doc_id in (*range(220, 250), 300)
    )
    assert by_id[1].score == pytest.approx(by_id[2].score)


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = classifier.fit_quality_model(
        make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        classifier.score_quality(
            make_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        classifier.score_quality(make_documents_df(spark, [(1, "a")]), untrained_model),
        "score",
        "predicted",
    ) == [(0.5, 0)]


def test_held_out_accuracy_with_flipped_held_out_labels(spark, medium_book, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_book}/documents.parquet")
    flip_label_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{medium_book}/labels.parquet")
    labels_df.selectExpr("doc_id", flip_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    true_labels = {
        row["doc_id"]: row["quality"]
        for row in run_corpus_sql(medium_book, "FROM labels")
    }
    scored = classifier.quality_scores(spark, str(tmp_path)).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) >= 0.96
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out]) < 0.03
    )
