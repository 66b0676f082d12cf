"""Tests for the language identification RNN, including its accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import language, recurrent
from riskloom.llm.recurrent import PAD
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    SYLLABLES,
    assert_preserves_clashing_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)

TRAINING_ROWS = [
    (i, generate_text(i, 60, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 20)
] + make_edge_case_rows(100)
WINDOWS = np.array(
    [[97, 98, 99, 97, 200], [99, 99, 98, PAD, PAD], [5, PAD, PAD, PAD, PAD]]
).T


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        make_documents_df(spark, TRAINING_ROWS), n_steps=60
    )


@pytest.fixture
def weights():
    initial_weights = recurrent.init_weights(
        n_units=3, n_labels=2, random=np.random.default_rng(0)
    )
    return recurrent.Weights(*(array.astype(float) for array in initial_weights))


def test_backpropagation_through_time_matches_finite_differences(weights):
    labels = np.array([0, 1, 1])

    def compute_loss():
        label_probs = recurrent.predict_position_probabilities(weights, WINDOWS)[
            labels, :, range(3)
        ].T
        return -np.log(label_probs[WINDOWS != PAD]).mean()

    for array, gradient in zip(
        weights, recurrent.loss_gradients(weights, WINDOWS, labels)
    ):
        assert gradient.shape == array.shape and gradient.any()
        for index in map(
            tuple,
            np.argwhere(
                gradient != 0 if array is weights.by_symbol else np.isfinite(gradient)
            ),
        ):
            loss_before = compute_loss()
            array[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_predictions_use_bidirectional_context_and_ignore_padding(weights):
    def predict_middle(*symbols):
        return recurrent.predict_position_probabilities(weights, np.array([symbols]).T)[
            0, 1, 0
        ]

    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, PAD, PAD), abs=1e-12
    )
    assert (
        len({predict_middle(1, 2, 3), predict_middle(9, 2, 3), predict_middle(1, 2, 9)})
        == 3
    )


def test_probabilities_are_averaged_over_all_bytes(model):
    german_text = generate_text(1, 10_000, "de")
    greek_text = generate_text(2, 30_000, "el")
    (probs,) = language.predict_mean_probabilities(
        model, pa.array([f"{german_text} {greek_text}"])
    )
    greek_fraction = len(greek_text.encode()) / len(
        f"{german_text} {greek_text}".encode()
    )
    assert model.languages == ("de", "el", "en") and probs == pytest.approx(
        [1 - greek_fraction, greek_fraction, 0], abs=0.03
    )


def test_training_ignores_ids_order_and_duplicates(spark, model):
    shuffled_df = make_documents_df(
        spark, [(7, *row[1:]) for row in reversed(TRAINING_ROWS * 2)]
    ).repartition(3)
    assert all(
        map(
            np.array_equal,
            language.fit_language_model(shuffled_df, n_steps=60).weights,
            model.weights,
        )
    )


def test_heavily_duplicated_document_does_not_skew_training_sample(spark, model):
    skewed_df = make_documents_df(spark, TRAINING_ROWS + TRAINING_ROWS[:1] * 20_000)
    assert all(
        map(
            np.array_equal,
            language.fit_language_model(skewed_df, n_steps=60).weights,
            model.weights,
        )
    )


def test_rejects_too_many_languages_before_collecting_sample(spark):
    docs_df = make_documents_df(
        spark, [(i, "a", f"tag {i}") for i in range(language.MAX_LANGUAGES + 1)]
    )
    with pytest.raises(ValueError, match="languages"):
        language.fit_language_model(docs_df)


def test_edge_case_rows_get_language_or_undetermined(spark, model):
    rows = [
        *make_edge_case_rows(0),
        (20, "12 + 3 = 15 !", "en"),
        (21, generate_text(21, 40, "de").upper(), "el"),
        (22, "λ"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "Score", F.lit("stale")
    )
    predictions_df = language.identify_language(docs_df, model)
    predictions = predictions_df.collect()
    assert_preserves_clashing_columns(predictions)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"] and len(
        predictions
    ) == len(rows)
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[doc_id].lang_pred for doc_id in (0, 4, 5, 6, 21, 22)] == [
        "en",
        "en",
        "de",
        "en",
        "de",
        "el",
    ]
    assert {
        (by_id[doc_id].lang_pred, by_id[doc_id].Score) for doc_id in (1, 2, 3, 20)
    } == {("und", 0)}


def test_filter_drops_texts_without_dominant_language_and_evaluates_udf_once(
    spark, model
):
    mixed_text = " ".join(
        generate_text(0, 2000, lang).encode()[:3000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs_df = make_documents_df(
        spark, [(1, generate_text(1, 50)), (2, mixed_text), (3, "404"), (4, None)]
    )
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = language.fit_language_model(make_documents_df(spark, []))
    assert (
        language.identify_language(
            make_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
    predictions_df = language.identify_language(
        make_documents_df(spark, [(1, "a")]), untrained_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, medium_book):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in run_corpus_sql(medium_book, "SELECT doc_id, lang FROM documents")
    }
    predictions = language.document_languages(spark, medium_book).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
