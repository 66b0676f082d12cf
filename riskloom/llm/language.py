"""Language identification with a byte-level recurrent network, averaging its predictions over each document."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, uniform
from riskloom.llm import recurrent
from riskloom.llm.batches import (
    get_bytes_and_offsets,
    concat_ranges,
    configure_arrow_batch_size,
)
from riskloom.llm.columns import with_columns_no_inline, with_working_columns, restore
from riskloom.llm.tables import held_out, read_documents
from riskloom.operators.joins import join_lookup_tables
from riskloom.session import stage

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_LANGUAGES = 1_000

# Texts are split into consecutive windows so that one long text vectorizes as well as many short ones.
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 512
SAMPLED_WINDOWS_PER_TEXT = 8

# Uppercase ASCII letters share weights with their lowercase forms.
_BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    weights: recurrent.Weights | None


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 500,
    n_units: int = 8,
    n_steps: int = 150,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train on rows that have a non-null ``lang`` and at least one letter in ``text``.

    The training sample is bounded: eight windows at seeded offsets from each of at most ``texts_per_language``
    distinct texts per language. More than ``MAX_LANGUAGES`` languages raises ``ValueError``. The sample
    depends only on the distinct texts, not on ids, duplicates or partitioning. Eight units per direction
    are enough for a handful of languages; more languages need more units and steps.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", "text", uniform(seed, "language", "text").alias("draw")
    )
    # Duplicates share a draw. Count distinct draws, or heavy duplication would leave a language undersampled.
    text_counts = stage(
        labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n_texts"))
    )
    if text_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    text_bytes = F.col("text").cast("binary")
    n_starts = F.greatest(F.length(text_bytes) - WINDOW_BYTES + 1, F.lit(1))
    starts = [
        F.pmod(F.hash("draw", F.lit(i)), n_starts) + 1
        for i in range(SAMPLED_WINDOWS_PER_TEXT)
    ]
    sample = (
        join_lookup_tables(labelled, text_counts, on=["lang"], row_id="draw")
        .filter(
            (F.col("draw") * F.col("n_texts") < 2 * texts_per_language)
            & F.col("text").rlike(r"\p{L}")
        )
        .select(
            "lang",
            "draw",
            F.array(
                *[F.substring(text_bytes, start, WINDOW_BYTES) for start in starts]
            ).alias("cut"),
        )
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= texts_per_language)
        .select("lang", F.explode("cut").alias("window"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("window", "ascending")])
    )
    if not len(sample):
        return LanguageModel((), None)
    languages = sample["lang"].combine_chunks().dictionary_encode()
    data, offsets = get_bytes_and_offsets(sample["window"].combine_chunks())
    windows = _extract_windows(data, offsets[:-1], offsets[1:])
    weights = recurrent.train(
        windows, languages.indices.to_numpy(), n_units, n_steps, seed
    )
    return LanguageModel(tuple(languages.dictionary.to_pylist()), weights)


def predict_mean_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return probabilities of shape (text, language), averaged over all bytes of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    totals = np.zeros((len(texts), len(model.languages)))
    for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        windows = _extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )
        np.add.at(
            totals,
            text_indices[batch],
            recurrent.predict_position_probabilities(model.weights, windows)
            .sum(axis=1)
            .T,
        )
    return np.minimum(totals / np.maximum(lengths, 1)[:, None], 1)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had no
    training data. Ties go to the first language in code point order. Rows are scored independently,
    without a shuffle. Existing output columns are overwritten.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs[:, 1:] = (
                predict_mean_probabilities(model, texts) * has_letter[:, None]
            )
        labels = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(probs.max(axis=1))], ["lang_pred", "score"]
        )

    configure_arrow_batch_size(docs.sparkSession)
    rows = with_columns_no_inline(
        with_working_columns(docs, text=F.col("text")), found=predict("text")
    )
    return restore(rows, lang_pred=F.col("found.lang_pred"), score=F.col("found.score"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows where a known language has a probability of at least ``min_score``. Columns are unchanged."""
    predictions = identify_language(
        with_working_columns(docs, text=F.col("text")), model
    )
    return restore(
        predictions.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < text_ends,
        _BYTE_TO_SYMBOL.take(data.take(positions, mode="clip")),
        recurrent.PAD,
    )
