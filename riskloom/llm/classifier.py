"""Text quality classifier: a two-layer network over pooled word vectors, calibrated by temperature scaling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, uniform
from riskloom.llm.adam import minimize
from riskloom.llm.batches import configure_arrow_batch_size
from riskloom.llm.columns import with_columns_no_inline, with_working_columns, restore
from riskloom.llm.tables import held_out, read_documents, read_table
from riskloom.llm.word_vectors import learn_word_vectors, pool_word_vectors
from riskloom.session import stage

MIN_SCORE = 0.7
MAX_EXAMPLES = 10_000

N_HIDDEN_UNITS = 32
N_STEPS = 800
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
CALIBRATION_INTERVAL = 5
TEMPERATURES = np.geomspace(0.1, 10, 101)


class Network(NamedTuple):
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return (
            np.maximum(inputs @ self.hidden + self.hidden_bias, 0) @ self.output
            + self.output_bias
        )

    def loss_gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean log loss plus the L2 penalty ``WEIGHT_DECAY / 2 * sum(weights**2)``."""
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        d_logits = (
            sigmoid(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        d_preactivations = np.outer(d_logits, self.output) * (activations > 0)
        d_hidden = inputs.T @ d_preactivations + WEIGHT_DECAY * self.hidden
        return (
            d_hidden,
            d_preactivations.sum(axis=0),
            d_logits @ activations + WEIGHT_DECAY * self.output,
            d_logits.sum(keepdims=True),
        )


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: Network | None = None
    temperature: float = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train on standardized features, then fold the standardization into the first layer."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    inputs = (features - mean) / std
    hidden = rng.normal(0, 0.05, (n_features, N_HIDDEN_UNITS))
    output = rng.normal(0, 0.05, N_HIDDEN_UNITS)
    network = Network(hidden, np.zeros(N_HIDDEN_UNITS), output, np.zeros(1))

    def compute_gradients() -> tuple[np.ndarray, ...]:
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        return network.loss_gradients(inputs[batch_indices], labels[batch_indices])

    minimize(network, compute_gradients, N_STEPS, LEARNING_RATE)
    return network._replace(
        hidden=hidden / std[:, None],
        hidden_bias=network.hidden_bias - mean / std @ hidden,
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits (Guo et al., 2017).

    Labels are smoothed with one pseudo-count per class, so a small, perfectly classified sample does not
    cause overconfidence.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train word vectors on all ``docs`` and the network on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. Values other than 0 and 1 are ignored, and multiple labels for
    a document are averaged. Examples are sampled deterministically from ``seed``, and every fifth one is
    held out for temperature calibration.
    """
    vectors = learn_word_vectors(docs, seed)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(pool_word_vectors(vectors, texts)), pa.list_(pa.float64()))

    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_labels = stage(doc_labels.join(docs.select("doc_id").distinct(), "doc_id"))
    sampled_labels = doc_labels.withColumn("draw", uniform(seed, "quality", "doc_id"))
    sampled_labels = (
        sampled_labels.filter(F.col("draw") * doc_labels.count() < 2 * max_examples)
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", "draw", extract_features("text").alias("features"))
        .groupBy("doc_id", "label", "draw")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    if not len(examples):
        return QualityModel(vectors)
    features = np.stack(examples["features"].to_numpy())
    targets = examples["label"].to_numpy()
    is_calibration = np.arange(1, len(targets) + 1) % CALIBRATION_INTERVAL == 0
    network = fit_network(features[~is_calibration], targets[~is_calibration], seed)
    return QualityModel(
        vectors,
        network,
        fit_temperature(
            network.logits(features[is_calibration]), targets[is_calibration]
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and the binary ``predicted``.

    ``predicted`` is 1 when ``score >= min_score``. A null text is scored as empty, and a model fitted without
    labels always returns 0.5. Rows are scored independently, without a shuffle. Existing columns with the
    same names are overwritten.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model.network is None:
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(
            sigmoid(
                model.network.logits(pool_word_vectors(model.word_vectors, texts))
                / model.temperature
            )
        )

    configure_arrow_batch_size(docs.sparkSession)
    scored_docs = with_columns_no_inline(
        with_working_columns(docs, text=F.col("text")), score=score("text")
    )
    return restore(
        scored_docs,
        score=F.col("score"),
        predicted=(F.col("score") >= min_score).cast("int"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
