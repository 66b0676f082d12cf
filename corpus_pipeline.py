"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.boilerplate import strip_boilerplate
from riskloom.llm.language import fit_language_model, filter_by_language_score
from riskloom.llm.mixing import assign_cyclic_weights, mix
from riskloom.llm.packing import build_packing_manifest
from riskloom.llm.similarity import drop_near_duplicates
from riskloom.llm.tables import read_table
from riskloom.session import stage, repartition_for_parallelism


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the documents' language tags and drop texts that clearly match none of the languages."""
    return filter_by_language_score(
        repartition_for_parallelism(docs, "doc_id"), fit_language_model(docs)
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across a source's documents and recompute ``n_chars``."""
    return strip_boilerplate(docs, with_counts=False).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(repartition_for_parallelism(docs, "doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix(docs, assign_cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_manifest(repartition_for_parallelism(docs, "doc_id"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
