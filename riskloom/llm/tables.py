"""Corpus table readers and the holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import repartition_for_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema so that extra columns are preserved."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioned to use all cores even if it is a single small file."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from supervised training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
