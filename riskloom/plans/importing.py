"""Parse and load source data delivered as CSV exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordering import assign_row_numbers
from riskloom.plans.loading import AS_OF, Load, publish_book
from riskloom.schema import RAW_COLUMN_TYPES
from riskloom.session import logged_job, stage, repartition_for_parallelism
from riskloom.sources.exports import STATUS_OK, parse_export_lines, read_export_files
from riskloom.sources.warehouse import Warehouse

LINE_KEY = ("file_name", "line_no")


def _stage_parsed_lines(warehouse: Warehouse, files: str | None) -> DataFrame:
    lines = (
        read_export_files(warehouse.spark, files)
        if files
        else warehouse.read("export_lines")
    )
    parsed = parse_export_lines(repartition_for_parallelism(lines, *LINE_KEY))
    return stage(
        parsed.withColumn("line", F.when(F.col("status") != STATUS_OK, F.col("line")))
    )


def _select_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == STATUS_OK).select(
        *LINE_KEY, *RAW_COLUMN_TYPES
    )


def _select_malformed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") != STATUS_OK).select(
        *LINE_KEY, "status", "line"
    )


@logged_job("export reading")
def read_source_export(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Parse export lines, publishing valid ones to ``export_rows`` and malformed ones to ``rejected_export_lines``.

    Lines are read from the text files at ``files`` if given, otherwise from the ``export_lines`` table.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    parsed = _stage_parsed_lines(warehouse, files)
    warehouse.publish(
        {
            "export_rows": _select_valid_rows(parsed),
            "rejected_export_lines": _select_malformed_rows(parsed),
        }
    )
    return parsed.select(
        *LINE_KEY,
        "status",
        "client_id",
        "person_age",
        "person_income",
        "city",
        "loan_intent",
        "loan_amnt",
        "loan_int_rate",
        "loan_term_months",
        "loan_to_income_ratio",
    )


@logged_job("export load")
def load_source_export(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files: str | None = None,
    as_of: date = AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a full warehouse load from export files and return line counts per file.

    Each line is counted as malformed, rejected by the load, or loaded. Source rows are ordered by
    file name and line number, and ``source_lines`` records this lineage for each row.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    load = Load(files or warehouse.delivered_path("export_lines"), as_of, seed)
    if not load.is_done(warehouse):
        parsed = _stage_parsed_lines(warehouse, files)
        applications = assign_row_numbers(
            _select_valid_rows(parsed), LINE_KEY, "source_row"
        ).rows
        lineage = applications.select("source_row", *LINE_KEY)
        publish_book(
            warehouse,
            applications,
            load,
            source_lines=lineage,
            rejected_export_lines=_select_malformed_rows(parsed),
        )

    rejected = broadcast_if_small(
        warehouse.read("rejected_source_rows").select("source_row", "reasons")
    )
    return (
        warehouse.read("source_lines")
        .join(rejected, "source_row", "left")
        .unionByName(warehouse.read("rejected_export_lines"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("status").alias("n_malformed"),
            F.count("reasons").alias("n_rejected"),
            (F.count("source_row") - F.count("reasons")).alias("n_loaded"),
        )
    )
