"""Streaming job that scores application forms and records a decision for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.lending import OPERATING_THRESHOLD
from riskloom.ml.bundles import APPLICATION_BUNDLE
from riskloom.plans.scoring import check_forms, decide_forms, load_policy
from riskloom.session import logged_job, stage
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.batches import run_file_stream

FORMS_TABLE_NAME = "application_forms"
DECISIONS_TABLE = KeyedTable(
    "streamed_decisions", key="form_id", partition_by="submitted_on"
)


@logged_job("form stream")
def score_applications_stream(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    bundle: str = APPLICATION_BUNDLE,
    threshold: float = OPERATING_THRESHOLD,
    files_per_batch: int | None = None,
    interval: str | None = None,
    saved_threshold: bool = False,
) -> DataFrame:
    """Write exactly one decision per form to ``streamed_decisions``, even for late or duplicate forms.

    Duplicates of a form share its submission date, so deduplication only has to read that date's partition.
    Each batch uses the latest saved model bundle, and also the bundle's threshold if ``saved_threshold`` is set.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        scored_df = decide_forms(
            check_forms(batch_df),
            *load_policy(warehouse, bundle, threshold, saved_threshold),
        )
        decisions_df = stage(
            scored_df.selectExpr(
                "form_id", "date(submitted_at) AS submitted_on", "decision", "score"
            )
        )
        warehouse.publish(
            {DECISIONS_TABLE.name: DECISIONS_TABLE.insert_new(warehouse, decisions_df)}
        )

    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    # Fail fast on an invalid bundle instead of waiting for the first form to arrive.
    load_policy(warehouse, bundle, threshold, saved_threshold)
    warehouse = run_file_stream(
        warehouse,
        FORMS_TABLE_NAME,
        "decisions",
        process_batch,
        files_per_batch,
        interval,
    )
    if not warehouse.has(DECISIONS_TABLE.name):
        process_batch(warehouse, warehouse.read(FORMS_TABLE_NAME).limit(0))
    return warehouse.read(DECISIONS_TABLE.name)
