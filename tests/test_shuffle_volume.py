"""Tests for the shuffle volume (rows and bytes) of heavy jobs with broadcasting disabled. All data is synthetic."""

import uuid
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pytest
from riskloom.plans import ingest
from riskloom.session import create_small_dataframe, stage
from tests.helpers import write_tables, loans

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@contextmanager
def _get_shuffle_write_metrics(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    jvm_context.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()
    stage_ids = set()
    for job_id in jvm_context.statusTracker().getJobIdsForTag(job_tag):
        job_stage_ids = set(tracker.getJobInfo(job_id).stageIds)
        retained_stage_ids = set(filter(tracker.getStageInfo, job_stage_ids))
        # In long sessions the status store evicts skipped stages first. Only those may be missing, as they wrote no data.
        assert (
            len(job_stage_ids - retained_stage_ids)
            <= status_store.job(job_id).numSkippedStages()
        )
        stage_ids |= retained_stage_ids
    for stage_id in stage_ids:
        attempt = status_store.lastStageAttempt(stage_id)
        metrics.update(
            rows=attempt.shuffleWriteRecords(), bytes=attempt.shuffleWriteBytes()
        )


def _make_vectors_df(spark, vectors):
    rows = [
        {"id": row_id, "vector": list(enumerate(vector))}
        for row_id, vector in enumerate(vectors.tolist())
    ]
    return stage(
        create_small_dataframe(spark, rows, "id long, vector map<int, double>")
    )


def test_loans_without_matching_application_are_shuffled_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[{}],
        loans=loans(*[{}] * 2000),
        daily_applications=[{"arrival_id": 1}],
    )
    with _get_shuffle_write_metrics(spark) as metrics:
        outcome_counts = Counter(
            row.outcome for row in ingest.daily_ingest(spark, data_dir).collect()
        )
    assert (
        outcome_counts == {"untouched": 2000, "inserted": 1}
        and 2000 < metrics["rows"] < 2200
    )
