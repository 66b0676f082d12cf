"""Tests that batch and streaming upserts are idempotent, atomic and independent of delivery order."""

import hashlib
import logging
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.ml.bundles import APPLICATION_BUNDLE
from riskloom.plans import appending, ingest, ingest_sql, sampling, views
from riskloom.session import get_shared_dir, stage
from riskloom.sources import loan_table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming import feed, feed_sql, forms, forms_sql
from tests.helpers import (
    NOON,
    SimulatedCrash,
    assert_matches_sql,
    write_tables,
    loans,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    make_raw_applications,
    stop_at_commit,
)
from tests.odd_book import make_small_bundle

TODAY = NOON.date()
MARCH = date(2026, 3, 1)


def _make_application_ref(client_id, day=TODAY):
    return hashlib.sha256(f"{client_id}-{day}".encode()).hexdigest()[:32]


@pytest.fixture
def source(tmp_path):
    """Source tables in which loan 7 has client A's upsert key for today, despite being historical and in another month."""
    existing_loans = loans(
        {"loan_id": 3, "loan_date": date(2024, 5, 5)},
        {"loan_id": 7, "application_ref": _make_application_ref("A")},
    )
    return write_tables(
        tmp_path / "source",
        cities=[{}],
        customers=[{"client_id": client_id} for client_id in ("A", "B", "Ü")],
        credit_bureau=[{}],
        loans=existing_loans,
        **make_small_bundle(APPLICATION_BUNDLE, "at_application"),
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


FIRST_BATCH = [
    {"arrival_id": 10, "loan_amnt": 111},
    {"arrival_id": 20, "loan_amnt": 222, "loan_grade": None},
    {"arrival_id": 30, "loan_amnt": -1},
    {"arrival_id": 30, "loan_amnt": -1},
    {"arrival_id": 40, "client_id": "Ü", "loan_amnt": 444},
    {"arrival_id": 50, "client_id": "a", "application_date": None},
]
SECOND_BATCH = [
    {"arrival_id": 15, "loan_amnt": 150},
    {"arrival_id": 30, "loan_amnt": -1},
    {
        "arrival_id": 60,
        "client_id": "Ü",
        "loan_amnt": 9000,
        "received_at": NOON + timedelta(days=1),
    },
    {"arrival_id": 5, "client_id": "B", "application_date": MARCH},
]


def test_upsert_preserves_loan_ids_and_is_idempotent(spark, source, target):
    write_tables(source, daily_applications=FIRST_BATCH)
    result_df = ingest.daily_ingest(spark, source, target)
    assert collect_sorted_rows(
        result_df,
        "loan_id",
        "prior_loan_id",
        "outcome",
        "application_ref",
        "loan_amnt",
        "loan_grade",
    ) == [
        (3, 3, "untouched", "ref-1", 1000, "B"),
        (7, 7, "updated", _make_application_ref("A"), 222, None),
        (8, None, "inserted", _make_application_ref("Ü"), 444, "B"),
    ]
    first_snapshot = Warehouse(spark, target)
    assert collect_sorted_rows(
        first_snapshot.read("loans").filter("loan_id = 7"),
        "created_at",
        "loan_status",
        "data_source",
    ) == [(datetime(2026, 1, 1), None, "synthetic_daily")]
    rejected_rows = collect_sorted_rows(
        first_snapshot.read("rejected_feed_rows"), "arrival_id", "faults"
    )
    assert rejected_rows == [(30, "loan_amnt"), (50, "application_date,client_id")]

    ingest.daily_ingest(spark, source, target)
    second_snapshot = Warehouse(spark, target)
    assert all(
        collect_sorted_rows(second_snapshot.read(table))
        == collect_sorted_rows(first_snapshot.read(table))
        for table in first_snapshot.published
    )
    assert second_snapshot.partitions("loans") == first_snapshot.partitions("loans")


def test_update_reads_and_rewrites_only_affected_partitions(spark, source, target):
    def ingest_and_diff_partitions(*feed_rows):
        before = Warehouse(spark, target).partitions("loans") or {}
        ingest.daily_ingest(
            spark, write_tables(source, daily_applications=feed_rows), target
        )
        after = Warehouse(spark, target).partitions("loans")
        return {
            name for name in {*before, *after} if before.get(name) != after.get(name)
        }

    yesterday_row = {
        "arrival_id": 1,
        "client_id": "B",
        "application_date": TODAY - timedelta(days=1),
    }
    assert (
        len(
            ingest_and_diff_partitions(
                yesterday_row, {"arrival_id": 2, "client_id": "B"}
            )
        )
        == 4
    )
    warehouse = Warehouse(spark, target)
    matched_df = loan_table.find_matching_loans(
        warehouse, stage(warehouse.read("loans").filter(f"loan_date = '{TODAY}'"))
    )
    scanned_files = [path for path in matched_df.inputFiles() if target in path]
    assert matched_df.count() == 1 and [
        path.split("/")[-2] for path in scanned_files
    ] == ["part=2026-06-01_10"]
    assert (
        len(loan_table.read_daily_loans(warehouse).inputFiles())
        == len(loan_table.read_historical_loans(warehouse).inputFiles())
        == 2
    )

    assert ingest_and_diff_partitions(
        {"arrival_id": 3, "client_id": "B", "loan_amnt": 3}
    ) == {"2026-06-01_10"}
    assert ingest_and_diff_partitions({"arrival_id": 4, "client_id": "A"}) == {
        "2025-01-01",
        "2026-06-01_10",
    }
    assert collect_sorted_rows(Warehouse(spark, target).read("loans"), "loan_id") == [
        (3,),
        (7,),
        (8,),
        (9,),
    ]


def test_upsert_merges_into_loans_published_without_partitions(spark, source):
    ingest.daily_ingest(
        spark,
        write_tables(source, daily_applications=[{"arrival_id": 1, "client_id": "B"}]),
        source,
    )
    warehouse = Warehouse(spark, source)
    warehouse.publish({"loans": warehouse.read("loans").replace(3, 100, "loan_id")})
    result_df = ingest.daily_ingest(
        spark, write_tables(source, daily_applications=FIRST_BATCH), source
    )
    assert collect_sorted_rows(result_df, "loan_id", "prior_loan_id") == [
        (7, 7),
        (8, 8),
        (100, 100),
        (101, None),
    ]


def test_small_batch_prefilters_borrower_tables_before_shuffle(spark, source):
    borrowers = [{"client_id": _make_application_ref(i)[:20]} for i in range(50_000)]
    warehouse = Warehouse(
        spark,
        write_tables(
            source,
            customers=borrowers,
            credit_bureau=borrowers,
            daily_applications=FIRST_BATCH,
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        validation_plan = get_physical_plan(
            ingest.deduplicate_and_validate_feed(
                warehouse.read("daily_applications"), warehouse.read("customers")
            )
        )
        join_plan = get_physical_plan(
            views.join_borrower(warehouse, warehouse.read("loans"), how="left")
        )
    for plan, n_tables in ((validation_plan, 1), (join_plan, 2)):
        shuffle_inputs = [
            fragment.partition("FileScan")[0]
            for fragment in plan.split("Exchange hashpartitioning")
        ]
        assert (
            sum(
                "BroadcastHashJoin" in fragment and "LeftSemi" in fragment
                for fragment in shuffle_inputs
            )
            == n_tables
        )


def test_stream_sees_new_customers_handles_concurrent_commits_and_cleans_up_staging(
    spark, source, monkeypatch
):
    write_tables(source, daily_applications=[{"arrival_id": 1, "client_id": "B"}])
    write_tables(source, daily_applications=[{"arrival_id": 2, "client_id": "NEW"}])
    staged_before = set(Path(get_shared_dir(spark)).glob("staged-*"))

    def prepare_feed_with_concurrent_commit(warehouse, batch_df):
        if "customers" not in warehouse.published:
            concurrent_writer = Warehouse(spark, source)
            concurrent_writer.publish(
                {
                    "customers": concurrent_writer.read("customers").replace(
                        "Ü", "NEW", "client_id"
                    )
                }
            )
        return ingest.prepare_feed(warehouse, batch_df)

    monkeypatch.setattr(feed, "prepare_feed", prepare_feed_with_concurrent_commit)
    accepted_df = feed.daily_ingest_stream(spark, source, source, files_per_batch=1)
    assert collect_sorted_rows(accepted_df, "client_id") == [("B",), ("NEW",)]
    assert Warehouse(spark, source).read("rejected_feed_rows").count() == 0
    assert set(Path(get_shared_dir(spark)).glob("staged-*")) == staged_before


def test_each_source_sheet_is_appended_exactly_once_and_refreshes_views(
    spark, source, target, tmp_path
):
    write_tables(
        source,
        raw_applications=make_raw_applications(
            {"client_id": "B"}, {"city": "Bath"}, {"loan_amnt": -1}, {}
        ),
    )
    with stop_at_commit(1, after=True), pytest.raises(SimulatedCrash):
        appending.append_source_sheet(spark, source, target)
    portfolio_rows = collect_sorted_rows(
        appending.append_source_sheet(spark, source, target),
        "loan_id",
        "is_new",
        "client_id",
        "city_id",
    )
    assert portfolio_rows == [
        (3, False, "A", 1),
        (7, False, "A", 1),
        (8, True, "C2", 2),
        (9, True, "C4", 1),
    ]

    rows = make_raw_applications(
        {"client_id": "C4"}, {"client_id": "Z", "city": "Bath"}
    )
    second_sheet_dir = write_tables(tmp_path / "further", raw_applications=rows)
    appended_df = appending.append_source_sheet(
        spark, source, target, second_sheet_dir
    ).filter("is_new")
    assert collect_sorted_rows(appended_df, "loan_id", "city_id") == [(10, 2)]
    warehouse = Warehouse(spark, target)
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            warehouse.read("rejected_source_rows"), "reasons"
        )
    ]
    assert reasons == ["client_id:stored", "client_id:stored", "loan_amnt:invalid"]
    assert (
        len(set(collect_sorted_rows(warehouse.read("loans"), "application_ref")))
        == spark.table("dashboard_aggregates").count()
        == 5
    )
    assert warehouse.read("geo_summary").select("city", "n_loans").collect() == [
        ("Aston", 3),
        ("Bath", 2),
    ]


def test_ml_features_view_reflects_in_place_upsert(spark, source):
    views.ml_features(spark, write_tables(source, daily_applications=FIRST_BATCH))
    assert collect_sorted_rows(spark.table("ml_features"), "loan_id") == [(3,), (7,)]
    ingest.daily_ingest(spark, source, target_dir=source)
    assert collect_sorted_rows(spark.table("ml_features"), "loan_id") == [(3,)]


def test_failed_ingest_publishes_nothing_and_logs_error(spark, source, target, caplog):
    write_tables(source, daily_applications=FIRST_BATCH)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        ingest.daily_ingest(spark, source, target)
    assert Warehouse(spark, target).published == []
    assert "daily ingest failed" in caplog.text and "Traceback" in caplog.text


DAILY_LOANS = f"SELECT * EXCLUDE (outcome) FROM ({ingest_sql.MERGED_LOANS}) WHERE data_source = 'synthetic_daily'"


@pytest.mark.parametrize(
    "stream, sql",
    [
        (feed.daily_ingest_stream, DAILY_LOANS),
        (feed.monthly_disbursement_stream, feed_sql.MONTHLY_TOTALS),
        (feed.ingest_monitor_stream, feed_sql.FEED_BY_DAY),
        (forms.score_applications_stream, forms_sql.STREAMED_DECISIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_streams_handle_restarts_late_data_and_redelivery(
    spark, source, target, stream, sql
):
    valid_form = {"form_id": 1}
    invalid_form = {"form_id": 2, "age": 17}
    write_tables(
        source,
        daily_applications=FIRST_BATCH,
        application_forms=[valid_form, valid_form, invalid_form],
    )
    # Crash after the batch is committed to the tables but before the stream checkpoints it.
    with stop_at_commit(1, after=True), pytest.raises(StreamingQueryException):
        stream(spark, source, target)

    late_form = {
        "form_id": 0,
        "submitted_at": NOON - timedelta(days=400),
        "loan_amnt": 600,
    }
    write_tables(
        source,
        daily_applications=SECOND_BATCH,
        application_forms=[late_form, invalid_form],
    )
    assert_matches_sql(stream(spark, source, target, files_per_batch=1), source, sql)

    version = Warehouse(spark, target).version
    assert_matches_sql(stream(spark, source, target), source, sql)
    assert Warehouse(spark, target).version == version


def test_samples_follow_historical_loan_distribution(spark, tmp_path):
    rows = [
        {
            "client_id": "BROKER",
            "loan_grade": "A",
            "loan_amnt": 9000,
            "loan_int_rate": None,
        }
    ] * 100
    rows += [
        {
            "client_id": f"C{i}",
            "loan_grade": "B" if i % 2 else None,
            "loan_int_rate": None,
        }
        for i in range(200)
    ]
    baseline_df = Warehouse(spark, write_tables(tmp_path, loans=loans(*rows))).read(
        "loans"
    )
    samples = sampling.sample_applications(baseline_df, 600, seed=1).collect()

    assert Counter(row.client_id for row in samples)["BROKER"] == pytest.approx(
        200, abs=58
    )
    assert Counter(row.loan_grade for row in samples) == pytest.approx(
        {"A": 300, "B": 300}, abs=61
    )
    assert {
        (row.loan_int_rate, row.other_debt, row.loan_term_months) for row in samples
    } == {(None, 500, 12)}
    amounts = [float(row.loan_amnt) for row in samples]
    assert min(amounts) == 1 and np.median(amounts) == pytest.approx(
        11_000 / 3, abs=970
    )


def test_samples_depend_on_seed_but_not_on_partitioning(spark, odd_book):
    baseline_df = Warehouse(spark, odd_book).read("loans")
    samples = collect_sorted_rows(sampling.sample_applications(baseline_df, 60, seed=1))
    assert (
        collect_sorted_rows(
            sampling.sample_applications(baseline_df.repartition(7), 60, seed=1)
        )
        == samples
    )
    assert (
        collect_sorted_rows(sampling.sample_applications(baseline_df, 60, seed=2))
        != samples
    )


def test_sampled_batch_is_reproducible_from_logged_seed(
    spark, odd_book, target, caplog
):
    with caplog.at_level(logging.INFO, "riskloom"):
        batch_df = sampling.daily_sampled_ingest(
            spark, odd_book, target, day=TODAY, seed=None
        )
    n_draws, day, seed = next(
        record.args for record in caplog.records if record.msg.startswith("sampling")
    )
    rows = batch_df.collect()
    assert 50 <= n_draws == sum(row.n_draws for row in rows) <= 100
    assert all(
        row.application_ref == _make_application_ref(row.client_id)
        and row.loan_status is None
        for row in rows
    )

    loans_before = collect_sorted_rows(Warehouse(spark, target).read("loans"))
    assert collect_sorted_rows(
        sampling.daily_sampled_ingest(spark, odd_book, target, day, seed)
    ) == collect_sorted_rows(batch_df)
    assert collect_sorted_rows(Warehouse(spark, target).read("loans")) == loans_before
