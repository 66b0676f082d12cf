"""Streaming jobs over the application feed.

Rows can arrive months late and must still be counted, so there is no watermark and streaming state would
grow without bound. Processed rows are tracked in date-partitioned tables instead, and each batch reads
only the partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.dashboard import monthly_totals
from riskloom.plans.ingest import LOAN_VALUE_COLUMNS, prepare_feed
from riskloom.session import logged_job, stage
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loan_table import (
    LOANS_TABLE,
    APPLICATION_REF,
    read_daily_loans,
    get_last_loan_id,
)
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.batches import run_file_stream

FEED_TABLE_NAME = "daily_applications"
ARRIVALS_TABLE = KeyedTable(
    "feed_arrivals", key="arrival_id", partition_by="received_on"
)

_START_LOAN_ID_KEY = "last_loan_id_before_stream"


@logged_job("ingest stream")
def daily_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the feed into ``loans`` with one commit per batch, and return the daily loans."""

    def get_last_id_before_stream(warehouse: Warehouse) -> int:
        return (
            get_last_loan_id(warehouse)
            if warehouse.note(_START_LOAN_ID_KEY) is None
            else warehouse.note(_START_LOAN_ID_KEY)
        )

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.publish(
            prepare_feed(warehouse, batch_df).tables,
            notes={_START_LOAN_ID_KEY: get_last_id_before_stream(warehouse)},
        )

    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    warehouse = run_file_stream(
        warehouse, FEED_TABLE_NAME, "ingest", process_batch, files_per_batch, interval
    )
    prior_loan_id = F.when(
        F.col("loan_id") <= get_last_id_before_stream(warehouse), F.col("loan_id")
    ).alias("prior_loan_id")
    return read_daily_loans(warehouse).select(
        APPLICATION_REF, "loan_id", prior_loan_id, *LOAN_VALUE_COLUMNS
    )


@logged_job("monthly disbursement stream")
def monthly_disbursement_stream(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the feed and keep ``monthly_totals`` up to date.

    A correction replaces an amount and can move a loan between series, so the months affected by a batch
    are recomputed rather than incremented.
    """

    def refresh_monthly_totals(warehouse: Warehouse) -> None:
        LOANS_TABLE.refresh_summary(
            warehouse, "monthly_totals", monthly_totals, period="loan_month"
        )

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.publish(prepare_feed(warehouse, batch_df).tables)
        refresh_monthly_totals(warehouse)

    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    warehouse = run_file_stream(
        warehouse,
        FEED_TABLE_NAME,
        "monthly_disbursement",
        process_batch,
        files_per_batch,
        interval,
    )
    refresh_monthly_totals(warehouse)
    return warehouse.read("monthly_totals")


def _select_distinct_arrivals(feed_df: DataFrame) -> DataFrame:
    received_on = F.col("received_at").cast("date")
    delay_days = F.datediff(received_on, "application_date").alias("delay_days")
    return feed_df.select(
        "arrival_id", received_on.alias("received_on"), "client_id", delay_days
    ).distinct()


def _aggregate_daily_counts(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("received_on").agg(
        F.count("*").alias("n_applications"),
        F.count_distinct("client_id").alias("n_clients"),
        F.count_if(F.col("delay_days") > 0).alias("n_late"),
        F.max("delay_days").alias("max_delay_days"),
    )


@logged_job("feed monitor stream")
def ingest_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``feed_by_day``: counts of applications, clients and late-arriving rows per date received."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.publish(
            {
                ARRIVALS_TABLE.name: ARRIVALS_TABLE.insert_new(
                    warehouse, stage(_select_distinct_arrivals(batch_df))
                )
            }
        )
        ARRIVALS_TABLE.refresh_summary(
            warehouse, "feed_by_day", _aggregate_daily_counts, period="received_on"
        )

    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    warehouse = run_file_stream(
        warehouse, FEED_TABLE_NAME, "monitor", process_batch, files_per_batch, interval
    )
    if not warehouse.has("feed_by_day"):
        process_batch(warehouse, warehouse.read(FEED_TABLE_NAME).limit(0))
    return warehouse.read("feed_by_day")
