"""Idempotent upsert of the daily application feed into the loan table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features import LABEL
from riskloom.functions.lending import application_ref, is_daily, sum_amount
from riskloom.functions.rules import violates_any_rule, concat_matching_names
from riskloom.operators.joins import (
    broadcast_if_small,
    join_lookup_tables,
    prefilter_by_keys,
)
from riskloom.operators.ordering import assign_row_numbers
from riskloom.plans.loading import as_table
from riskloom.schema import DAILY_SOURCE, LOAN_FIELDS, LOAN_TERMS
from riskloom.session import checkpoint, logged_job, stage
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.loan_table import (
    APPLICATION_REF,
    prepare_incremental_write,
    read_daily_loans,
    get_last_loan_id,
    find_matching_loans,
)
from riskloom.sources.warehouse import PartitionedWrite, Warehouse

log = logging.getLogger(__name__)

REJECTED_FEED_TABLE = KeyedTable(
    "rejected_feed_rows", key="arrival_id", partition_by="trunc(received_at, 'month')"
)
# Tracks arrivals already written to the loan table, so that a stale arrival never overwrites a newer one.
APPLIED_ARRIVALS_TABLE = KeyedTable(
    "applied_arrivals", key="arrival_id", partition_by="trunc(loan_date, 'month')"
)

# Non-key loan columns included in results.
LOAN_VALUE_COLUMNS = tuple(
    name
    for name in LOAN_FIELDS
    if name not in ("loan_id", APPLICATION_REF, "created_at")
)


class PreparedUpsert(NamedTuple):
    """An unpublished upsert: the upserted ``loans``, flagged with ``is_new``, and the ``tables`` to publish."""

    loans: DataFrame
    tables: dict[str, DataFrame | PartitionedWrite]


def prepare_upsert(
    warehouse: Warehouse, applications: DataFrame, order: str
) -> PreparedUpsert:
    """Prepare an upsert of staged applications, unique by ``application_ref``, as pending daily loans.

    An existing loan with the same key is replaced but keeps its ID and creation time. New loans get
    sequential IDs, sorted by ``order``. Only partitions in which an existing loan changes are rewritten.
    """
    pending_columns = {
        "data_source": F.lit(DAILY_SOURCE),
        LABEL: F.lit(None).cast(LOAN_FIELDS[LABEL].type),
    }
    applications = applications.withColumns(pending_columns)
    existing = stage(
        find_matching_loans(warehouse, applications).select(
            APPLICATION_REF, F.struct(*LOAN_FIELDS).alias("prior")
        )
    )
    joined = applications.join(
        broadcast_if_small(existing), APPLICATION_REF, "left"
    ).withColumn("is_new", F.isnull("prior"))
    numbered, n_upserted = assign_row_numbers(
        joined, [F.desc("is_new"), order], "row_no"
    )

    last_id = get_last_loan_id(warehouse)
    n_inserted = n_upserted - existing.count()
    loans = numbered.withColumns(
        {
            "loan_id": F.coalesce("prior.loan_id", F.col("row_no") + last_id),
            "created_at": F.coalesce("prior.created_at", "created_at"),
        }
    )
    log.info("upserting %d loans, of which %d are new", n_upserted, n_inserted)
    changed = loans.filter(
        " OR ".join(
            f"{name} IS DISTINCT FROM prior.{name}" for name in LOAN_VALUE_COLUMNS
        )
    )
    replaced = changed.filter("NOT is_new").select("prior.*")
    tables = prepare_incremental_write(
        warehouse, as_table(changed, "loans"), replaced, last_id + n_inserted
    )
    return PreparedUpsert(loans.drop("prior", "row_no"), tables)


def deduplicate_and_validate_feed(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate feed rows and add ``n_copies``, ``application_ref`` and ``faults`` (the invalid columns)."""
    arrivals = feed.groupBy(*feed.columns).agg(F.count("*").alias("n_copies"))
    known_customers = prefilter_by_keys(
        customers.select("client_id", F.lit(True).alias("is_known")),
        feed.select("client_id"),
    )
    violation_conditions = {
        "application_date": F.col("application_date").isNull(),
        "client_id": F.col("is_known").isNull(),
        **{name: violates_any_rule(LOAN_FIELDS[name]) for name in LOAN_TERMS},
    }
    return (
        join_lookup_tables(
            arrivals, known_customers, on=["client_id"], row_id="arrival_id", how="left"
        )
        .withColumns(
            {
                APPLICATION_REF: application_ref("client_id", "application_date"),
                "faults": concat_matching_names(violation_conditions),
            }
        )
        .drop("is_known")
    )


def prepare_feed(warehouse: Warehouse, feed: DataFrame) -> PreparedUpsert:
    """Validate feed rows and prepare their upsert, keeping each application's highest ``arrival_id`` across runs."""
    arrivals = stage(deduplicate_and_validate_feed(feed, warehouse.read("customers")))
    payload = F.struct(
        "arrival_id",
        "client_id",
        *LOAN_TERMS,
        F.col("application_date").alias("loan_date"),
        F.col("received_at").alias("created_at"),
    )
    latest = (
        arrivals.filter("faults = ''")
        .groupBy(APPLICATION_REF)
        .agg(F.max_by(payload, "arrival_id").alias("latest"))
    )
    latest_arrivals = stage(latest.select(APPLICATION_REF, "latest.*"))
    if warehouse.has(APPLIED_ARRIVALS_TABLE.name):
        applied = prefilter_by_keys(
            warehouse.read(
                APPLIED_ARRIVALS_TABLE.name,
                APPLIED_ARRIVALS_TABLE.partitions_of(latest_arrivals),
            ),
            latest_arrivals.select(APPLICATION_REF),
        )
        max_applied_ids = applied.groupBy(APPLICATION_REF).agg(
            F.max("arrival_id").alias("applied_id")
        )
        latest_arrivals = stage(
            latest_arrivals.join(max_applied_ids, APPLICATION_REF, "left").filter(
                "(arrival_id < applied_id) IS NOT TRUE"
            )
        )

    upsert = prepare_upsert(
        warehouse, latest_arrivals.drop("applied_id"), order="arrival_id"
    )
    rejected = arrivals.filter("faults != ''").select(*feed.columns, "faults")
    upsert.tables[REJECTED_FEED_TABLE.name] = REJECTED_FEED_TABLE.insert_new(
        warehouse, rejected
    )
    upsert.tables[APPLIED_ARRIVALS_TABLE.name] = APPLIED_ARRIVALS_TABLE.insert_new(
        warehouse, latest_arrivals.select("arrival_id", APPLICATION_REF, "loan_date")
    )
    return upsert


@logged_job("daily ingest")
def daily_ingest(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``loans``, quarantine invalid rows, and return every loan with its outcome.

    The first run against a target reads existing loans from ``data_dir``; later runs read them from the target.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    upsert = prepare_feed(warehouse, warehouse.read("daily_applications"))
    warehouse.publish(upsert.tables)
    # Only daily loans are upserted, so all other loans can skip the join.
    return (
        read_daily_loans(warehouse)
        .join(
            broadcast_if_small(upsert.loans.select(APPLICATION_REF, "is_new")),
            APPLICATION_REF,
            "left",
        )
        .unionByName(
            warehouse.read("loans").filter(~is_daily().eqNullSafe(True)),
            allowMissingColumns=True,
        )
        .selectExpr(
            APPLICATION_REF,
            "loan_id",
            "IF(is_new, NULL, loan_id) AS prior_loan_id",
            "CASE WHEN is_new THEN 'inserted' WHEN NOT is_new THEN 'updated' ELSE 'untouched' END AS outcome",
            *LOAN_VALUE_COLUMNS,
        )
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per application date by outcome: redelivered, rejected, superseded, updated or inserted."""
    warehouse = Warehouse(spark, data_dir)
    is_accepted = F.col("faults") == ""
    applications = stage(
        deduplicate_and_validate_feed(
            warehouse.read("daily_applications"), warehouse.read("customers")
        )
        .groupBy(
            "application_date",
            F.when(is_accepted, F.col(APPLICATION_REF)).alias(APPLICATION_REF),
        )
        .agg(F.sum("n_copies").alias("n_copies"), F.count("*").alias("n_arrivals"))
    )
    accepted = applications.filter(f"{APPLICATION_REF} IS NOT NULL")
    accepted = accepted.selectExpr(
        APPLICATION_REF,
        "application_date AS loan_date",
        f"'{DAILY_SOURCE}' AS data_source",
    )
    existing_keys = find_matching_loans(warehouse, accepted).select(APPLICATION_REF)
    return (
        applications.join(
            existing_keys.withColumn("is_stored", F.lit(True)), APPLICATION_REF, "left"
        )
        .groupBy("application_date")
        .agg(
            F.expr("sum(n_copies) AS n_received"),
            F.expr("sum(n_copies - n_arrivals) AS n_redelivered"),
            F.expr(f"sum(IF({APPLICATION_REF} IS NULL, n_arrivals, 0)) AS n_rejected"),
            F.expr(
                f"sum(IF({APPLICATION_REF} IS NULL, 0, n_arrivals - 1)) AS n_superseded"
            ),
            F.expr("count(is_stored) AS n_updated"),
            F.expr(f"count({APPLICATION_REF}) - count(is_stored) AS n_inserted"),
        )
    )


def ingest_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and amount of stored daily loans per calendar day, flagging days with no loans."""
    daily_loans = read_daily_loans(Warehouse(spark, data_dir))
    daily_totals = checkpoint(
        daily_loans.groupBy("loan_date").agg(
            F.count("*").alias("n"), sum_amount().alias("amount")
        )
    )
    date_spine = daily_totals.selectExpr(
        "explode(sequence(min(loan_date), max(loan_date))) AS loan_date", "0L AS n"
    )
    return (
        daily_totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("loan_date")
        .agg(F.sum("n").alias("n_loans"), sum_amount("amount").alias("total_amount"))
        .withColumn("missed", F.col("n_loans") == 0)
    )
