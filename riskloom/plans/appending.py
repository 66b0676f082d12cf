"""Incremental load of an additional source sheet into a warehouse that already contains loans."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.operators.joins import join_lookup_tables
from riskloom.plans import views
from riskloom.plans.cleaning import read_raw_applications
from riskloom.plans.dashboard import publish_dashboard
from riskloom.plans.loading import (
    AS_OF,
    as_table,
    judge_sheet,
    kept_rows,
    number_places,
    rejected_rows,
    with_backfilled_dates,
)
from riskloom.schema import CITY_NATURAL_KEY
from riskloom.session import logged_job, stage
from riskloom.sources.loan_table import (
    APPLICATION_REF,
    prepare_incremental_write,
    get_last_loan_id,
)
from riskloom.sources.warehouse import PartitionedWrite, Warehouse

log = logging.getLogger(__name__)


def _build_table_append(
    warehouse: Warehouse, name: str, rows: DataFrame
) -> DataFrame | PartitionedWrite:
    """Build the write that appends ``rows`` to a table, leaving a published table's existing files unchanged."""
    if warehouse.partitions(name) is not None:
        return PartitionedWrite(rows, "'appended'", replaces=())
    return warehouse.read(name).unionByName(rows) if warehouse.has(name) else rows


def _resolve_city_ids(
    warehouse: Warehouse, kept: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``city_id`` looked up by natural key, and the new cities to insert."""
    existing = stage(
        warehouse.read("cities")
        .groupBy(*CITY_NATURAL_KEY)
        .agg(F.min("city_id").alias("city_id"))
    )
    last_id = warehouse.read("cities").agg(F.max("city_id")).first()[0] or 0
    unmatched_df = join_lookup_tables(
        kept, existing, on=CITY_NATURAL_KEY, row_id="source_row", how="left"
    ).filter("city_id IS NULL")
    new_cities = number_places(unmatched_df).withColumn(
        "city_id", F.col("city_id") + last_id
    )
    city_lookup = existing.unionByName(new_cities.select(*existing.columns))
    return (
        join_lookup_tables(kept, city_lookup, on=CITY_NATURAL_KEY, row_id="source_row"),
        new_cities,
    )


def _append(
    warehouse: Warehouse, source_df: DataFrame, as_of: date, seed: int, note_key: str
) -> None:
    """Append valid and rejected rows in one commit, recording the new loan ID range under ``note_key``."""
    client_ids = (
        warehouse.read("customers")
        .select("client_id")
        .union(warehouse.read("credit_bureau").select("client_id"))
    )
    checked_df = judge_sheet(source_df, client_ids)
    (valid_df, n_added), last_id = kept_rows(checked_df), get_last_loan_id(warehouse)
    valid_df = with_backfilled_dates(valid_df, as_of, seed).withColumn(
        "loan_id", F.col("loan_id") + last_id
    )
    # Row numbers restart in every sheet, so the application reference is derived from the loan ID instead.
    valid_df = valid_df.withColumns(
        {APPLICATION_REF: F.expr("'appended-' || loan_id"), "created_at": F.lit(as_of)}
    )
    customers, cities = _resolve_city_ids(warehouse, valid_df)
    loans = as_table(valid_df, "loans")
    new_rows_by_table = {
        "cities": as_table(cities, "cities"),
        "customers": as_table(customers, "customers"),
        "credit_bureau": as_table(valid_df, "credit_bureau"),
        "rejected_source_rows": rejected_rows(checked_df),
    }
    writes = {
        name: _build_table_append(warehouse, name, rows)
        for name, rows in new_rows_by_table.items()
    }
    writes |= prepare_incremental_write(
        warehouse, loans, replaced=loans.limit(0), last_id=last_id + n_added
    )
    warehouse.publish(writes, notes={note_key: [last_id + 1, last_id + n_added]})
    log.info("appended %d records to %s", n_added, warehouse.root)


@logged_job("sheet append")
def append_source_sheet(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    source_dir: str | None = None,
    as_of: date = AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append the sheet in ``source_dir`` to the warehouse in ``data_dir``; return all loans with an ``is_new`` flag.

    The sheet is cleaned and validated as in the initial load, and rows for existing clients are also
    rejected. Existing cities are reused and surrogate keys continue in sequence. Sheets are identified
    by content hash, so the append is idempotent. Both views and the dashboard summaries are then refreshed.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    source_df = read_raw_applications(Warehouse(spark, source_dir or data_dir))
    note_key = f"appended sheet {source_df.agg(F.bit_xor(F.xxhash64(*source_df.columns))).first()[0]}"
    if warehouse.note(note_key) is None:
        _append(warehouse, source_df, as_of, seed, note_key)
    publish_dashboard(warehouse)
    views.register_training_view(warehouse)
    views.register_reporting_view(warehouse)

    loans = views.join_borrower(warehouse, warehouse.read("loans"), how="left")
    return join_lookup_tables(
        loans, warehouse.read("cities"), on=["city_id"], row_id="loan_id", how="left"
    ).select(
        "loan_id",
        F.col("loan_id").between(*warehouse.note(note_key)).alias("is_new"),
        "client_id",
        "age",
        "income",
        "emp_length",
        "city_id",
        "default_on_file",
        "credit_utilization_ratio",
        "city",
        "latitude",
        "longitude",
        "loan_amnt",
        "loan_int_rate",
        "loan_status",
        "data_source",
    )
