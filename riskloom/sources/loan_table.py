"""Partition layout of the loan table, which limits a batch of applications to a few partitions.

Daily loans are partitioned by day and all others by month. An application's reference is a hash of its
client and date, so the loan it updates is normally in that day's partition. Externally produced data may
have such a reference in any partition; the narrow ``displaced_loans`` table indexes only those loans.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.lending import application_ref, is_daily, is_historical
from riskloom.operators.joins import broadcast_if_small
from riskloom.schema import DAILY_SOURCE
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.warehouse import PartitionedWrite, Warehouse

APPLICATION_REF = "application_ref"
LOANS_TABLE = KeyedTable(
    "loans",
    APPLICATION_REF,
    f"concat_ws('_', trunc(loan_date, 'month'), IF(data_source = '{DAILY_SOURCE}', day(loan_date), NULL))",
)
DISPLACED_LOANS_TABLE = KeyedTable(
    "displaced_loans", APPLICATION_REF, f"pmod(hash({APPLICATION_REF}), 32)"
)

# Only this module sets this table metadata key, so its presence also means the table uses the layout above.
_LAST_LOAN_ID_KEY = "last_loan_id"


def read_historical_loans(warehouse: Warehouse) -> DataFrame:
    """Read the historical loans, pruning daily partitions before any file listing."""
    return _read_partitions_by_granularity(warehouse, by_day=False).filter(
        is_historical()
    )


def read_daily_loans(warehouse: Warehouse) -> DataFrame:
    """Read the daily loans, pruning all other partitions before any file listing."""
    return _read_partitions_by_granularity(warehouse, by_day=True).filter(is_daily())


def get_last_loan_id(warehouse: Warehouse) -> int:
    """Return the highest loan ID in use, or 0 if there is none."""
    if _is_partitioned(warehouse):
        return warehouse.facts(LOANS_TABLE.name)[_LAST_LOAN_ID_KEY]
    return warehouse.read(LOANS_TABLE.name).agg(F.max("loan_id")).first()[0] or 0


def find_matching_loans(warehouse: Warehouse, applications_df: DataFrame) -> DataFrame:
    """Return the existing loans whose reference matches one of the staged daily applications."""
    refs_df = broadcast_if_small(applications_df.select(APPLICATION_REF))
    partitions = None
    if _is_partitioned(warehouse):
        displaced_df = warehouse.read(
            DISPLACED_LOANS_TABLE.name,
            DISPLACED_LOANS_TABLE.partitions_of(applications_df),
        ).join(refs_df, APPLICATION_REF, "left_semi")
        partitions = LOANS_TABLE.partitions_of(
            displaced_df.unionByName(applications_df.select(*displaced_df.columns))
        )
    return (
        warehouse.read(LOANS_TABLE.name, partitions)
        .filter(_has_application_ref_format())
        .join(refs_df, APPLICATION_REF, "left_semi")
    )


def prepare_overwrite(loans_df: DataFrame, last_id: int) -> dict[str, PartitionedWrite]:
    """Build the writes that overwrite the loan table with ``loans_df`` and rebuild ``displaced_loans``."""
    is_in_expected_partition = is_daily() & (
        F.col(APPLICATION_REF) == application_ref("client_id", "loan_date")
    )
    displaced_df = loans_df.filter(
        _has_application_ref_format() & ~is_in_expected_partition
    ).select(APPLICATION_REF, "loan_date", "data_source")
    loans_write = replace(
        LOANS_TABLE.replace(loans_df), facts={_LAST_LOAN_ID_KEY: last_id}
    )
    return {
        LOANS_TABLE.name: loans_write,
        DISPLACED_LOANS_TABLE.name: DISPLACED_LOANS_TABLE.replace(displaced_df),
    }


def prepare_incremental_write(
    warehouse: Warehouse, loans_df: DataFrame, replaced: DataFrame, last_id: int
) -> dict[str, PartitionedWrite]:
    """Build the writes that insert ``loans_df`` and delete the existing rows in ``replaced``.

    A table that does not use this partition layout yet is fully rewritten once.
    """
    if _is_partitioned(warehouse):
        return {
            LOANS_TABLE.name: replace(
                LOANS_TABLE.upsert(warehouse, loans_df, replaced),
                facts={_LAST_LOAN_ID_KEY: last_id},
            )
        }
    existing_df = warehouse.read(LOANS_TABLE.name)
    unchanged_df = existing_df.filter(_has_application_ref_format()).join(
        broadcast_if_small(replaced.select(APPLICATION_REF)),
        APPLICATION_REF,
        "left_anti",
    )
    return prepare_overwrite(
        loans_df.unionByName(unchanged_df).unionByName(
            existing_df.filter(~_has_application_ref_format())
        ),
        last_id,
    )


def _has_application_ref_format() -> Column:
    """Check whether a loan's reference has the application hash format. Other loans cannot match and skip the join."""
    return F.col(APPLICATION_REF).rlike("^[0-9a-f]{32}$").eqNullSafe(True)


def _is_partitioned(warehouse: Warehouse) -> bool:
    return _LAST_LOAN_ID_KEY in warehouse.facts(LOANS_TABLE.name)


def _read_partitions_by_granularity(warehouse: Warehouse, by_day: bool) -> DataFrame:
    if not _is_partitioned(warehouse):
        return warehouse.read(LOANS_TABLE.name)
    return warehouse.read(
        LOANS_TABLE.name,
        [
            partition
            for partition in warehouse.partitions(LOANS_TABLE.name)
            if ("_" in partition) == by_day
        ],
    )
