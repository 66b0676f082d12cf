"""Idempotent writes to a keyed, date-partitioned table that touch only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import broadcast_if_small
from riskloom.session import collect_bounded
from riskloom.sources.warehouse import PartitionedWrite, Warehouse

MAX_PARTITIONS = 200_000


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, partitioned by the SQL expression ``partition_by``."""

    name: str
    key: str
    partition_by: str

    def partition(self) -> Column:
        return F.expr(self.partition_by).cast("string")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        partitions_df = rows.select(self.partition().alias("value")).distinct()
        return [
            row["value"]
            for row in collect_bounded(
                partitions_df, MAX_PARTITIONS, f"partitions for {self.name}"
            )
        ]

    def replace(self, rows: DataFrame) -> PartitionedWrite:
        """Build a write that overwrites the whole table with ``rows``."""
        return PartitionedWrite(rows, self.partition_by)

    def insert_new(self, warehouse: Warehouse, rows: DataFrame) -> PartitionedWrite:
        """Build a write that appends the ``rows`` whose key does not yet exist in their partition."""
        if not warehouse.has(self.name):
            return self.replace(rows)
        existing_keys_df = warehouse.read(self.name, self.partitions_of(rows)).select(
            self.key
        )
        matched_keys_df = existing_keys_df.join(
            broadcast_if_small(rows.select(self.key)), self.key, "left_semi"
        )
        return PartitionedWrite(
            rows.join(matched_keys_df, self.key, "left_anti").select(*rows.columns),
            self.partition_by,
            (),
        )

    def upsert(
        self, warehouse: Warehouse, rows: DataFrame, replaced: DataFrame | None = None
    ) -> PartitionedWrite:
        """Build a write that upserts ``rows`` by key.

        If a row can move between partitions, pass the existing rows being updated as ``replaced``.
        """
        if not warehouse.has(self.name):
            return self.replace(rows)
        replaced = rows if replaced is None else replaced
        affected_partitions = self.partitions_of(replaced)
        keys_df = broadcast_if_small(replaced.select(self.key))
        unchanged_df = warehouse.read(self.name, affected_partitions).join(
            keys_df, self.key, "left_anti"
        )
        return PartitionedWrite(
            rows.unionByName(unchanged_df), self.partition_by, affected_partitions
        )

    def refresh_summary(
        self,
        warehouse: Warehouse,
        summary_name: str,
        summarize: Callable[[DataFrame], DataFrame],
        period: str,
    ) -> None:
        """Incrementally refresh a per-period summary of the published table.

        ``period`` is the summary's date column, which matches the partition value up to the first ``_``, if any.
        Only periods that changed since the last refresh are read, and their summary rows are replaced to avoid
        double counting.
        """
        current = warehouse.partitions(self.name)
        previous = warehouse.note(summary_name)
        if previous is not None and current == previous:
            return
        if previous is None or "" in (*current, *previous):
            summary_df = summarize(warehouse.read(self.name))
        else:
            changed_partitions = [
                value
                for value in {*current, *previous}
                if current.get(value) != previous.get(value)
            ]
            stale_periods = {value.partition("_")[0] for value in changed_partitions}
            rows = warehouse.read(
                self.name,
                [
                    value
                    for value in current
                    if value.partition("_")[0] in stale_periods
                ],
            )
            unchanged_df = warehouse.read(summary_name).filter(
                ~F.col(period).cast("string").isin(stale_periods)
            )
            summary_df = unchanged_df.unionByName(summarize(rows)).hint("rebalance")
        warehouse.publish({summary_name: summary_df}, notes={summary_name: current})
