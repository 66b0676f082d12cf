"""Distribute pairwise comparisons within node groups across tasks, skipping pairs with a known result.

A group that fits in one block is a single tile. In a larger group, each node is compared once with a hub
node. Nodes close to the hub form the core and need no comparison with each other; the rest form the rim.
Both are split into blocks, and each pair of blocks that includes a rim block becomes a tile. A group of
close duplicates therefore costs one comparison per node, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.operators.joins import join_lookup_tables
from riskloom.session import stage

_TILE_KEY = ("group", "low", "high")


class PairPartitions(NamedTuple):
    """Core members, and members grouped by tile. A tile member's ``block`` equals either ``low`` or ``high``."""

    cores: DataFrame
    tiles: GroupedData


def partition_pairs(
    members: DataFrame, content_col: str, is_near_hub: Callable[[str, str], Column]
) -> PairPartitions:
    """Assign each pair of nodes in a group to either the group's core or exactly one tile.

    ``members`` must be materialized and contain ``group``, ``node``, the column named by ``content_col``,
    ``load`` (the fraction of a block the node occupies), and ``hub`` (null if the group fits in one block).
    ``is_near_hub`` receives the names of the columns holding the node's content and the hub's content.
    """
    join_args = {"on": ["group"], "row_id": "node"}
    hubs = stage(
        members.filter("node = hub").select("group", F.col(content_col).alias("of_hub"))
    )
    large_groups = join_lookup_tables(
        members.filter("hub IS NOT NULL"), hubs, **join_args
    )
    large_groups = stage(
        large_groups.withColumn("in_core", is_near_hub(content_col, "of_hub")).drop(
            "of_hub"
        )
    )

    in_core = F.col("in_core")
    block_counts = large_groups.groupBy("group").agg(
        _count_blocks(in_core).alias("n_core"), _count_blocks(~in_core).alias("n_rim")
    )
    assignments = join_lookup_tables(
        large_groups, stage(block_counts.filter("n_rim > 0")), **join_args
    ).selectExpr(
        *members.columns,
        "IF(in_core, n_rim, 0) + pmod(xxhash64(node), IF(in_core, n_core, n_rim)) AS block",
        "explode(sequence(0, n_rim + IF(in_core, 0, n_core) - 1)) AS partner",
    )
    assignments = assignments.unionByName(
        members.filter("hub IS NULL").selectExpr("*", "0L AS block", "0L AS partner")
    )
    assignments = assignments.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        assignments.drop("load", "hub", "partner")
        .repartition(n_partitions, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
    )
    return PairPartitions(large_groups.filter(in_core), tiles)


def _count_blocks(condition: Column) -> Column:
    return F.least(
        F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0))),
        F.count_if(condition),
    )
