"""Tests that cores and tiles cover each pair in a group exactly once, without shuffling rows for comparisons within a core."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riskloom.llm.tiles import partition_pairs
from tests.llm.helpers import table

MEMBERS_SCHEMA = "group string, node bigint, place bigint, load double, hub bigint"
# A node counts as near its hub when their `place` values differ by at most 100.
GROUPS = {
    "small": ([0, 500, 900], None),
    "close": (range(80), 0),
    "fringed": ([*range(80), 500, 600], 0),
    "scattered": (range(0, 8000, 200), 3),
}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_pair_is_covered_once_by_core_or_tile(spark):
    rows = [
        (name, node, position, 1 / 8, hub)
        for name, (positions, hub) in GROUPS.items()
        for node, position in enumerate(positions)
    ]
    cores, tiles = partition_pairs(
        table(spark, rows, MEMBERS_SCHEMA),
        "place",
        lambda node_col, hub_col: F.abs(F.col(node_col) - F.col(hub_col)) <= 100,
    )
    cores = dict(
        cores.groupBy("group").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert cores == {
        "close": list(range(80)),
        "fringed": list(range(80)),
        "scattered": [3],
    }

    covered_pairs = Counter(
        (name, *pair)
        for name, nodes in cores.items()
        for pair in combinations(nodes, 2)
    )
    n_shuffled = Counter()
    for name, low_block, high_block, members in tiles.agg(
        F.sort_array(F.collect_list(F.struct("node", "block")))
    ).collect():
        n_shuffled[name] += len(members)
        covered_pairs.update(
            (name, a.node, b.node)
            for a, b in combinations(members, 2)
            if low_block == high_block or a.block != b.block
        )
    expected_pairs = [
        (name, *pair)
        for name, (positions, _) in GROUPS.items()
        for pair in combinations(range(len(positions)), 2)
    ]
    assert covered_pairs == Counter(expected_pairs)
    assert (n_shuffled["small"], n_shuffled["close"], n_shuffled["fringed"]) == (
        3,
        0,
        80 + 2 * 11,
    )
