"""Connected components by graph contraction (Bögeholz, Brand and Todor, 2020), using joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import broadcast_if_small
from riskloom.session import stage

# A star contracts immediately under a fixed node ordering, but a long chain needs new orderings to converge quickly.
ROUNDS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the materialized ``(node, other)`` edges.

    A component is identified by one of its nodes. Each round relabels every node with the minimum of
    itself and its neighbours under the current ordering, then drops self-loops. This takes a logarithmic
    number of rounds, each staged in shared storage. Edges of high-degree nodes are partially aggregated
    before the shuffle, and Spark splits skewed joins across tasks.
    """
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        ordering_idx = len(label_mappings) // ROUNDS_PER_ORDERING
        sort_key = (
            F.xxhash64(F.lit(ordering_idx), "other") if ordering_idx else F.col("other")
        )
        endpoints = edges.select(F.array("node", "other").alias("ends"))
        neighbours = endpoints.select(F.explode("ends").alias("node"), "ends").select(
            "node", F.explode("ends").alias("other")
        )
        labels = stage(
            neighbours.groupBy("node").agg(
                F.min_by("other", sort_key).alias("component")
            )
        )
        label_mappings.append(labels)
        relabelled = edges.join(broadcast_if_small(labels.toDF("node", "left")), "node")
        relabelled = relabelled.join(
            broadcast_if_small(labels.toDF("other", "right")), "other"
        ).filter("left <> right")
        edges = stage(
            relabelled.selectExpr(
                "greatest(left, right) AS node", "least(left, right) AS other"
            ).distinct()
        )

    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        joined = labels.join(components.toDF("component", "final"), "component", "left")
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
