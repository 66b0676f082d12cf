"""Compare the distributed operators with plain Python reference implementations on skewed data."""

import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import ranking
from riskloom.operators.joins import find_hot_keys, join_lookup_tables
from riskloom.operators.ordering import (
    assign_row_numbers,
    quantile,
    rank_distinct_values,
    with_running_totals,
)
from riskloom.session import collect_bounded, create_small_dataframe
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

N_FACT_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """A skewed fact table in which a third of the rows have key 0 and another sixth have a null key."""
    return spark.range(N_FACT_ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(-2, N_FACT_ROWS, 2).selectExpr(
        "nullif(id, -2) AS key", "id + 1 AS found"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_plain_join(facts, table, how, nulls_match):
    lookup = {
        key: value for key, value in table.collect() if nulls_match or key is not None
    }
    expected = [
        (row_id, key, lookup.get(key))
        for row_id, key in facts.collect()
        if how == "left" or key in lookup
    ]
    joined_df = join_lookup_tables(
        facts, table, on=["key"], row_id="id", how=how, nulls_match=nulls_match
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_keys_are_spread_across_partitions(spark, facts, table):
    def get_max_partition_size(df):
        return max(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert len(find_hot_keys(facts, ["key"])) == 2
        assert (
            get_max_partition_size(facts.join(table, "key", "left")) > N_FACT_ROWS / 3
        )
        assert (
            get_max_partition_size(
                join_lookup_tables(facts, table, on=["key"], row_id="id", how="left")
            )
            < N_FACT_ROWS / 4
        )


def test_small_lookup_table_is_broadcast(facts, table):
    plan = get_physical_plan(join_lookup_tables(facts, table, on=["key"], row_id="id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_join_rejects_mismatched_key_types(facts, table):
    with pytest.raises(TypeError, match="key types"):
        join_lookup_tables(
            facts, table.selectExpr("int(key) AS key"), on=["key"], row_id="id"
        )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("n_rows", [0, 1, 3, 1000])
def test_row_numbers_are_consecutive_across_range_partitions(spark, n_rows):
    numbered = assign_row_numbers(
        spark.range(n_rows).repartition(5), [F.desc("id")], "no"
    )
    assert numbered.n_rows == n_rows
    assert collect_sorted_rows(numbered.rows) == [
        (value, n_rows - value) for value in range(n_rows)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_totals_accumulate_across_range_partitions(spark):
    group_sizes = {"large": 900, None: 80, "single": 1}
    rows = [
        {"name": name, "at": i, "w": i % 7}
        for name, size in group_sizes.items()
        for i in range(size)
    ]
    totals_df = with_running_totals(
        create_small_dataframe(spark, rows, "name string, at int, w long"),
        ["name"],
        "at",
        ["w"],
    )
    expected = []
    for name, size in group_sizes.items():
        running_sums = list(accumulate(i % 7 for i in range(size)))
        expected += [(name, i, running_sums[i], running_sums[-1]) for i in range(size)]
    assert_same_rows(
        totals_df.select("name", "at", "w_cum", "w_total").collect(), expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    samples = {
        size: [rng.choice([3.0, rng.gauss(0, 5)]) for _ in range(size)]
        for size in (1, 2, 5, 101, 2000)
    }
    rows = [
        {"size": size, "value": value}
        for size, values in samples.items()
        for value in [*values, None]
    ]
    probabilities = [
        Fraction(0),
        Fraction(1, 4),
        Fraction(1, 2),
        Fraction(999, 1000),
        Fraction(1),
    ]
    ranked_df = rank_distinct_values(
        create_small_dataframe(spark, rows, "size int, value double"), ["size"], "value"
    )
    assert_same_rows(
        ranked_df.groupBy("size")
        .agg(*[quantile("value", p) for p in probabilities])
        .collect(),
        [
            (size, *np.quantile(values, [float(p) for p in probabilities]))
            for size, values in samples.items()
        ],
    )


def test_approx_ranking_metrics_stay_within_tolerance_even_for_clustered_scores(spark):
    rng = random.Random(2)
    scorers = {
        "smooth": lambda risk: risk,
        "bands": lambda risk: round(risk, 1),
        "crowded": lambda risk: risk / 1e9,
    }
    labelled_risks = [
        (risk := rng.random(), int(rng.random() < risk**2)) for _ in range(3000)
    ]
    rows = [
        {"scorer": name, "id": i, "score": score_fn(risk), "loan_status": status}
        for name, score_fn in scorers.items()
        for i, (risk, status) in enumerate(labelled_risks)
    ]
    rows += [
        {"scorer": f"only {status}", "id": 0, "score": 1.0, "loan_status": status}
        for status in (0, 1)
    ]
    scored_df = create_small_dataframe(
        spark, rows, "scorer string, id long, score double, loan_status int"
    )

    exact_metrics = {
        row.scorer: row
        for row in ranking.compute_ranking_metrics(scored_df, ["scorer"]).collect()
    }
    approx_metrics = ranking.approx_ranking_metrics(
        scored_df, ["scorer"], row_id="id"
    ).collect()
    assert sorted(row.scorer for row in approx_metrics) == sorted(exact_metrics)
    for row in approx_metrics:
        expected = exact_metrics[row.scorer]
        assert (row.n_cases, row.n_defaults) == (expected.n_cases, expected.n_defaults)
        assert row.roc_auc == pytest.approx(expected.roc_auc, abs=0.001)
        assert row.average_precision == pytest.approx(
            expected.average_precision, abs=0.005
        )
    assert exact_metrics["crowded"].roc_auc == pytest.approx(
        exact_metrics["smooth"].roc_auc
    )


def _exact_distances(vectors):
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
