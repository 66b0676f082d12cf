"""Tests for source mixing: targets match a water-filling binary search, and sample sizes match the targets."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from riskloom.llm import mixing
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    assert_preserves_clashing_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def _compute_targets(sizes, weights):
    low, high = 0.0, 1e9
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(2 * size, scale * weights[source])
            for source, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sum(sizes.values())
            else (low, scale)
        )
    return targets


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    sources = ["hot", "hot", "hot", "Zoo", "é", "ant", "books", None]
    rows = [
        (i, generate_text(i, 200 + i * 37 % 900), "en", sources[i % 8])
        for i in range(400)
    ]
    rows += [*make_edge_case_rows(1000)[2:], (2000, "", "en", "silent")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = _compute_targets(sizes, dict(zip(sorted_sources, cycle((3, 1, 2)))))
    assert (
        1
        < sum(targets[source] == 2 * sizes[source] for source in sizes)
        < len(sizes) - 1
    )

    by_source = defaultdict(list)
    for row in mixing.source_mix(spark, str(tmp_path)).collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)
    for source, source_rows in by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert {row.repeats for row in source_rows} <= {0, 1} or {
            row.repeats for row in source_rows
        } <= {1, 2}


def test_fractional_epoch_sample_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(spark, [(i, "", "en", "web", 10) for i in range(100)])
    weights_df = table(spark, [("web", 1.0)], WEIGHTS_SCHEMA)

    def collect_repeats(df, seed):
        return collect_sorted_rows(
            mixing.plan_mix(df, weights_df, F.col("n_chars"), seed=seed),
            "doc_id",
            "repeats",
        )

    baseline = collect_repeats(docs_df, 1)
    assert Counter(n for _, n in baseline) == {1: 50, 2: 50}
    assert (
        collect_repeats(docs_df.repartition(5), 1)
        == baseline
        != collect_repeats(docs_df, 2)
    )


def test_infeasible_budget_caps_weighted_sources_and_drops_unweighted(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows(0)))
    weights_df = table(
        spark,
        [("web", 1.0), (None, 5.0), ("books", None), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mixing.mix(docs_df, weights_df, max_epochs=3)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:4] for row in rows) == Counter(
        3 * [row for row in make_edge_case_rows(0) if row[3] != "books"]
    )
    assert_preserves_clashing_columns(rows)


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert mixing.mix(docs_df, mixing.assign_cyclic_weights(docs_df)).collect() == []
