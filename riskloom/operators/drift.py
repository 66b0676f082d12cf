"""Population stability index (PSI) for measuring per-feature drift against a baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.features import FeatureTypes
from riskloom.operators.ordering import with_running_totals
from riskloom.session import stage

N_BINS = 10
MIN_BIN_SHARE = 0.0001


def _value_counts(
    df: DataFrame, feature_types: FeatureTypes, *group_cols: str
) -> DataFrame:
    """Count rows per ``feature`` and value (``number`` or ``text``). Both are null for a missing value."""
    structs = [
        f"('{name}', nanvl(double({name}), NULL), string(NULL))"
        for name in feature_types.numeric
    ]
    structs += [
        f"('{name}', double(NULL), string({name}))"
        for name in feature_types.categorical
    ]
    structs = [
        f"CAST({struct} AS struct<feature string, number double, text string>)"
        for struct in structs
    ]
    long_df = df.selectExpr(*group_cols, f"inline(array({', '.join(structs)}))")
    return long_df.groupBy(*long_df.columns).agg(F.count("*").alias("n"))


def _compute_bin_edges(counts: DataFrame) -> DataFrame:
    """Return the exact decile ``edges`` and the ``lowest`` and ``highest`` value of each numeric feature."""
    positions = f"transform(sequence(1, {N_BINS - 1}), k -> (k * n_total + {N_BINS - 1}) DIV {N_BINS})"
    edges_at_value = f"transform(filter({positions}, at -> at > n_cum - n AND at <= n_cum), at -> number)"
    return (
        with_running_totals(
            counts.filter("number IS NOT NULL"), ["feature"], "number", ["n"]
        )
        .selectExpr("feature", "number", f"explode_outer({edges_at_value}) AS edge")
        .groupBy("feature")
        .agg(
            F.collect_list("edge").alias("edges"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
        )
    )


def _assign_bins(counts: DataFrame, bin_edges: DataFrame) -> DataFrame:
    """Add a ``bin`` struct holding the category or the decile index. Both are null for a missing value."""
    edges_below = "coalesce(array_size(filter(edges, edge -> edge < number)), 0)"
    # Safe to broadcast: one row per feature.
    joined = counts.join(F.broadcast(bin_edges), "feature", "left")
    return joined.withColumn(
        "bin",
        F.expr(f"struct(text, IF(number IS NULL, NULL, {edges_below}) AS decile)"),
    )


def _psi_term(actual_share: Column, expected_share: Column) -> Column:
    actual, expected = (
        F.greatest(share, F.lit(MIN_BIN_SHARE))
        for share in (actual_share, expected_share)
    )
    return (actual - expected) * F.log(actual / expected)


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_types: FeatureTypes,
    period: str,
) -> DataFrame:
    """Return ``n_rows``, ``n_missing``, ``n_unseen`` and ``psi`` per feature and ``period`` of ``current_df``.

    Numeric features are binned by the baseline deciles. Each baseline category has its own bin, new
    categories share one bin, and missing values share another. ``n_unseen`` counts new categories and
    numeric values outside the baseline range. The result is empty if the baseline is empty.
    """
    base_counts = stage(_value_counts(baseline_df, feature_types))
    bin_edges = stage(_compute_bin_edges(base_counts))
    n_base = base_counts.agg(F.sum("n")).first()[0] or 0
    base_share = F.sum("n") / (
        n_base // len(feature_types.numeric + feature_types.categorical)
    )
    # To avoid a cross join of periods and bins, start from the PSI with all bins empty and replace the
    # term of each non-empty bin. The empty-bin terms are decimals so that they cancel exactly.
    empty_bin_term = _psi_term(F.lit(0.0), base_share).cast("decimal(27,24)")
    bins = _assign_bins(base_counts, bin_edges).groupBy("feature", "bin")
    bins = stage(
        bins.agg(base_share.alias("base_share"), empty_bin_term.alias("if_empty"))
    )
    empty_psi = bins.groupBy("feature").agg(F.sum("if_empty").alias("all_empty"))

    is_new_category = F.expr("text IS NOT NULL AND base_share IS NULL")
    is_unseen = is_new_category | F.expr(
        "number IS NOT NULL AND (number BETWEEN lowest AND highest) IS NOT TRUE"
    )
    bin_counts = stage(
        _assign_bins(_value_counts(current_df, feature_types, period), bin_edges)
        .join(bins, ["feature", "bin"], "left")
        .groupBy(
            "feature",
            period,
            F.when(~is_new_category, F.col("bin")).alias("bin"),
            "base_share",
            "if_empty",
        )
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(IF(number IS NULL AND text IS NULL, n, 0))").alias("n_missing"),
            F.sum(F.when(is_unseen, F.col("n")).otherwise(0)).alias("n_unseen"),
        )
    )
    totals = (
        bin_counts.groupBy("feature", period)
        .agg(F.sum("n").alias("n_rows"))
        .join(F.broadcast(empty_psi), "feature")
    )
    empty_terms_sum = F.expr("double(coalesce(all_empty - sum(if_empty), all_empty))")
    return (
        bin_counts.join(totals, ["feature", period])
        .groupBy("feature", period, "n_rows", "all_empty")
        .agg(
            F.sum("n_missing").alias("n_missing"),
            F.sum("n_unseen").alias("n_unseen"),
            (
                F.sum(_psi_term(F.expr("n / n_rows"), F.col("base_share")))
                + empty_terms_sum
            ).alias("psi"),
        )
        .drop("all_empty")
    )
