"""Scans that detect target leakage and redundant columns. Each covers all of its columns in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.features import LABEL, FeatureTypes
from riskloom.functions.statistics import sample_variance
from riskloom.operators.ranking import compute_ranking_metrics
from riskloom.operators.reshaping import unpivot_columns
from riskloom.session import create_small_dataframe

_MAX_SAFE_TO_SQUARE = 1e145


def _fill_missing_keys(
    keys: Sequence[dict[str, str]],
    key_cols: Sequence[str],
    df: DataFrame,
    count_col: str,
) -> DataFrame:
    """Return a row for every scanned column or column pair, with a zero count for those missing from ``df``."""
    keys_df = create_small_dataframe(
        df.sparkSession, keys, ", ".join(f"{name} string" for name in key_cols)
    )
    return keys_df.join(F.broadcast(df), list(key_cols), "left").fillna({count_col: 0})


def compute_label_separation(
    df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Return the spread in default percentage across the values of each categorical feature."""
    spreads = (
        unpivot_columns(df, categorical_cols, "string", keep=[LABEL])
        .groupBy(F.col("column_name").alias("feature"), "value")
        .agg((100 * F.avg(LABEL)).alias("default_pct"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_groups"),
            F.min("default_pct").alias("min_default_pct"),
            F.max("default_pct").alias("max_default_pct"),
        )
        .withColumn("spread_pp", F.expr("max_default_pct - min_default_pct"))
    )
    return _fill_missing_keys(
        [{"feature": name} for name in categorical_cols],
        ["feature"],
        spreads,
        "n_groups",
    )


def compute_variance_ratios(df: DataFrame, feature_types: FeatureTypes) -> DataFrame:
    """Return the ratio of mean within-category variance to overall variance per categorical-numeric pair.

    A ratio near 0 means that the categorical feature almost fully determines the numeric one.
    """
    key_cols = ["categorical_feature", "numeric_feature"]
    # Every row falls into one group per categorical feature, and into the overall group (null, '').
    stack_args = ", ".join(
        f"'{name}', CAST(`{name}` AS STRING)" for name in feature_types.categorical
    )
    variances = (
        df.selectExpr(
            *feature_types.categorical,
            *[f"double(`{name}`) AS `{name}`" for name in feature_types.numeric],
        )
        .selectExpr(
            f"stack({len(feature_types.categorical) + 1}, {stack_args}, NULL, '') AS (categorical_feature, category)",
            *feature_types.numeric,
        )
        .filter("category IS NOT NULL")
        .groupBy("categorical_feature", "category")
        .agg(*[sample_variance(name).alias(name) for name in feature_types.numeric])
        .unpivot(
            "categorical_feature",
            list(feature_types.numeric),
            "numeric_feature",
            "variance",
        )
        .groupBy(*key_cols)
        .agg(F.count("variance").alias("n_groups"), F.avg("variance").alias("variance"))
    )
    overall = F.expr("max(IF(categorical_feature IS NULL, variance, NULL))").over(
        Window.partitionBy("numeric_feature")
    )
    ratios = variances.select(
        *key_cols, "n_groups", F.try_divide("variance", overall).alias("variance_ratio")
    )
    pairs = [
        dict(zip(key_cols, (cat, num)))
        for cat in feature_types.categorical
        for num in feature_types.numeric
    ]
    return _fill_missing_keys(pairs, key_cols, ratios, "n_groups")


def compute_feature_aucs(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Return the ROC-AUC of each numeric feature's raw value as a default score, omitting all-null features."""
    scores_df = unpivot_columns(df, numeric_cols, "double", keep=[LABEL]).toDF(
        LABEL, "feature", "score"
    )
    return compute_ranking_metrics(scores_df, ["feature"]).selectExpr(
        "feature", "n_cases AS n_rows", "n_scores AS n_distinct", "roc_auc AS auc"
    )


def compute_pairwise_similarity(
    df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Return the correlation and mean absolute difference per column pair, over rows where both are non-null."""
    pairs = list(combinations(sorted(numeric_cols), 2))
    numeric_df = df.selectExpr(
        *[f"double(`{name}`) AS `{name}`" for name in numeric_cols]
    )
    # Correlation is scale-invariant, so columns whose squares would overflow are scaled down to compute it.
    max_abs = numeric_df.agg(*[F.max(F.abs(name)) for name in numeric_cols]).first()
    scales = {
        name: max(1.0, (value or 0) / _MAX_SAFE_TO_SQUARE)
        for name, value in zip(numeric_cols, max_abs)
    }

    def lookup_by_pair(values: dict[str, float | str], side: int) -> Column:
        return F.expr(
            f"array({', '.join(repr(values[pair[side]]) for pair in pairs)})[pair_no]"
        )

    x, y = (
        F.col(name) / lookup_by_pair(scales, side) for side, name in enumerate("ab")
    )
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    stack_args = ", ".join(
        f"{i}, `{col_a}`, `{col_b}`" for i, (col_a, col_b) in enumerate(pairs)
    )
    pair_stats = (
        numeric_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(F.expr("min(a) < max(a) AND min(b) < max(b)"), correlation).alias(
                "correlation"
            ),
            F.expr("avg(abs(a - b))").alias("mean_abs_diff"),
        )
    )
    key_cols = ["column_a", "column_b"]
    key_exprs = {
        name: lookup_by_pair(dict(zip(numeric_cols, numeric_cols)), side)
        for side, name in enumerate(key_cols)
    }
    similarity_df = pair_stats.withColumns(key_exprs).drop("pair_no")
    return _fill_missing_keys(
        [dict(zip(key_cols, pair)) for pair in pairs], key_cols, similarity_df, "n_rows"
    )
