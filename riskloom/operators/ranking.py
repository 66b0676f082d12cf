"""Ranking metrics for default scores: exact ROC-AUC, average precision, curves and calibration.

Functions take ``scores_df``: rows with a non-null ``score``, a ``loan_status`` of 0 or 1, and the
``group_by`` columns that identify the model or feature being evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.features import LABEL
from riskloom.operators.joins import join_lookup_tables
from riskloom.operators.ordering import with_running_totals
from riskloom.session import stage

GRID_CELLS = 2**15
ROC_AUC_TOLERANCE = 0.001
AVERAGE_PRECISION_TOLERANCE = 0.005


def _label_counts() -> list[Column]:
    return [F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("defaults")]


def _rank_scores(df: DataFrame, group_by: Sequence[str], order_by: Column) -> DataFrame:
    return with_running_totals(
        df.groupBy(*group_by, "score").agg(*_label_counts()),
        group_by,
        order_by,
        ["n", "defaults"],
    )


def _pair_fraction(positives_per_negative: str) -> Column:
    # Use doubles because the pair count overflows a bigint at a few billion rows.
    pair_count = f"sum(double(n - defaults) * ({positives_per_negative}))"
    return F.expr(
        f"try_divide({pair_count}, double(sum(defaults)) * sum(n - defaults))"
    )


def _mean_over_defaults(value_expr: str) -> Column:
    return F.expr(f"try_divide(sum(defaults * ({value_expr})), sum(defaults))")


def compute_ranking_metrics(scores_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return counts, mean score, default rate, ROC-AUC (ties count half) and step-wise average precision per group."""
    return (
        _rank_scores(scores_df, group_by, F.desc("score"))
        .groupBy(*group_by)
        .agg(
            F.sum("n").alias("n_cases"),
            F.sum("defaults").alias("n_defaults"),
            F.count("*").alias("n_scores"),
            F.expr("sum(score * n) / sum(n)").alias("mean_score"),
            F.expr("sum(defaults) / sum(n)").alias("default_rate"),
            _pair_fraction("defaults_cum - defaults / 2").alias("roc_auc"),
            _mean_over_defaults("defaults_cum / n_cum").alias("average_precision"),
        )
    )


def compute_curve_points(scores_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return ROC and precision-recall points, using each distinct score as an inclusive rejection threshold."""
    return _rank_scores(scores_df, group_by, F.desc("score")).selectExpr(
        *group_by,
        "score",
        "defaults_cum AS true_positives",
        "n_cum - defaults_cum AS false_positives",
        "try_divide(defaults_cum, defaults_total) AS tpr",
        "try_divide(n_cum - defaults_cum, n_total - defaults_total) AS fpr",
        "defaults_cum / n_cum AS precision_rate",
    )


def approx_ranking_metrics(
    scores_df: DataFrame, group_by: Sequence[str], row_id: str, n_bins: int = GRID_CELLS
) -> DataFrame:
    """Approximate ROC-AUC and average precision within their tolerances, from a histogram of scores in [0, 1].

    The order of rows within a bin is unknown unless all their scores are tied. The best-case and
    worst-case orderings bound each metric, and the estimate is the midpoint. Groups whose scores
    are so concentrated that the error bound exceeds the tolerance fall back to exact metrics.
    """
    histogram = scores_df.groupBy(
        *group_by, F.floor(F.col("score") * n_bins).alias("cell")
    ).agg(*_label_counts(), (F.min("score") == F.max("score")).alias("tied"))
    # Each window partition has at most n_bins + 1 rows.
    window = Window.partitionBy(*group_by).orderBy(F.desc("cell"))
    upper_bound = "defaults_cum / IF(tied, n_cum, greatest(n_cum - n + defaults, 1))"
    lower_bound = "IF(tied, defaults_cum / n_cum, (defaults_cum - defaults + 1) / (n_cum - defaults + 1))"
    roc_auc_error = _pair_fraction("IF(tied, 0, defaults / 2)")
    precision_error = _mean_over_defaults(f"({upper_bound} - {lower_bound}) / 2")
    exceeds_tolerance = (roc_auc_error > ROC_AUC_TOLERANCE) | (
        precision_error > AVERAGE_PRECISION_TOLERANCE
    )
    estimates = stage(
        histogram.withColumns(
            {
                "n_cum": F.sum("n").over(window),
                "defaults_cum": F.sum("defaults").over(window),
            }
        )
        .groupBy(*group_by)
        .agg(
            F.sum("n").alias("n_cases"),
            F.sum("defaults").alias("n_defaults"),
            _pair_fraction("defaults_cum - defaults / 2").alias("roc_auc"),
            _mean_over_defaults(f"({upper_bound} + {lower_bound}) / 2").alias(
                "average_precision"
            ),
            exceeds_tolerance.eqNullSafe(True).alias("too_coarse"),
        )
    )
    approx_df = estimates.filter("NOT too_coarse").drop("too_coarse")
    fallback_groups = estimates.filter("too_coarse").select(*group_by)
    if fallback_groups.isEmpty():
        return approx_df
    exact_df = compute_ranking_metrics(
        join_lookup_tables(
            scores_df, fallback_groups, on=group_by, row_id=row_id, nulls_match=True
        ),
        group_by,
    )
    return approx_df.unionByName(exact_df.select(*approx_df.columns))


def compute_calibration_bins(
    scores_df: DataFrame, group_by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Return the mean score and default rate per bin, using exact score quantiles as bin edges."""
    return compute_calibration_from_counts(
        _rank_scores(scores_df, group_by, F.asc("score")), group_by, n_bins
    )


def compute_calibration_from_counts(
    ranked_df: DataFrame, group_by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute calibration bins from distinct scores with ``n``, ``defaults``, ascending ``n_cum`` and ``n_total``.

    Bins include their upper edge and duplicate edges are merged, so equal scores always share a bin.
    A score's rank alone determines the first quantile at or above it. Edges therefore never have to
    be joined back to the input, and all later steps process at most ``n_bins + 1`` rows per group.
    """
    first_quantile = f"({n_bins} * (n_cum - n) + greatest(n_total - 2, 0)) DIV greatest(n_total - 1, 1)"
    step_stats = ranked_df.groupBy(*group_by, F.expr(first_quantile).alias("step")).agg(
        F.sum("n").alias("n"),
        F.sum("defaults").alias("defaults"),
        F.expr("sum(score * n)").alias("score_sum"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
        F.expr("max(n_cum) - 1").alias("last_position"),
        F.expr("max(n_total) - 1").alias("final_position"),
    )

    # Quantile k is its step's highest score, or is interpolated towards the next score by the fraction `beyond`.
    step_window = Window.partitionBy(*group_by).orderBy("step")
    edges = (
        step_stats.withColumns(
            {
                "next_step": F.lead("step", 1, n_bins + 1).over(step_window),
                "next_score": F.lead("lowest").over(step_window),
            }
        )
        .withColumn("k", F.expr("explode(sequence(step, next_step - 1))"))
        .withColumn(
            "beyond",
            F.expr(f"(k * final_position - {n_bins} * last_position) / {n_bins}"),
        )
        .filter("k = step OR beyond > 0")
        .withColumn(
            "edge",
            F.expr(
                "IF(beyond > 0, highest + beyond * (next_score - highest), highest)"
            ),
        )
    )

    edge_window = Window.partitionBy(*group_by).orderBy("k")
    n_cases, score_sum, defaults = (
        F.expr(f"sum(IF(k = step, {name}, 0))")
        for name in ("n", "score_sum", "defaults")
    )
    return (
        edges.withColumns(
            {
                "bin_no": F.greatest(F.row_number().over(edge_window) - 1, F.lit(1)),
                "previous_edge": F.coalesce(
                    F.lag("edge").over(edge_window), F.col("edge")
                ),
            }
        )
        .groupBy(*group_by, "bin_no")
        .agg(
            F.min("previous_edge").alias("lower_edge"),
            F.max("edge").alias("upper_edge"),
            n_cases.alias("n_cases"),
            F.try_divide(score_sum, n_cases).alias("mean_score"),
            F.try_divide(defaults, n_cases).alias("default_rate"),
        )
        .filter("n_cases > 0")
    )
