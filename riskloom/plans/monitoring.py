"""Monitoring for released models: feature drift, performance backtests and fairness audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features import (
    AT_APPLICATION,
    LABEL,
    PROTECTED_FEATURES,
    FeatureTypes,
    get_features,
)
from riskloom.functions.lending import (
    APPROVE,
    OPERATING_THRESHOLD,
    score_to_decision,
    margin_to_probability,
)
from riskloom.ml.bundles import (
    APPLICATION_BUNDLE,
    RELEASED_BUNDLES,
    REQUIRED_METRICS,
    load_bundle,
)
from riskloom.operators import ranking
from riskloom.operators.drift import compute_psi
from riskloom.plans.releasing import AGREEMENT
from riskloom.plans.views import historical_rows, read_labelled_rows
from riskloom.session import logged_job, stage
from riskloom.sources.warehouse import Warehouse


def _create_map_column(columns: dict[str, Column]) -> Column:
    return F.create_map(
        *[arg for name, value in columns.items() for arg in (F.lit(name), value)]
    )


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) for weekly forms against historical loans.

    Forms are deduplicated by ``form_id``, and invalid forms are included. By convention, a ``psi`` above
    0.25 indicates that the model needs retraining.
    """
    warehouse = Warehouse(spark, data_dir)
    baseline_df = historical_rows(warehouse)
    week_start = F.trunc(F.col("submitted_at").cast("date"), "week")
    forms_df = (
        warehouse.read("application_forms")
        .dropDuplicates(["form_id"])
        .withColumn("week_start", week_start)
    )
    drift_df = compute_psi(
        baseline_df,
        forms_df,
        FeatureTypes.of(baseline_df, get_features(AT_APPLICATION)),
        "week_start",
    )
    return drift_df.withColumnRenamed("n_rows", "n_forms")


@logged_job("model backtest")
def backtest_released_models(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Evaluate both released models on labelled loans, monthly and overall, and publish ``model_backtest``.

    ``lift`` is average precision divided by its no-skill baseline, the default rate. The ``*_gap`` columns
    are differences from the metrics saved with the bundle. Ranking metrics are null unless the period
    contains both classes.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    bundles = {
        name: load_bundle(warehouse, name, feature_set)
        for feature_set, name in RELEASED_BUNDLES.items()
    }
    scores_by_bundle = _create_map_column(
        {
            name: margin_to_probability(bundle.model.margin())
            for name, bundle in bundles.items()
        }
    )
    scored_df = (
        read_labelled_rows(warehouse, spread=True, also=["loan_date"])
        .withColumn("scores", scores_by_bundle)
        .select(LABEL, "loan_date", F.explode("scores").alias("bundle_name", "score"))
        .withColumn(
            "period",
            F.explode(F.array(F.date_format("loan_date", "yyyy-MM"), F.lit("all"))),
        )
    )

    def metric_gap(metric: str) -> Column:
        saved_by_bundle = _create_map_column(
            {name: F.lit(bundle.metrics[metric]) for name, bundle in bundles.items()}
        )
        return F.col(metric) - saved_by_bundle[F.col("bundle_name")]

    metrics_df = (
        ranking.compute_ranking_metrics(scored_df, ["bundle_name", "period"])
        .selectExpr(
            "bundle_name",
            "period",
            "n_cases AS n_loans",
            "mean_score",
            "default_rate AS base_rate",
            "roc_auc",
            "IF(roc_auc IS NULL, NULL, average_precision) AS pr_auc",
        )
        .withColumns(
            {
                "lift": F.try_divide("pr_auc", "base_rate"),
                **{f"{m}_gap": metric_gap(m) for m in REQUIRED_METRICS},
            }
        )
        .withColumn(
            "agrees", F.greatest(F.abs("roc_auc_gap"), F.abs("pr_auc_gap")) < AGREEMENT
        )
    )
    warehouse.publish({"model_backtest": metrics_df})
    return warehouse.read("model_backtest")


def fair_lending_audit(
    spark: SparkSession,
    data_dir: str,
    bundle: str = APPLICATION_BUNDLE,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compare model decisions by gender and marital status, using the largest non-null group as the reference.

    A bundle that uses either attribute is rejected. Other features can still cause disparities;
    ``gap_feature`` is the feature whose mean contribution differs most from the reference group's.
    """
    warehouse = Warehouse(spark, data_dir)
    model = load_bundle(warehouse, bundle, AT_APPLICATION).model
    features = list(model.encoder.positions_by_feature())
    approved = (
        score_to_decision(margin_to_probability(model.margin()), threshold) == APPROVE
    ).cast("int")
    protected_attributes = F.explode(
        _create_map_column({name: F.col(name) for name in PROTECTED_FEATURES})
    ).alias("attribute", "group_value")
    # Decimal sums are order-independent, so groups with equal contributions have a gap of exactly 0.
    mean_contributions = [
        F.avg(F.col("shares")[idx].cast("decimal(24,18)")).cast("double")
        for idx in range(len(features))
    ]
    group_stats_df = stage(
        read_labelled_rows(warehouse, spread=True)
        .withColumns({"approved": approved, "shares": model.feature_contributions()})
        .select("client_id", LABEL, "approved", "shares", protected_attributes)
        .groupBy("attribute", "group_value")
        .agg(
            F.count("*").alias("n_loans"),
            F.count_distinct("client_id").alias("n_clients"),
            F.avg(LABEL).alias("default_rate"),
            F.avg("approved").alias("approval_rate"),
            F.avg(F.when(F.col(LABEL) == 0, 1 - F.col("approved"))).alias(
                "false_reject_rate"
            ),
            F.array(*mean_contributions).alias("means"),
        )
    )
    largest_group = F.expr(
        "min_by(struct(group_value, approval_rate, means), struct(-n_loans, group_value))"
    )
    reference_df = (
        group_stats_df.filter("group_value IS NOT NULL")
        .groupBy("attribute")
        .agg(largest_group.alias("reference"))
    )

    is_reference = F.expr("(group_value = reference.group_value) IS TRUE")
    contribution_gaps = F.zip_with(
        "means",
        "reference.means",
        lambda group_mean, reference_mean: group_mean - reference_mean,
    )
    sortable_gaps = F.transform(
        contribution_gaps,
        lambda gap, idx: F.struct(-F.abs(gap), idx.alias("no"), gap.alias("gap")),
    )
    largest_gap = F.when(~is_reference, F.array_min(sortable_gaps))
    # The reference table has one row per attribute, so it is safe to broadcast.
    return group_stats_df.join(F.broadcast(reference_df), "attribute", "left").select(
        *group_stats_df.drop("means").columns,
        is_reference.alias("is_reference"),
        F.try_divide("approval_rate", "reference.approval_rate").alias("impact_ratio"),
        F.get(F.lit(features), largest_gap["no"]).alias("gap_feature"),
        largest_gap["gap"].alias("gap_contribution"),
    )
