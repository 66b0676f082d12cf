"""Credit policy jobs for a released model: decision threshold rollout and expected loss on pending loans."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features import AT_APPLICATION, LABEL
from riskloom.functions.lending import (
    OPERATING_THRESHOLD,
    score_to_decision,
    margin_to_probability,
)
from riskloom.ml.bundles import APPLICATION_BUNDLE, build_bundle_tables, load_bundle
from riskloom.operators.cutoffs import cheapest_policy_cutoff
from riskloom.plans.backtests import model_cases
from riskloom.plans.scoring import check_forms, decide_forms, decide_loans
from riskloom.plans.views import read_labelled_rows, join_borrower, join_country
from riskloom.session import logged_job, create_small_dataframe, stage
from riskloom.sources.warehouse import Warehouse


@logged_job("cutoff roll-out")
def roll_out_threshold(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    bundle: str = APPLICATION_BUNDLE,
) -> DataFrame:
    """Save a bundle with its minimum-cost threshold and report the effect on pending forms and loans.

    The threshold is selected on out-of-sample labelled loans, falling back to the operating threshold if
    there are none. The new decisions are published as ``rolled_out_decisions``, alongside those at the
    operating threshold. Later scoring jobs use the new threshold when given ``saved_threshold``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    released_bundle = load_bundle(warehouse, bundle, AT_APPLICATION)
    scored_df = model_cases(
        released_bundle.require_unseen(read_labelled_rows(warehouse, spread=True)),
        released_bundle.model,
        bundle,
    )
    new_threshold = cheapest_policy_cutoff(scored_df) or OPERATING_THRESHOLD
    warehouse.publish(
        build_bundle_tables(
            warehouse, [replace(released_bundle, threshold=new_threshold)]
        )
    )

    saved_bundle = load_bundle(warehouse, bundle, AT_APPLICATION)
    forms_df = decide_forms(
        check_forms(warehouse.read("application_forms")),
        saved_bundle.model,
        saved_bundle.threshold,
    )
    forms_df = forms_df.selectExpr(
        "'form' AS case_kind", "form_id AS case_id", "decision", "score"
    )
    pending_df = warehouse.read("loans").filter(F.col(LABEL).isNull())
    loans_df = decide_loans(
        warehouse,
        pending_df,
        saved_bundle.model,
        saved_bundle.threshold,
        ["'loan' AS case_kind", "loan_id AS case_id"],
    )
    decisions_df = forms_df.unionByName(loans_df).select(
        "case_kind",
        "case_id",
        "score",
        F.lit(saved_bundle.threshold).alias("threshold"),
        "decision",
        F.coalesce(
            score_to_decision(F.col("score"), OPERATING_THRESHOLD), "decision"
        ).alias("prior_decision"),
    )
    warehouse.publish({"rolled_out_decisions": decisions_df})
    return warehouse.read("rolled_out_decisions")


@logged_job("expected loss")
def pending_expected_loss(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    bundle: str = APPLICATION_BUNDLE,
) -> DataFrame:
    """Estimate each pending loan's probability of default, expected loss and expected simple interest.

    Class-weighted scores overstate risk, so they are calibrated to observed default rates using isotonic
    regression on out-of-sample labelled loans. If there are no such loans, the estimates are null.
    Publishes the calibration breakpoints as ``score_calibration`` and the loans as ``priced_loans``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    released_bundle = load_bundle(warehouse, bundle, AT_APPLICATION)
    score = margin_to_probability(released_bundle.model.margin())
    out_of_sample_df = released_bundle.require_unseen(
        read_labelled_rows(warehouse, spread=True)
    ).withColumn("score", score)
    default_rates_df = stage(
        out_of_sample_df.groupBy("score").agg(
            F.avg(LABEL).alias("label"), F.count("*").alias("weight")
        )
    )

    pending_df = join_country(
        warehouse,
        join_borrower(warehouse, warehouse.read("loans").filter(F.col(LABEL).isNull())),
    )
    pending_df = pending_df.withColumn("score", score)
    if default_rates_df.isEmpty():
        breakpoints = []
        calibrated_df = pending_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        calibrator = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
            default_rates_df
        )
        points = zip(
            calibrator.boundaries.toArray().tolist(),
            calibrator.predictions.toArray().tolist(),
        )
        breakpoints = [{"score": x, "default_probability": y} for x, y in points]
        calibrated_df = calibrator.transform(pending_df)

    interest_expr = "double(loan_amnt) * coalesce(double(loan_int_rate) / 100 * loan_term_months / 12, 0)"
    priced_df = calibrated_df.selectExpr(
        "loan_id",
        "score",
        "prediction AS default_probability",
        "prediction * double(loan_amnt) AS expected_loss",
        f"(1 - prediction) * {interest_expr} AS expected_interest",
    )
    calibration_df = create_small_dataframe(
        spark, breakpoints, "score double, default_probability double"
    )
    warehouse.publish({"score_calibration": calibration_df, "priced_loans": priced_df})
    return warehouse.read("priced_loans")
