"""Compare the output of every job that can be expressed in SQL with its reference query."""

import pytest

from riskloom.plans import (
    adhoc,
    adhoc_sql,
    appending,
    appending_sql,
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    ingest,
    ingest_sql,
    leakage,
    leakage_sql,
    monitoring,
    monitoring_sql,
    policy,
    policy_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    sampling,
    sampling_sql,
    views,
    views_sql,
)
from riskloom.streaming import feed, feed_sql, forms, forms_sql
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    cleaning.clean_outliers: cleaning_sql.CLEAN_OUTLIERS,
    cleaning.impute_median: cleaning_sql.IMPUTE_MEDIAN,
    cleaning.schema_invariants: cleaning_sql.SCHEMA_INVARIANTS,
    ingest.ingest_audit: ingest_sql.INGEST_AUDIT,
    ingest.ingest_by_day: ingest_sql.INGEST_BY_DAY,
    sampling.sampling_baseline: sampling_sql.SAMPLING_BASELINE,
    views.ml_features: views_sql.ML_FEATURES,
    views.dashboard_aggregates: views_sql.DASHBOARD_AGGREGATES,
    dashboard.grade_summary: dashboard_sql.GRADE_SUMMARY,
    dashboard.country_summary: dashboard_sql.COUNTRY_SUMMARY,
    dashboard.geo_summary: dashboard_sql.GEO_SUMMARY,
    dashboard.monthly_disbursement: dashboard_sql.MONTHLY_DISBURSEMENT,
    dashboard.partial_months: dashboard_sql.PARTIAL_MONTHS,
    dashboard.portfolio_dashboard: dashboard_sql.PORTFOLIO_DASHBOARD,
    adhoc.adhoc_dashboard_query: adhoc_sql.RISK_BY_INTENT,
    quality.check_violations: quality_sql.CHECK_VIOLATIONS,
    quality.column_violations: quality_sql.COLUMN_VIOLATIONS,
    quality.unique_violations: quality_sql.UNIQUE_VIOLATIONS,
    quality.fk_violations: quality_sql.FK_VIOLATIONS,
    quality.outlier_recheck: quality_sql.OUTLIER_RECHECK,
    quality.view_consistency: quality_sql.VIEW_CONSISTENCY,
    quality.validate_bundles: quality_sql.VALIDATE_BUNDLES,
    profiling.null_profile: profiling_sql.NULL_PROFILE,
    profiling.missing_rate_by_group: profiling_sql.MISSING_RATE_BY_GROUP,
    profiling.impute_histogram: profiling_sql.IMPUTE_HISTOGRAM,
    profiling.redundancy_scan: profiling_sql.REDUNDANCY_SCAN,
    profiling.value_distribution: profiling_sql.VALUE_DISTRIBUTION,
    profiling.numeric_profile: profiling_sql.NUMERIC_PROFILE,
    profiling.rate_box_stats: profiling_sql.RATE_BOX_STATS,
    profiling.income_tail_check: profiling_sql.INCOME_TAIL_CHECK,
    profiling.block_rates: profiling_sql.BLOCK_RATES,
    leakage.separation_scan: leakage_sql.SEPARATION_SCAN,
    leakage.variance_ratio_scan: leakage_sql.VARIANCE_RATIO_SCAN,
    leakage.single_feature_auc: leakage_sql.SINGLE_FEATURE_AUC,
    leakage.leakage_audit: leakage_sql.LEAKAGE_AUDIT,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.standardize_features: preparation_sql.STANDARDIZE_FEATURES,
    preparation.one_hot_features: preparation_sql.ONE_HOT_FEATURES,
    feed.monthly_disbursement_stream: feed_sql.MONTHLY_TOTALS,
    feed.ingest_monitor_stream: feed_sql.FEED_BY_DAY,
    forms.score_applications_stream: forms_sql.STREAMED_DECISIONS,
    ingest.daily_ingest: ingest_sql.MERGED_LOANS,
    appending.append_source_sheet: appending_sql.APPENDED_PORTFOLIO,
    monitoring.application_drift: monitoring_sql.APPLICATION_DRIFT,
    monitoring.backtest_released_models: monitoring_sql.RELEASED_MODEL_METRICS,
    policy.roll_out_threshold: policy_sql.ROLLED_OUT_DECISIONS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, small_book, job):
    assert_matches_sql(job(spark, small_book), small_book, SQL_BY_JOB[job])


@parametrize_jobs
@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_edge_cases_with_cluster_settings(spark, odd_book, job):
    assert_matches_sql(job(spark, odd_book), odd_book, SQL_BY_JOB[job])
