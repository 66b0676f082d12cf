"""Target leakage detection: three scans, each covering all features of the applicable type.

Features are inferred from the training view's schema, so new columns are scanned automatically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.features import EXCLUDED_FEATURES, FeatureTypes
from riskloom.operators.reshaping import union_all
from riskloom.operators.scans import (
    compute_feature_aucs,
    compute_label_separation,
    compute_variance_ratios,
)
from riskloom.plans.views import historical_rows, read_labelled_rows
from riskloom.session import logged_job, create_small_dataframe, stage
from riskloom.sources.warehouse import Warehouse

N_SUSPICIOUS_PAIRS = 10


def _flag_suspicious_pairs(rows: DataFrame) -> DataFrame:
    # An unpartitioned window is safe here because there is only one row per feature pair.
    ratio_window = Window.orderBy(
        F.asc_nulls_last("variance_ratio"), "categorical_feature", "numeric_feature"
    )
    is_suspicious = F.col("variance_ratio").isNotNull() & (
        F.row_number().over(ratio_window) <= N_SUSPICIOUS_PAIRS
    )
    return compute_variance_ratios(rows, FeatureTypes.of(rows)).withColumn(
        "in_top_ten", is_suspicious
    )


def _compute_separation_strength(rows: DataFrame) -> DataFrame:
    aucs = compute_feature_aucs(rows, FeatureTypes.of(rows).numeric).filter(
        "n_distinct > 1 AND auc IS NOT NULL"
    )
    return aucs.selectExpr(
        "feature", "n_rows", "auc", "abs(auc - 0.5D) AS separation_strength"
    )


def separation_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread in default rate across each categorical feature's values, in percentage points."""
    rows = read_labelled_rows(Warehouse(spark, data_dir))
    return compute_label_separation(rows, FeatureTypes.of(rows).categorical)


def variance_ratio_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance ratio of each categorical/numeric feature pair, flagging the ten lowest.

    A low ratio means that the categorical feature nearly determines the numeric one.
    """
    return _flag_suspicious_pairs(historical_rows(Warehouse(spark, data_dir)))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's univariate AUC. Near 0.5 indicates noise; near 0 or 1 indicates leakage."""
    return _compute_separation_strength(
        read_labelled_rows(Warehouse(spark, data_dir), country=False)
    )


@logged_job("leakage audit")
def leakage_audit(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish all three scans of the labelled loans and return each feature's metrics and feature set membership."""
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    rows = stage(read_labelled_rows(warehouse, spread=True).drop("client_id"))
    feature_types = FeatureTypes.of(rows)
    warehouse.publish(
        {
            "separation_scan": compute_label_separation(
                rows, feature_types.categorical
            ),
            "variance_ratio_scan": _flag_suspicious_pairs(rows),
            "single_feature_auc": _compute_separation_strength(rows),
        }
    )

    pair_ratios = warehouse.read("variance_ratio_scan")
    feature_ratios = union_all(
        pair_ratios.selectExpr(f"{feature_type}_feature AS feature", "variance_ratio")
        for feature_type in vars(feature_types)
    )
    feature_records = [
        {"feature": name, "kind": feature_type}
        for feature_type, names in vars(feature_types).items()
        for name in names
    ]
    return (
        create_small_dataframe(spark, feature_records, "feature string, kind string")
        .join(
            warehouse.read("separation_scan").select("feature", "spread_pp"),
            "feature",
            "left",
        )
        .join(
            warehouse.read("single_feature_auc").select("feature", "auc"),
            "feature",
            "left",
        )
        .join(
            feature_ratios.groupBy("feature").agg(
                F.min("variance_ratio").alias("lowest_variance_ratio")
            ),
            "feature",
            "left",
        )
        .withColumns(
            {
                f"in_{name}": ~F.col("feature").isin(*excluded)
                for name, excluded in EXCLUDED_FEATURES.items()
            }
        )
    )
