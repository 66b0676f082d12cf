"""Data profiling for the raw source and training view: missing values, distributions, outliers and drift."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.features import LABEL, FeatureTypes
from riskloom.ml.splits import assign_load_order_blocks
from riskloom.operators.ordering import (
    quantile,
    quantile_weight,
    quantile_position,
    rank_distinct_values,
    with_running_totals,
)
from riskloom.operators.reshaping import unpivot_columns, with_column_share
from riskloom.operators.scans import compute_pairwise_similarity
from riskloom.plans.cleaning import (
    EMP_LENGTH_COLUMN,
    INT_RATE_COLUMN,
    clean_applications,
    original,
    read_raw_applications,
)
from riskloom.plans.views import historical_rows, read_labelled_rows
from riskloom.schema import RAW_COLUMN_TYPES
from riskloom.session import create_small_dataframe, repartition_for_parallelism
from riskloom.sources.warehouse import Warehouse

# Maps each column with missing values to a grouping column that might explain them.
MISSING_RATE_GROUP_COLUMNS = {
    INT_RATE_COLUMN: "loan_grade",
    EMP_LENGTH_COLUMN: "employment_type",
}

PROFILE_QUANTILES = {
    "p50": Fraction(1, 2),
    "p99": Fraction(99, 100),
    "p999": Fraction(999, 1000),
}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

HIGH_INCOME_THRESHOLD = 1_000_000


def _count_missing_values(rows: DataFrame, dataset: str) -> DataFrame:
    null_count_args = ", ".join(
        f"'{name}', count(*) - count({name})" for name in rows.columns
    )
    return (
        rows.selectExpr("count(*) AS n_rows", f"map({null_count_args}) AS gaps")
        .selectExpr("n_rows", "explode(gaps) AS (column_name, n_missing)")
        .filter("n_missing > 0")
        .select(F.lit(dataset).alias("dataset"), "column_name", "n_rows", "n_missing")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for columns with missing values in the raw ``source`` and training ``features``."""
    warehouse = Warehouse(spark, data_dir)
    source_nulls_df = _count_missing_values(
        read_raw_applications(warehouse).select(*RAW_COLUMN_TYPES), "source"
    )
    return source_nulls_df.unionByName(
        _count_missing_values(historical_rows(warehouse), "features")
    )


def missing_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source null rates by group. If they vary by group, global median imputation is a poor fit."""
    stack_args = ", ".join(
        f"'{column}', '{group}', {group}, {column} IS NULL"
        for column, group in MISSING_RATE_GROUP_COLUMNS.items()
    )
    return (
        read_raw_applications(Warehouse(spark, data_dir))
        .selectExpr(
            f"stack({len(MISSING_RATE_GROUP_COLUMNS)}, {stack_args}) AS (column_name, group_column, group_value, is_missing)"
        )
        .filter("group_value IS NOT NULL")
        .groupBy("column_name", "group_column", "group_value")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_missing").alias("n_missing"))
        .withColumn("pct_missing", F.expr("100 * n_missing / n_rows"))
    )


def impute_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unit-width histograms of interest rate and employment length before and after cleaning and imputation."""
    stack_rows = [
        f"'{column}', '{stage}', {value_expr}"
        for column in (INT_RATE_COLUMN, EMP_LENGTH_COLUMN)
        for stage, value_expr in (("before", original(column)), ("after", column))
    ]
    # Avoid floor(): it returns a bigint, which an extreme source value would overflow.
    bin_start = F.expr("rint(value) - IF(rint(value) > value, 1, 0)")
    counts_df = (
        clean_applications(read_raw_applications(Warehouse(spark, data_dir)))
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, stage, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", "stage", bin_start.alias("bin_start"))
        .agg(F.count("*").alias("n_rows"))
    )
    return with_column_share(counts_df, "n_rows", "density", per=["stage"])


def redundancy_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlation and mean absolute difference to find redundant numeric source columns."""
    excluded_columns = (LABEL, "city_latitude", "city_longitude")
    numeric_columns = [
        name
        for name, dtype in RAW_COLUMN_TYPES.items()
        if dtype != "string" and name not in excluded_columns
    ]
    return compute_pairwise_similarity(
        repartition_for_parallelism(
            read_raw_applications(Warehouse(spark, data_dir)), "source_row"
        ),
        numeric_columns,
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and default percentage for each value of the label and categorical features."""
    loans_df = historical_rows(Warehouse(spark, data_dir))
    counts_df = (
        unpivot_columns(
            loans_df,
            [LABEL, *FeatureTypes.of(loans_df).categorical],
            "string",
            keep=[LABEL],
        )
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"), (100 * F.avg(LABEL)).alias("default_pct"))
    )
    return with_column_share(counts_df, "n_rows", "share").selectExpr(
        "column_name",
        "value AS category",
        "n_rows",
        "100 * share AS pct_rows",
        "default_pct",
    )


def _build_feature_profiles(
    features: tuple[str, ...], profiles_df: DataFrame
) -> DataFrame:
    """Return one profile row per feature, including features with no non-null values."""
    feature_names_df = create_small_dataframe(
        profiles_df.sparkSession,
        [{"feature": name} for name in features],
        "feature string",
    )
    return (
        feature_names_df.join(
            F.broadcast(profiles_df.withColumnRenamed("column_name", "feature")),
            "feature",
            "left",
        )
        .fillna({"n_values": 0, "n_distinct": 0})
        .select(
            "feature",
            "n_values",
            "n_distinct",
            "min_value",
            *PROFILE_QUANTILES,
            "max_value",
        )
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact range, median, tail quantiles and distinct count of each numeric feature."""
    loans_df = historical_rows(Warehouse(spark, data_dir), country=False)
    numeric_features = FeatureTypes.of(loans_df).numeric
    ranked_df = rank_distinct_values(
        unpivot_columns(loans_df, numeric_features, "double"), ["column_name"], "value"
    )
    profiles_df = ranked_df.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        F.count("*").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *[quantile("value", p).alias(name) for name, p in PROFILE_QUANTILES.items()],
    )
    return _build_feature_profiles(numeric_features, profiles_df)


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the numeric profile in one pass with mergeable sketches, without shuffling raw values."""
    loans_df = historical_rows(Warehouse(spark, data_dir), country=False)
    numeric_features = FeatureTypes.of(loans_df).numeric
    probabilities = [float(p) for p in PROFILE_QUANTILES.values()]
    profiles_df = (
        unpivot_columns(loans_df, numeric_features, "double")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("value"), SKETCH_BITS)
            ).alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(PROFILE_QUANTILES)
            }
        )
    )
    return _build_feature_profiles(numeric_features, profiles_df)


def rate_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the interest rate by grade: quartiles, whiskers and outlier count."""
    loans_df = historical_rows(Warehouse(spark, data_dir), country=False)
    grouped_rates = (
        loans_df.select("loan_grade", F.col(INT_RATE_COLUMN).alias("rate"))
        .dropna()
        .groupBy("loan_grade", "rate")
    )
    # Window partitions are bounded: one row per distinct rate, and decimal(5,2) has fewer than 200,000 values.
    grade_window = Window.partitionBy("loan_grade")
    ranked_df = grouped_rates.agg(F.count("*").alias("n")).withColumns(
        {
            "n_cum": F.sum("n").over(grade_window.orderBy("rate")),
            "n_total": F.sum("n").over(grade_window),
        }
    )

    def exact_quantile(p: Fraction) -> Column:
        weighted_rate = F.col("rate") * quantile_weight(p).cast("decimal(1)")
        return (F.sum(weighted_rate).over(grade_window) / p.denominator).cast(
            "decimal(9,4)"
        )

    quartiles = {
        "q1": exact_quantile(Fraction(1, 4)),
        "median_rate": exact_quantile(Fraction(1, 2)),
        "q3": exact_quantile(Fraction(3, 4)),
    }
    is_inlier = F.expr("rate BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)")
    return (
        ranked_df.withColumns(quartiles)
        .groupBy("loan_grade")
        .agg(
            F.sum("n").alias("n_loans"),
            F.min(F.when(is_inlier, F.col("rate")))
            .cast("double")
            .alias("lower_whisker"),
            *[F.max(name).cast("double").alias(name) for name in quartiles],
            F.max(F.when(is_inlier, F.col("rate")))
            .cast("double")
            .alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def income_tail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity-check very high incomes: they should have a lower default rate and match ``loan_percent_income``."""
    ratio_gap = F.abs(
        F.try_divide(F.col("loan_amnt").cast("double"), "income")
        - F.col("loan_percent_income")
    )
    income_stats_df = (
        historical_rows(Warehouse(spark, data_dir), country=False)
        .groupBy("income")
        .agg(
            F.count("*").alias("n"),
            F.sum(LABEL).alias("status_sum"),
            F.count(LABEL).alias("n_statuses"),
            F.max(ratio_gap).alias("gap"),
        )
    )
    # An income exceeds the percentile if and only if all of its rows rank after the percentile's position.
    in_tail = F.expr("n_cum - n") > quantile_position(Fraction(99, 100))
    segment_conditions = {
        "all": F.lit(True),
        "top_percent": in_tail,
        "rest": ~in_tail,
        "over_million": F.col("income") > HIGH_INCOME_THRESHOLD,
    }

    def summarize_segment(segment: str, condition: Column) -> Column:
        masked_columns = {
            name: F.when(condition, F.col(name)) for name in income_stats_df.columns
        }
        return F.struct(
            F.lit(segment).alias("segment"),
            F.coalesce(F.sum(masked_columns["n"]), F.lit(0)).alias("n_loans"),
            F.min(masked_columns["income"]).alias("min_income"),
            F.max(masked_columns["income"]).alias("max_income"),
            F.try_divide(
                F.sum(masked_columns["status_sum"]), F.sum(masked_columns["n_statuses"])
            ).alias("default_rate"),
            F.max(masked_columns["gap"]).alias("max_ratio_gap"),
        )

    summaries = F.array(
        *[
            summarize_segment(segment, condition)
            for segment, condition in segment_conditions.items()
        ]
    )
    return (
        with_running_totals(income_stats_df, [], "income", ["n"])
        .agg(summaries.alias("segments"))
        .select(F.inline("segments"))
    )


def block_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for five contiguous blocks in load order. If it drifts, folds must be shuffled."""
    labels_df = read_labelled_rows(Warehouse(spark, data_dir), country=False).select(
        "loan_id", LABEL
    )
    return (
        assign_load_order_blocks(labels_df, "block_no")
        .groupBy("block_no")
        .agg(
            F.count("*").alias("n_loans"),
            F.min("loan_id").alias("first_loan_id"),
            F.max("loan_id").alias("last_loan_id"),
            F.avg(LABEL).alias("default_rate"),
        )
    )
