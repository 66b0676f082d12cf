"""Data quality checks for constraints that a database would enforce but file-based tables cannot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features import FEATURE_SETS, LABEL, get_features
from riskloom.functions.lending import is_historical
from riskloom.functions.rules import (
    violates_check,
    employment_exceeds_working_years,
    is_missing_required,
    concat_matching_names,
    exceeds_max_length,
)
from riskloom.ml.bundles import REQUIRED_METRICS
from riskloom.operators.counting import count_keys
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.reshaping import union_all
from riskloom.plans.views import (
    GRADE_DEFAULT_RATE_COLUMN,
    historical_rows,
    read_labelled_rows,
    join_borrower,
    with_reporting_columns,
)
from riskloom.schema import TABLE_SCHEMAS, MAX_AGE, CITY_NATURAL_KEY
from riskloom.session import map_concurrently
from riskloom.sources.warehouse import Warehouse

# Unique keys of the warehouse tables and of the input tables that are loaded into them.
UNIQUE_KEYS = (
    ("cities", ("city_id",)),
    ("cities", CITY_NATURAL_KEY),
    ("customers", ("client_id",)),
    ("credit_bureau", ("client_id",)),
    ("loans", ("loan_id",)),
    ("loans", ("application_ref",)),
    ("raw_applications", ("client_id",)),
    ("daily_applications", ("client_id", "application_date")),
)

# (child table, key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("customers", "city_id", "cities"),
    ("credit_bureau", "client_id", "customers"),
    ("loans", "client_id", "customers"),
    ("daily_applications", "client_id", "customers"),
)


def _count_violations(
    warehouse: Warehouse, table: str, rules: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count violations in a single table scan, returning one row per ``(column, rule)``."""
    rule_counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("n_rows"),
            F.count_if(is_violation).alias("n_violations"),
        )
        for (column, rule), is_violation in rules.items()
    ]
    counts_df = warehouse.read(table).agg(F.array(*rule_counts).alias("findings"))
    return counts_df.select(F.lit(table).alias("table_name"), F.inline("findings"))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each CHECK constraint in the schema. Null values pass."""
    warehouse = Warehouse(spark, data_dir)
    checks_by_table = {
        table: {
            (name, "check"): violates_check(field)
            for name, field in fields.items()
            if field.check
        }
        for table, fields in TABLE_SCHEMAS.items()
    }
    violation_dfs = (
        _count_violations(warehouse, table, rules)
        for table, rules in checks_by_table.items()
        if rules
    )
    return union_all(violation_dfs).drop("rule_name")


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each column's ``not_null`` and ``max_length`` constraints."""
    warehouse = Warehouse(spark, data_dir)
    violation_dfs = []
    for table, fields in TABLE_SCHEMAS.items():
        rules = {
            (name, "not_null"): is_missing_required(field)
            for name, field in fields.items()
            if field.required
        }
        rules |= {
            (name, "max_length"): exceeds_max_length(field)
            for name, field in fields.items()
            if field.max_length
        }
        violation_dfs.append(_count_violations(warehouse, table, rules))
    return union_all(violation_dfs)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in the warehouse tables and their input tables."""
    warehouse = Warehouse(spark, data_dir)

    def find_duplicate_keys(table: str, key_columns: tuple[str, ...]) -> DataFrame:
        counts_df = count_keys(
            warehouse.read(table).select(*key_columns).dropna(), "n_rows"
        )
        return counts_df.filter("n_rows > 1").select(
            F.lit(table).alias("table_name"),
            F.lit("|".join(key_columns)).alias("key_name"),
            F.concat_ws(
                "|", *[F.col(column).cast("string") for column in key_columns]
            ).alias("key_value"),
            "n_rows",
        )

    return union_all(
        map_concurrently(
            spark, lambda unique_key: find_duplicate_keys(*unique_key), UNIQUE_KEYS
        )
    )


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that reference a missing city or client. Null keys are ignored."""
    warehouse = Warehouse(spark, data_dir)

    def find_orphan_keys(table: str, column: str, parent_table: str) -> DataFrame:
        # Aggregate before the anti join so that each distinct key is looked up only once.
        counts_df = (
            warehouse.read(table)
            .select(column)
            .dropna()
            .groupBy(column)
            .agg(F.count("*").alias("n_rows"))
        )
        return counts_df.join(
            broadcast_if_small(warehouse.read(parent_table).select(column)),
            column,
            "left_anti",
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
            "n_rows",
        )

    return union_all(find_orphan_keys(*foreign_key) for foreign_key in FOREIGN_KEYS)


def outlier_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the training view for out-of-range ages and employment lengths."""
    return historical_rows(Warehouse(spark, data_dir), country=False).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("age") > MAX_AGE).alias("n_age_over_100"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.count_if(employment_exceeds_working_years()).alias("n_emp_over_age"),
    )


def view_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the views with the loans table per grade: rows dropped by joins, and view vs. recomputed default rates."""
    warehouse = Warehouse(spark, data_dir)
    loans_df = join_borrower(
        warehouse, warehouse.read("loans").filter(is_historical()), how="left"
    )
    in_view = F.col("has_customer") & F.col("has_bureau")
    table_stats_df = loans_df.groupBy("loan_grade").agg(
        F.count("*").alias("n_historical"),
        F.count_if(~F.col("has_customer")).alias("n_no_customer"),
        F.count_if(F.col("has_customer") & ~F.col("has_bureau")).alias("n_no_bureau"),
        F.avg(F.when(in_view, F.col(LABEL))).alias("direct_rate"),
        F.avg(LABEL).alias("table_rate"),
    )
    view_stats_df = (
        with_reporting_columns(
            historical_rows(warehouse, country=False), [GRADE_DEFAULT_RATE_COLUMN]
        )
        .groupBy(F.col("loan_grade").alias("view_grade"))
        .agg(
            F.count("*").alias("n_in_view"),
            F.max(GRADE_DEFAULT_RATE_COLUMN).alias("view_rate"),
        )
    )
    comparison_df = table_stats_df.join(
        view_stats_df, F.col("loan_grade").eqNullSafe(F.col("view_grade")), "left"
    )
    count_columns = ("n_historical", "n_no_customer", "n_no_bureau", "n_in_view")
    return comparison_df.fillna({"n_in_view": 0}).select(
        "loan_grade", *count_columns, "view_rate", "direct_rate", "table_rate"
    )


def validate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model bundle for missing components, an outdated feature list and row count changes since training."""
    warehouse = Warehouse(spark, data_dir)
    bundles_df = warehouse.read("model_bundles")
    for table in ("model_nodes", "model_inputs"):
        counts_df = (
            warehouse.read(table).groupBy("bundle_name").agg(F.count("*").alias(table))
        )
        bundles_df = bundles_df.join(counts_df, "bundle_name", "left")

    missing_conditions = {
        "model": "model_nodes IS NULL",
        "preprocessor": "model_inputs IS NULL",
        "feature_names": "(array_size(feature_names) > 0) IS NOT TRUE",
        "trained_at": "trained_at IS NULL",
        "metrics": " OR ".join(
            f"nanvl(metrics.{name}, NULL) IS NULL" for name in REQUIRED_METRICS
        ),
        "trained_on_n_rows": "(trained_on_n_rows > 0) IS NOT TRUE",
    }
    problems = concat_matching_names(
        {
            component: F.expr(condition)
            for component, condition in missing_conditions.items()
        }
    )
    expected_features = [
        F.when(F.col("feature_set") == name, F.lit(list(get_features(name))))
        for name in FEATURE_SETS
    ]
    live_row_count = F.lit(read_labelled_rows(warehouse, country=False).count()).cast(
        "bigint"
    )
    return bundles_df.select(
        "bundle_name",
        problems.alias("problems"),
        (problems == "").alias("is_valid"),
        (F.col("feature_names") == F.coalesce(*expected_features))
        .eqNullSafe(True)
        .alias("features_match"),
        live_row_count.alias("live_rows"),
        (live_row_count - F.col("trained_on_n_rows")).alias("row_gap"),
    )
