"""Clean the raw applications: set outliers to null, then impute nulls with medians.

The order matters: an outlier such as an age of 144 must be removed before the median is computed.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.missing import nan_to_null
from riskloom.functions.rules import employment_exceeds_working_years
from riskloom.operators.ordering import quantile_weight, rank_distinct_values
from riskloom.operators.reshaping import unpivot_columns
from riskloom.schema import MAX_AGE
from riskloom.session import checkpoint, create_small_dataframe
from riskloom.sources.warehouse import Warehouse

AGE_COLUMN = "person_age"
EMP_LENGTH_COLUMN = "person_emp_length"
INT_RATE_COLUMN = "loan_int_rate"
IMPUTED_COLUMNS = (AGE_COLUMN, EMP_LENGTH_COLUMN, INT_RATE_COLUMN)

N_EXAMPLE_ROWS = 5
# The relative rank error of the approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 20_000


class InvariantError(ValueError):
    """Raised when cleaned rows still violate the customer table's constraints."""


def read_raw_applications(warehouse: Warehouse) -> DataFrame:
    return nan_to_null(warehouse.read("raw_applications"))


def cap_outliers(sheet: DataFrame) -> DataFrame:
    """Set invalid ages and employment lengths to null and flag them in ``age_capped`` and ``emp_capped``.

    Both checks use the original values. Employment length cannot be validated when the age is
    invalid, so it is set to null as well.
    """
    is_invalid_age = (F.col(AGE_COLUMN) > MAX_AGE).eqNullSafe(True)
    is_invalid_emp_length = employment_exceeds_working_years(
        AGE_COLUMN, EMP_LENGTH_COLUMN
    ) | (is_invalid_age & F.col(EMP_LENGTH_COLUMN).isNotNull())
    return sheet.withColumns(
        {
            AGE_COLUMN: F.when(~is_invalid_age, F.col(AGE_COLUMN)),
            EMP_LENGTH_COLUMN: F.when(~is_invalid_emp_length, F.col(EMP_LENGTH_COLUMN)),
            "age_capped": is_invalid_age,
            "emp_capped": is_invalid_emp_length,
        }
    )


def compute_exact_medians(capped: DataFrame) -> dict[str, float]:
    """Return the exact median of each imputed column, omitting all-null columns."""
    ranked = rank_distinct_values(
        unpivot_columns(capped, IMPUTED_COLUMNS, "double"), ["column_name"], "value"
    )
    middle_values = ranked.filter(quantile_weight(Fraction(1, 2)) > 0).groupBy(
        "column_name"
    )
    # Average as decimals: the midpoint of 10.99 and 11.00 is 10.995, which must round up when stored.
    return {
        name: float((Decimal(repr(lower)) + Decimal(repr(upper))) / 2)
        for name, lower, upper in middle_values.agg(
            F.min("value"), F.max("value")
        ).collect()
    }


def compute_approx_medians(capped: DataFrame) -> dict[str, float]:
    """Approximate :func:`compute_exact_medians` in a single pass, using a mergeable sketch instead of a sort."""
    medians = capped.agg(
        *[F.percentile_approx(name, 0.5, MEDIAN_ACCURACY) for name in IMPUTED_COLUMNS]
    ).first()
    return {
        name: median
        for name, median in zip(IMPUTED_COLUMNS, medians)
        if median is not None
    }


def impute_nulls(capped: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    return capped.withColumns(
        {name: F.coalesce(name, F.lit(median)) for name, median in medians.items()}
    )


def original(column: str) -> str:
    """Return the name of the column in which :func:`clean_applications` preserves the original value."""
    return f"original_{column}"


def clean_applications(sheet: DataFrame) -> DataFrame:
    """Set outliers to null, then impute nulls with exact medians."""
    capped = cap_outliers(
        sheet.withColumns({original(name): F.col(name) for name in IMPUTED_COLUMNS})
    )
    return impute_nulls(capped, compute_exact_medians(capped))


def clean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source rows with invalid ages and employment lengths set to null."""
    capped = cap_outliers(read_raw_applications(Warehouse(spark, data_dir)))
    return capped.select(
        "source_row",
        "client_id",
        AGE_COLUMN,
        EMP_LENGTH_COLUMN,
        "age_capped",
        "emp_capped",
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's age, employment length and interest rate, imputed with exact medians."""
    capped = cap_outliers(read_raw_applications(Warehouse(spark, data_dir)))
    medians = compute_exact_medians(capped)
    n_filled = sum((F.col(name).isNull().cast("int") for name in medians), F.lit(0))
    return impute_nulls(
        capped.select("source_row", *IMPUTED_COLUMNS, n_filled.alias("n_filled")),
        medians,
    )


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in very large inputs using approximate medians (rank error of at most 0.005%)."""
    capped = cap_outliers(read_raw_applications(Warehouse(spark, data_dir)))
    medians = compute_approx_medians(capped)
    flags = [
        (F.col(name).isNull() & F.lit(name in medians)).alias(flag)
        for name, flag in zip(
            IMPUTED_COLUMNS, ("age_filled", "emp_filled", "rate_filled")
        )
    ]
    return impute_nulls(capped.select("source_row", *IMPUTED_COLUMNS, *flags), medians)


def schema_invariants(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run pre-load validation, reporting missing ages and excessive employment lengths per cleaning stage.

    If ``strict`` is set, raise :class:`InvariantError` when violations remain after imputation.
    """
    applications = read_raw_applications(Warehouse(spark, data_dir))
    medians = compute_exact_medians(cap_outliers(applications))
    stages = {
        "raw": lambda sheet: sheet,
        "capped": cap_outliers,
        "imputed": lambda sheet: impute_nulls(sheet, medians),
    }
    invariants = {
        "age_missing": F.col(AGE_COLUMN).isNull(),
        "emp_over_age": employment_exceeds_working_years(AGE_COLUMN, EMP_LENGTH_COLUMN),
    }

    checks = []
    for stage, transform in stages.items():
        applications = transform(applications).withColumns(
            {f"{stage}_{name}": is_violated for name, is_violated in invariants.items()}
        )
        checks += [
            {"column_name": f"{stage}_{name}", "stage": stage, "invariant": name}
            for name in invariants
        ]
    violations = unpivot_columns(
        applications,
        [check["column_name"] for check in checks],
        "boolean",
        keep=["source_row"],
    )
    violations = violations.filter("value")

    # Spark applies the row number limit within each task, before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy("source_row")
    )
    examples = (
        violations.withColumn("place", row_number)
        .filter(F.col("place") <= N_EXAMPLE_ROWS)
        .groupBy("column_name")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list("source_row")).cast("array<string>"), ","
            ).alias("first_rows")
        )
    )
    violation_summary = (
        violations.groupBy("column_name")
        .agg(F.count("*").alias("n_violations"))
        .join(examples, "column_name")
    )
    report = (
        create_small_dataframe(
            spark, checks, "column_name string, stage string, invariant string"
        )
        .join(violation_summary, "column_name", "left")
        .fillna({"n_violations": 0, "first_rows": ""})
        .drop("column_name")
    )
    if strict:
        report = checkpoint(report)
        if failed_checks := report.filter(
            "stage = 'imputed' AND n_violations > 0"
        ).collect():
            raise InvariantError(
                "; ".join(
                    f"{row.invariant}: {row.n_violations} rows, starting with {row.first_rows}"
                    for row in failed_checks
                )
            )
    return report
