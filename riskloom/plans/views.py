"""Training and reporting views over the loan book.

The views are separate to prevent target leakage. The reporting view includes the default rate per
loan grade, which is an average of the label and must never be used as a model feature.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.features import LABEL, VIEW_COLUMNS
from riskloom.functions.lending import is_labelled
from riskloom.functions.statistics import mean
from riskloom.operators.joins import join_on, join_lookup_tables, prefilter_by_keys
from riskloom.schema import TABLE_SCHEMAS
from riskloom.session import stage, repartition_for_parallelism
from riskloom.sources.loan_table import read_historical_loans
from riskloom.sources.warehouse import Warehouse

TRAINING_VIEW = "ml_features"
REPORTING_VIEW = "dashboard_aggregates"

AVG_AMOUNT_COLUMN = "avg_loan_amnt_by_age_bucket"
GRADE_DEFAULT_RATE_COLUMN = "default_rate_by_grade"
UTILIZATION_RANK_COLUMN = "util_rank_in_country"
_REPORTING_KEYS = {
    AVG_AMOUNT_COLUMN: ["age_decade"],
    GRADE_DEFAULT_RATE_COLUMN: ["loan_grade"],
    UTILIZATION_RANK_COLUMN: ["country", "credit_utilization_ratio"],
}
REPORTING_COLUMNS = tuple(_REPORTING_KEYS)


def join_borrower(
    book: Warehouse, loans: DataFrame, how: str = "inner", row_id: str = "loan_id"
) -> DataFrame:
    """Join the customer and credit bureau columns, adding ``has_customer`` and ``has_bureau`` match flags."""
    customers_df = (
        book.read("customers")
        .drop("created_at")
        .withColumn("has_customer", F.lit(True))
    )
    bureau_df = book.read("credit_bureau").withColumn("has_bureau", F.lit(True))
    customers_df, bureau_df = (
        prefilter_by_keys(df, loans.select("client_id"))
        for df in (customers_df, bureau_df)
    )
    joined_df = join_lookup_tables(
        loans, customers_df, bureau_df, on=["client_id"], row_id=row_id, how=how
    )
    return joined_df.fillna(False, ["has_customer", "has_bureau"])


def join_country(
    book: Warehouse, borrowers_df: DataFrame, row_id: str = "loan_id"
) -> DataFrame:
    """Left join the country of the customer's city. It is null if the city is unknown."""
    cities_df = book.read("cities").select("city_id", "country")
    return join_lookup_tables(
        borrowers_df, cities_df, on=["city_id"], row_id=row_id, how="left"
    )


def historical_rows(
    book: Warehouse,
    country: bool = True,
    spread: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the training view rows: historical loans with both a customer and a credit bureau record.

    ``country=False`` skips the join with ``cities``. ``spread`` repartitions if needed for expensive per-row work.
    ``also`` lists extra table columns to select in addition to the view's columns.
    """
    loans = read_historical_loans(book)
    joined_df = join_borrower(
        book, repartition_for_parallelism(loans, "loan_id") if spread else loans
    )
    if country:
        return join_country(book, joined_df).select(*VIEW_COLUMNS, *also)
    return joined_df.select(
        *[column for column in VIEW_COLUMNS if column != "country"], *also
    )


def read_labelled_rows(
    book: Warehouse,
    country: bool = True,
    spread: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the training view rows that have a valid label."""
    return historical_rows(book, country, spread, also).filter(is_labelled())


def with_reporting_columns(
    rows: DataFrame, columns: Sequence[str] = REPORTING_COLUMNS, lazy: bool = False
) -> DataFrame:
    """Add the reporting view's aggregate columns to training view rows.

    Window functions would shuffle all loans into a few partitions, one per decade, grade or country.
    Instead, the aggregates are computed in one pass with grouping sets, materialized and joined back.
    With ``lazy=True`` nothing is materialized, and each action on the result recomputes them.
    """
    rows = rows.withColumn("age_decade", F.expr("age DIV 10"))
    grouping_sets = [_REPORTING_KEYS[column] for column in columns]
    metric_name = F.coalesce(
        *[
            F.when(F.grouping(keys[0]) == 0, column)
            for column, keys in zip(columns, grouping_sets)
        ]
    )
    agg_exprs = (
        mean("loan_amnt").alias(AVG_AMOUNT_COLUMN),
        F.avg(LABEL).alias(GRADE_DEFAULT_RATE_COLUMN),
        F.count("*").alias("n"),
    )
    all_keys = [key for keys in grouping_sets for key in keys]
    staged_df = (
        None
        if lazy
        else stage(
            rows.groupingSets(grouping_sets, *all_keys).agg(
                metric_name.alias("figure"), *agg_exprs
            )
        )
    )

    joined_df = rows
    for column, keys in zip(columns, grouping_sets):
        metric_df = (
            rows.groupBy(*keys).agg(*agg_exprs)
            if lazy
            else staged_df.filter(F.col("figure") == column)
        )
        if column == UTILIZATION_RANK_COLUMN:
            # Window partitions stay small: one row per distinct ratio, and decimal(5,4) has fewer than 200,000 values.
            rank_window = Window.partitionBy("country").orderBy(
                F.desc_nulls_first("credit_utilization_ratio")
            )
            metric_df = metric_df.withColumn(
                column, F.sum("n").over(rank_window) - F.col("n") + 1
            )
        metric_df = metric_df.select(*keys, column)
        if lazy:
            joined_df = join_on(joined_df, metric_df, keys, "left", nulls_match=True)
        else:
            joined_df = join_lookup_tables(
                joined_df,
                metric_df,
                on=keys,
                row_id="loan_id",
                how="left",
                nulls_match=True,
            )
    return joined_df.drop("age_decade")


def _register_view(
    book: Warehouse,
    name: str,
    columns: Sequence[str],
    rows: Callable[[Warehouse], DataFrame],
) -> DataFrame:
    def build_validated_view(latest_book: Warehouse) -> DataFrame:
        view_df = rows(latest_book)
        if view_df.columns != list(columns):
            raise ValueError(
                f"view {name} must have exactly the columns {list(columns)}, not {view_df.columns}"
            )
        return view_df

    return book.register_view(name, TABLE_SCHEMAS, build_validated_view)


def register_tables(book: Warehouse) -> None:
    """Register each of the four warehouse tables as a SQL view of the same name."""
    for name, fields in TABLE_SCHEMAS.items():
        _register_view(book, name, list(fields), methodcaller("read", name))


def register_training_view(book: Warehouse) -> DataFrame:
    """Register ``ml_features``. The view is not materialized, so each query reads the underlying tables."""
    return _register_view(book, TRAINING_VIEW, VIEW_COLUMNS, historical_rows)


def register_reporting_view(book: Warehouse) -> DataFrame:
    """Register ``dashboard_aggregates``. The view is not materialized, so each query recomputes the aggregates."""

    def build_view(latest_book: Warehouse) -> DataFrame:
        return with_reporting_columns(historical_rows(latest_book), lazy=True)

    return _register_view(
        book, REPORTING_VIEW, VIEW_COLUMNS + REPORTING_COLUMNS, build_view
    )


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training view: historical loans joined with borrower columns, without aggregates."""
    return register_training_view(Warehouse(spark, data_dir))


def dashboard_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting view: the training view plus three peer group metrics.

    The metrics are the mean loan amount per age decade, the default rate per grade, and the
    descending credit utilization rank within each country, with nulls first.
    """
    book = Warehouse(spark, data_dir)
    register_reporting_view(book)
    return with_reporting_columns(historical_rows(book))
