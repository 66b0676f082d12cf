"""The portfolio dashboard: volume and default rate by grade, country, city and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.features import LABEL
from riskloom.functions.lending import is_daily, is_historical, sum_amount
from riskloom.operators.joins import broadcast_if_small, join_lookup_tables
from riskloom.plans.views import historical_rows
from riskloom.session import checkpoint, logged_job
from riskloom.sources.loan_table import read_historical_loans
from riskloom.sources.warehouse import Warehouse


def _loan_aggregates() -> list[Column]:
    """Return additive loan aggregates that :func:`_summarize` can roll up."""
    return [
        F.count("*").alias("n"),
        F.sum("loan_amnt").alias("amount"),
        F.sum(LABEL).alias("status_sum"),
        F.count(LABEL).alias("n_statuses"),
    ]


def _summarize(totals: DataFrame, *keys: str | Column) -> DataFrame:
    default_rate = F.try_divide(F.sum("status_sum"), F.sum("n_statuses"))
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n_loans"),
        sum_amount("amount").alias("total_disbursed"),
        default_rate.alias("default_rate"),
    )


def _sort_by_keys(summary: DataFrame, *keys: str) -> DataFrame:
    return summary.orderBy(*map(F.asc_nulls_last, keys))


def _summarize_by(rows: DataFrame, key: str) -> DataFrame:
    return _sort_by_keys(
        _summarize(rows.groupBy(key).agg(*_loan_aggregates()), key), key
    )


def _summarize_by_city(warehouse: Warehouse) -> DataFrame:
    customer_cities = warehouse.read("customers").select("client_id", "city_id")
    loans = join_lookup_tables(
        read_historical_loans(warehouse),
        customer_cities,
        on=["client_id"],
        row_id="loan_id",
    )
    # Aggregate first so the join with the city dimension gets one row per city, regardless of skew.
    city_totals = (
        loans.groupBy("city_id")
        .agg(*_loan_aggregates())
        .join(broadcast_if_small(warehouse.read("cities")), "city_id")
    )
    coordinates = [
        F.col(name).cast("double").alias(name) for name in ("latitude", "longitude")
    ]
    summary = _summarize(city_totals, "city", "country", *coordinates)
    return summary.orderBy(
        F.desc("n_loans"), "city", "country", "latitude", "longitude"
    )


def monthly_totals(loans: DataFrame) -> DataFrame:
    """Return the loan count, disbursed amount and date range per month and data source."""
    return loans.groupBy(
        F.trunc("loan_date", "month").alias("loan_month"), "data_source"
    ).agg(
        F.count("*").alias("n_loans"),
        sum_amount().alias("total_disbursed"),
        F.min("loan_date").alias("first_date"),
        F.max("loan_date").alias("last_date"),
    )


def _flag_boundary_months(monthly: DataFrame) -> DataFrame:
    source_window = Window.partitionBy("data_source")
    month = F.col("loan_month")
    is_boundary = is_historical() & month.isin(
        F.min(month).over(source_window), F.max(month).over(source_window)
    )
    is_partial = is_boundary & (
        (F.col("first_date") > month) | (F.col("last_date") < F.last_day(month))
    )
    date_range = F.concat(
        F.date_format("first_date", "MMM d"),
        F.lit("\N{EN DASH}"),
        F.date_format("last_date", "d"),
    )
    return monthly.withColumns(
        {
            "is_edge": is_boundary,
            "is_partial": is_partial,
            "covered": F.when(is_partial, date_range),
        }
    )


def publish_dashboard(warehouse: Warehouse) -> None:
    """Publish the four summary tables together, each sorted in display order.

    The grade and country summaries share one scan of the reporting view's rows. The view's aggregates
    are not joined, because each grade's default rate is derived from the totals computed here.
    """
    totals = checkpoint(
        historical_rows(warehouse)
        .groupBy("loan_grade", "country")
        .agg(*_loan_aggregates())
    )
    months = _flag_boundary_months(monthly_totals(warehouse.read("loans"))).drop(
        "is_edge"
    )
    warehouse.publish(
        {
            "grade_summary": _sort_by_keys(
                _summarize(totals, "loan_grade"), "loan_grade"
            ),
            "country_summary": _sort_by_keys(_summarize(totals, "country"), "country"),
            "monthly_disbursement": _sort_by_keys(months, "loan_month", "data_source"),
            "geo_summary": _summarize_by_city(warehouse),
        }
    )


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, disbursed amount and default rate per grade for historical loans."""
    return _summarize_by(
        historical_rows(Warehouse(spark, data_dir), country=False), "loan_grade"
    )


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, disbursed amount and default rate per country (null for unknown cities)."""
    return _summarize_by(historical_rows(Warehouse(spark, data_dir)), "country")


def geo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count, disbursed amount and default rate per city, by descending loan count.

    Loans without a credit bureau record are included.
    """
    return _summarize_by_city(Warehouse(spark, data_dir))


def monthly_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume per data source, so that daily loans are not mistaken for historical ones."""
    return _sort_by_keys(
        monthly_totals(Warehouse(spark, data_dir).read("loans")),
        "loan_month",
        "data_source",
    )


def partial_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last historical months, flagged if partial so they are not misread as a decline."""
    months = _flag_boundary_months(
        monthly_totals(read_historical_loans(Warehouse(spark, data_dir)))
    )
    boundary_months = months.filter("is_edge")
    return boundary_months.select(
        "loan_month",
        "first_date",
        "last_date",
        "total_disbursed",
        "is_partial",
        "covered",
    )


@logged_job("dashboard refresh")
def portfolio_dashboard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's four summary tables together and return its KPIs.

    The portfolio default rate is the average of the per-grade rates, weighted by loan count.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    publish_dashboard(warehouse)

    def scalar_subquery(table: str, aggregate: Column) -> Column:
        return warehouse.read(table).agg(aggregate).scalar()

    default_rate = F.col("default_rate")
    n_daily_loans = F.coalesce(F.sum(F.when(is_daily(), F.col("n_loans"))), F.lit(0))
    kpis = warehouse.read("grade_summary").agg(
        F.coalesce(F.sum("n_loans"), F.lit(0)).alias("n_loans"),
        sum_amount("total_disbursed").alias("total_disbursed"),
        F.try_divide(F.sum(default_rate * F.col("n_loans")), F.sum("n_loans")).alias(
            "default_rate"
        ),
    )
    return kpis.select(
        "*",
        scalar_subquery(
            "country_summary", 100 * (F.max(default_rate) - F.min(default_rate))
        ).alias("country_spread_pp"),
        scalar_subquery("monthly_disbursement", n_daily_loans).alias("n_daily_loans"),
        scalar_subquery("geo_summary", F.count("*")).alias("n_cities"),
        scalar_subquery("geo_summary", F.min(default_rate)).alias("min_city_rate"),
        scalar_subquery("geo_summary", F.max(default_rate)).alias("max_city_rate"),
    )
