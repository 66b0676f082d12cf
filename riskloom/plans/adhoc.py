"""Ad hoc SQL queries over the four tables and both views, with a TTL result cache."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import views
from riskloom.session import checkpoint
from riskloom.sources.warehouse import Warehouse

CACHE_TTL_SECONDS = 300

# Compares the actual default rate with the rate implied by loan grades, per country and loan intent.
RISK_BY_INTENT = """
    SELECT country, loan_intent,
           count(*) AS n_loans,
           CAST(sum(loan_amnt) AS DECIMAL(38, 2)) AS total_disbursed,
           avg(loan_status) AS default_rate,
           avg(default_rate_by_grade) AS rate_implied_by_grades
    FROM dashboard_aggregates
    GROUP BY country, loan_intent
"""


class CachedQueryRunner:
    """Runs queries on the warehouse in ``data_dir``, caching results by SQL text for ``cache_seconds``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cache_seconds: float = CACHE_TTL_SECONDS,
        clock: Callable[[], float] = time.monotonic,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._cache_seconds = cache_seconds
        self._clock = clock
        self._answers: dict[str, tuple[float, DataFrame]] = {}

    def ask(self, sql: str) -> DataFrame:
        now = self._clock()
        self._answers = {
            query: (expiry, df)
            for query, (expiry, df) in self._answers.items()
            if now < expiry
        }
        if sql not in self._answers:
            result_df = checkpoint(self._run(sql))
            self._answers[sql] = (self._clock() + self._cache_seconds, result_df)
        return self._answers[sql][1]

    def _run(self, sql: str) -> DataFrame:
        warehouse = Warehouse(self._spark, self._data_dir)
        views.register_tables(warehouse)
        if views.TRAINING_VIEW in sql.lower():
            views.register_training_view(warehouse)
        if views.REPORTING_VIEW in sql.lower():
            views.register_reporting_view(warehouse)
        # Only a query is valid inside parentheses, so DDL and DML statements are rejected.
        return self._spark.sql(f"(\n{sql.strip().rstrip(';')}\n)")


@lru_cache(maxsize=16)
def _get_query_runner(spark: SparkSession, data_dir: str) -> CachedQueryRunner:
    return CachedQueryRunner(spark, data_dir)


def adhoc_dashboard_query(
    spark: SparkSession, data_dir: str, sql: str = RISK_BY_INTENT
) -> DataFrame:
    """Run ``sql`` on the latest warehouse state. Results are cached by SQL text for 300 seconds."""
    return _get_query_runner(spark, data_dir).ask(sql)
