"""DuckDB reference queries for the final output of the feed streams."""

from riskloom.plans.dashboard_sql import MONTHLY_AGGREGATES
from riskloom.plans.ingest_sql import MERGED_LOANS

MONTHLY_TOTALS = f"SELECT {MONTHLY_AGGREGATES} FROM ({MERGED_LOANS}) GROUP BY ALL"

FEED_BY_DAY = """
    SELECT received_at::DATE AS received_on, count(*) AS n_applications, count(DISTINCT client_id) AS n_clients,
           count(*) FILTER (application_date < received_at::DATE) AS n_late,
           max(received_at::DATE - application_date)::INT AS max_delay_days
    FROM (SELECT DISTINCT * FROM daily_applications) GROUP BY received_on
"""
