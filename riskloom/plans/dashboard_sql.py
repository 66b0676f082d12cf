"""DuckDB SQL equivalents of the dashboard queries."""

from riskloom.plans.views_sql import ML_FEATURES

_SUMMARY_AGGREGATES = "count(*) AS n_loans, sum(loan_amnt) AS total_disbursed, avg(loan_status) AS default_rate"

GRADE_SUMMARY = (
    f"SELECT loan_grade, {_SUMMARY_AGGREGATES} FROM ({ML_FEATURES}) GROUP BY ALL"
)

COUNTRY_SUMMARY = (
    f"SELECT country, {_SUMMARY_AGGREGATES} FROM ({ML_FEATURES}) GROUP BY ALL"
)

GEO_SUMMARY = f"""
    SELECT city, country, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, {_SUMMARY_AGGREGATES}
    FROM loans JOIN customers USING (client_id) JOIN cities USING (city_id)
    WHERE data_source = 'historical' GROUP BY ALL
"""

MONTHLY_AGGREGATES = """
    date_trunc('month', loan_date)::DATE AS loan_month, data_source, count(*) AS n_loans,
    sum(loan_amnt) AS total_disbursed, min(loan_date) AS first_date, max(loan_date) AS last_date
"""

MONTHLY_DISBURSEMENT = f"SELECT {MONTHLY_AGGREGATES} FROM loans GROUP BY ALL"

PARTIAL_MONTHS = f"""
    SELECT loan_month, first_date, last_date, total_disbursed,
           NOT (day(first_date) = 1 AND day(last_date + 1) = 1) AS is_partial,
           IF(is_partial, strftime(first_date, '%b %-d') || '\N{EN DASH}' || day(last_date), NULL) AS covered
    FROM ({MONTHLY_DISBURSEMENT}) WHERE data_source = 'historical'
    QUALIFY loan_month IN (min(loan_month) OVER (), max(loan_month) OVER ())
"""

PORTFOLIO_DASHBOARD = f"""
    WITH places AS ({GEO_SUMMARY})
    SELECT coalesce(sum(n_loans), 0)::BIGINT AS n_loans, coalesce(sum(total_disbursed), 0) AS total_disbursed,
           sum(default_rate * n_loans) / sum(n_loans) AS default_rate,
           (SELECT 100 * (max(default_rate) - min(default_rate)) FROM ({COUNTRY_SUMMARY})) AS country_spread_pp,
           (SELECT count(*) FROM loans WHERE data_source = 'synthetic_daily') AS n_daily_loans,
           (SELECT count(*) FROM places) AS n_cities,
           (SELECT min(default_rate) FROM places) AS min_city_rate,
           (SELECT max(default_rate) FROM places) AS max_city_rate
    FROM ({GRADE_SUMMARY})
"""
