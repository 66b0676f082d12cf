"""DuckDB SQL equivalent of the summary report for a warehouse rebuild."""

from riskloom.plans.loading_sql import LOADED_ROWS

REBUILD_FROM_SOURCE = f"""
    SELECT country, loan_grade, count(*) AS n_loans, sum(loan_amnt) AS total_disbursed,
           avg(loan_status) AS default_rate, avg(loan_int_rate) AS mean_int_rate, avg(person_age) AS mean_age
    FROM ({LOADED_ROWS}) GROUP BY ALL
"""
