"""DuckDB SQL equivalents of the training and reporting views."""

from riskloom.features import VIEW_COLUMNS

ML_FEATURES = f"""
    SELECT {", ".join(VIEW_COLUMNS)}
    FROM loans
    JOIN customers USING (client_id)
    JOIN credit_bureau USING (client_id)
    LEFT JOIN cities USING (city_id)
    WHERE data_source = 'historical'
"""

LABELLED_ROWS = f"SELECT * FROM ({ML_FEATURES}) WHERE loan_status IN (0, 1)"

DASHBOARD_AGGREGATES = f"""
    SELECT *,
           avg(loan_amnt) OVER (PARTITION BY trunc(age / 10)) AS avg_loan_amnt_by_age_bucket,
           avg(loan_status) OVER (PARTITION BY loan_grade) AS default_rate_by_grade,
           rank() OVER (PARTITION BY country ORDER BY credit_utilization_ratio DESC NULLS FIRST)
               AS util_rank_in_country
    FROM ({ML_FEATURES})
"""
