"""DuckDB reference SQL for the loan portfolio after appending a source sheet."""

from riskloom.plans.loading_sql import LOADED_ROWS

APPENDED_PORTFOLIO = f"""
    WITH kept AS MATERIALIZED (
        SELECT * FROM ({LOADED_ROWS})
        WHERE client_id NOT IN (SELECT client_id FROM customers UNION SELECT client_id FROM credit_bureau)),
    all_cities AS MATERIALIZED (
        SELECT * FROM cities UNION ALL BY NAME
        SELECT (SELECT coalesce(max(city_id), 0) FROM cities) + row_number() OVER (ORDER BY min(source_row)) AS city_id,
               country, state, city, arg_min(city_latitude, source_row)::DECIMAL(9, 6) AS latitude,
               arg_min(city_longitude, source_row)::DECIMAL(9, 6) AS longitude
        FROM kept ANTI JOIN cities USING (country, state, city) GROUP BY country, state, city),
    places AS (SELECT country, state, city, min(city_id) AS city_id FROM all_cities GROUP BY ALL),
    all_customers AS (
        SELECT client_id, age, income, emp_length, city_id FROM customers UNION ALL
        SELECT client_id, person_age::SMALLINT, person_income::DECIMAL(14, 2), person_emp_length::DECIMAL(5, 2), city_id
        FROM kept JOIN places USING (country, state, city)),
    all_bureau AS (
        SELECT client_id, default_on_file, credit_utilization_ratio FROM credit_bureau UNION ALL
        SELECT client_id, cb_person_default_on_file, credit_utilization_ratio::DECIMAL(5, 4) FROM kept),
    all_loans AS (
        SELECT loan_id, false AS is_new, client_id, loan_amnt, loan_int_rate, loan_status, data_source FROM loans
        UNION ALL
        SELECT (SELECT coalesce(max(loan_id), 0) FROM loans) + row_number() OVER (ORDER BY source_row), true, client_id,
               loan_amnt::DECIMAL(14, 2), loan_int_rate::DECIMAL(5, 2), loan_status::SMALLINT, 'historical'
        FROM kept)
    SELECT loan_id, is_new, client_id, age, income, emp_length, city_id, default_on_file, credit_utilization_ratio,
           city, latitude, longitude, loan_amnt, loan_int_rate, loan_status, data_source
    FROM all_loans
    LEFT JOIN all_customers USING (client_id)
    LEFT JOIN all_bureau USING (client_id)
    LEFT JOIN all_cities USING (city_id)
"""
