"""DuckDB SQL equivalents of the load reports. Validation rules are defined independently of the library's."""

from riskloom.plans.cleaning_sql import CLEANED_APPLICATIONS, RAW_APPLICATIONS

# Source column -> (is required, decimal scale or None if not rounded, SQL validity condition).
_VALIDATION_RULES = {
    "client_id": (True, None, "length(client_id) <= 20"),
    "person_age": (True, 0, "person_age BETWEEN 18 AND 100"),
    "person_income": (True, 2, "person_income >= 0 AND person_income < 1e12"),
    "person_home_ownership": (
        True,
        None,
        "person_home_ownership IN ('RENT', 'OWN', 'MORTGAGE', 'OTHER')",
    ),
    "person_emp_length": (
        False,
        2,
        "person_emp_length BETWEEN 0 AND person_age - 14 AND person_emp_length < 1000",
    ),
    "gender": (False, None, "length(gender) <= 10"),
    "marital_status": (False, None, "length(marital_status) <= 20"),
    "education_level": (False, None, "length(education_level) <= 20"),
    "employment_type": (False, None, "length(employment_type) <= 20"),
    "country": (True, None, "length(country) <= 50"),
    "state": (True, None, "length(state) <= 50"),
    "city": (True, None, "length(city) <= 50"),
    "city_latitude": (True, 6, "abs(city_latitude) < 1000"),
    "city_longitude": (True, 6, "abs(city_longitude) < 1000"),
    "cb_person_default_on_file": (
        True,
        None,
        "cb_person_default_on_file IN ('Y', 'N')",
    ),
    "cb_person_cred_hist_length": (
        True,
        None,
        "cb_person_cred_hist_length BETWEEN 0 AND 32767",
    ),
    "open_accounts": (False, None, "open_accounts BETWEEN 0 AND 32767"),
    "credit_utilization_ratio": (False, 4, "credit_utilization_ratio BETWEEN 0 AND 1"),
    "past_delinquencies": (False, None, "past_delinquencies BETWEEN 0 AND 32767"),
    "loan_intent": (False, None, "length(loan_intent) <= 30"),
    "loan_grade": (False, None, "regexp_full_match(loan_grade, '[A-G]')"),
    "loan_amnt": (True, 2, "loan_amnt > 0 AND loan_amnt < 1e12"),
    "loan_int_rate": (False, 2, "abs(loan_int_rate) < 1000"),
    "loan_term_months": (False, None, "loan_term_months IN (12, 24, 36, 60)"),
    "loan_status": (False, None, "loan_status IN (0, 1)"),
    "loan_percent_income": (False, 4, "abs(loan_percent_income) < 100"),
    "other_debt": (False, 2, "abs(other_debt) < 1e12"),
    "debt_to_income_ratio": (False, 4, "abs(debt_to_income_ratio) < 100"),
}

_ROUNDED_COLUMNS = ", ".join(
    f"round(IF(abs({name}) > 1e15, sign({name}) * 1e15, {name})::VARCHAR::DECIMAL(38, 20), {scale}) AS {name}"
    for name, (_, scale, _) in _VALIDATION_RULES.items()
    if scale is not None
)

_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT source_row, '{name}' AS column_name, IF({name} IS NULL, 'missing', 'invalid') AS reason
    FROM rounded WHERE ({name} IS NULL AND {required}) OR NOT ({condition})
    """ for name, (required, _, condition) in _VALIDATION_RULES.items())

_VALIDATION_CTES = f"""
    WITH rounded AS MATERIALIZED (SELECT * REPLACE ({_ROUNDED_COLUMNS}) FROM ({CLEANED_APPLICATIONS})),
    faults AS ({_VIOLATIONS}),
    sound AS (
        SELECT *, source_row = min(source_row) OVER (PARTITION BY client_id) AS is_first
        FROM rounded WHERE source_row NOT IN (SELECT source_row FROM faults))
"""

LOADED_ROWS = f"{_VALIDATION_CTES} SELECT * FROM sound WHERE is_first"

LOAD_REJECTS = f"""
    {_VALIDATION_CTES}
    SELECT * FROM faults UNION ALL SELECT source_row, 'client_id', 'duplicate' FROM sound WHERE NOT is_first
"""

# The loaded tables, excluding randomly sampled dates and generated application references.
LOADED_TABLES = f"""
    WITH placed AS (
        SELECT *, first(source_row) OVER place AS first_row,
               first(city_latitude) OVER place AS latitude, first(city_longitude) OVER place AS longitude
        FROM ({LOADED_ROWS}) WINDOW place AS (PARTITION BY country, state, city ORDER BY source_row))
    SELECT row_number() OVER (ORDER BY source_row) AS loan_id, client_id, person_age::SMALLINT AS age,
           person_income::DECIMAL(14, 2) AS income, person_emp_length::DECIMAL(5, 2) AS emp_length,
           cb_person_default_on_file AS default_on_file,
           credit_utilization_ratio::DECIMAL(5, 4) AS credit_utilization_ratio,
           dense_rank() OVER (ORDER BY first_row) AS city_id, city,
           latitude::DECIMAL(9, 6) AS latitude, longitude::DECIMAL(9, 6) AS longitude,
           loan_amnt::DECIMAL(14, 2) AS loan_amnt, loan_int_rate::DECIMAL(5, 2) AS loan_int_rate,
           loan_status::SMALLINT AS loan_status, 'historical' AS data_source
    FROM placed
"""

CITY_DIMENSION = f"""
    SELECT row_number() OVER (ORDER BY min(source_row)) AS city_id, country, state, city,
           first(city_latitude ORDER BY source_row) AS latitude,
           first(city_longitude ORDER BY source_row) AS longitude,
           count(*) AS n_rows, count(DISTINCT (city_latitude, city_longitude)) AS n_coordinates
    FROM ({RAW_APPLICATIONS})
    WHERE country || state || city IS NOT NULL AND city_latitude IS NOT NULL AND city_longitude IS NOT NULL
    GROUP BY country, state, city
"""

RESOLVE_CITY_KEYS = """
    SELECT source_row, client_id, city_id FROM raw_applications LEFT JOIN cities USING (country, state, city)
"""
