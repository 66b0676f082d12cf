"""DuckDB SQL equivalents of the cleaning reports."""

from riskloom.schema import RAW_COLUMN_TYPES


def nan_to_null_sql(column_types: dict[str, str]) -> str:
    """Build a select list of all columns, replacing NaN with null in the double columns of ``column_types``."""
    # Compare as text, because DuckDB evaluates isnan() using Parquet statistics, which exclude NaN.
    double_columns = [
        name for name, data_type in column_types.items() if data_type == "double"
    ]
    replacements = ", ".join(
        f"IF({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}"
        for name in double_columns
    )
    return f"* REPLACE ({replacements})"


RAW_APPLICATIONS = f"SELECT {nan_to_null_sql(RAW_COLUMN_TYPES)} FROM raw_applications"

CAPPED_APPLICATIONS = f"""
    SELECT * REPLACE (
        IF(person_age > 100, NULL, person_age) AS person_age,
        IF(person_age > 100 OR person_emp_length > person_age - 14, NULL, person_emp_length) AS person_emp_length)
    FROM ({RAW_APPLICATIONS})
"""

CLEANED_APPLICATIONS = f"""
    WITH capped AS ({CAPPED_APPLICATIONS})
    SELECT * REPLACE (
        coalesce(person_age, (SELECT median(person_age) FROM capped)) AS person_age,
        coalesce(person_emp_length, (SELECT median(person_emp_length) FROM capped)) AS person_emp_length,
        coalesce(loan_int_rate, (SELECT median(loan_int_rate) FROM capped)) AS loan_int_rate)
    FROM capped
"""

CLEAN_OUTLIERS = f"""
    SELECT source_row, new.client_id, new.person_age, new.person_emp_length,
           new.person_age IS DISTINCT FROM old.person_age AS age_capped,
           new.person_emp_length IS DISTINCT FROM old.person_emp_length AS emp_capped
    FROM ({RAW_APPLICATIONS}) AS old JOIN ({CAPPED_APPLICATIONS}) AS new USING (source_row)
"""

IMPUTE_MEDIAN = f"""
    SELECT source_row, new.person_age, new.person_emp_length, new.loan_int_rate,
           (new.person_age IS DISTINCT FROM old.person_age)::INT
           + (new.person_emp_length IS DISTINCT FROM old.person_emp_length)::INT
           + (new.loan_int_rate IS DISTINCT FROM old.loan_int_rate)::INT AS n_filled
    FROM ({CAPPED_APPLICATIONS}) AS old JOIN ({CLEANED_APPLICATIONS}) AS new USING (source_row)
"""

SCHEMA_INVARIANTS = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{invariant}' AS invariant, count(*) AS n_violations,
           coalesce(array_to_string(list(source_row ORDER BY source_row)[:5], ','), '') AS first_rows
    FROM ({query}) WHERE {violation_condition}
    """
    for stage, query in (
        ("raw", RAW_APPLICATIONS),
        ("capped", CAPPED_APPLICATIONS),
        ("imputed", CLEANED_APPLICATIONS),
    )
    for invariant, violation_condition in (
        ("age_missing", "person_age IS NULL"),
        ("emp_over_age", "person_emp_length > person_age - 14"),
    )
)
