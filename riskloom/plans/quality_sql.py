"""DuckDB SQL equivalents of the data quality checks."""

from riskloom.features import get_features
from riskloom.plans.quality import FOREIGN_KEYS, UNIQUE_KEYS
from riskloom.plans.views_sql import LABELLED_ROWS, ML_FEATURES
from riskloom.schema import TABLE_SCHEMAS

_TABLE_FIELDS = [
    (table, field)
    for table, fields in TABLE_SCHEMAS.items()
    for field in fields.values()
]

CHECK_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
           count(*) FILTER (NOT ({field.check})) AS n_violations
    FROM {table}
    """ for table, field in _TABLE_FIELDS if field.check)

COLUMN_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{rule}' AS rule_name, count(*) AS n_rows,
           count(*) FILTER ({violation_condition}) AS n_violations
    FROM {table}
    """
    for table, field in _TABLE_FIELDS
    for rule, applies, violation_condition in (
        ("not_null", field.required, f"{field.name} IS NULL"),
        ("max_length", field.max_length, f"length({field.name}) > {field.max_length}"),
    )
    if applies
)

UNIQUE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{"|".join(key_columns)}' AS key_name,
           concat_ws('|', {", ".join(key_columns)}) AS key_value, count(*) AS n_rows
    FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)}
    GROUP BY {", ".join(key_columns)} HAVING count(*) > 1
    """ for table, key_columns in UNIQUE_KEYS)

FK_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value, count(*) AS n_rows
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table}) GROUP BY {column}
    """ for table, column, parent_table in FOREIGN_KEYS)

OUTLIER_RECHECK = f"""
    SELECT count(*) AS n_rows, count(*) FILTER (age > 100) AS n_age_over_100, min(age) AS min_age,
           max(age) AS max_age, count(*) FILTER (emp_length > age - 14) AS n_emp_over_age
    FROM ({ML_FEATURES})
"""

VIEW_CONSISTENCY = """
    SELECT loan_grade, count(*) AS n_historical, count(*) FILTER (age IS NULL) AS n_no_customer,
           count(age) FILTER (default_on_file IS NULL) AS n_no_bureau,
           count(age) FILTER (default_on_file IS NOT NULL) AS n_in_view,
           avg(loan_status) FILTER (age IS NOT NULL AND default_on_file IS NOT NULL) AS view_rate,
           view_rate AS direct_rate, avg(loan_status) AS table_rate
    FROM loans LEFT JOIN customers USING (client_id) LEFT JOIN credit_bureau USING (client_id)
    WHERE data_source = 'historical' GROUP BY loan_grade
"""

VALIDATE_BUNDLES = f"""
    WITH found AS (
        SELECT *, (SELECT count(*) FROM ({LABELLED_ROWS})) AS live_rows, concat_ws(',',
            IF(bundle_name IN (SELECT bundle_name FROM model_nodes), NULL, 'model'),
            IF(bundle_name IN (SELECT bundle_name FROM model_inputs), NULL, 'preprocessor'),
            IF(len(feature_names) > 0, NULL, 'feature_names'),
            IF(trained_at IS NOT NULL, NULL, 'trained_at'),
            IF(NOT isnan(metrics.roc_auc + metrics.pr_auc), NULL, 'metrics'),
            IF(trained_on_n_rows > 0, NULL, 'trained_on_n_rows')) AS problems
        FROM model_bundles)
    SELECT bundle_name, problems, problems = '' AS is_valid,
           coalesce(feature_names = CASE feature_set
               WHEN 'portfolio' THEN {list(get_features("portfolio"))}
               WHEN 'at_application' THEN {list(get_features("at_application"))} END, false) AS features_match,
           live_rows, live_rows - trained_on_n_rows AS row_gap
    FROM found
"""
