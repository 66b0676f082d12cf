"""DuckDB SQL reference queries for the exact data profiles."""

from riskloom.features import FEATURES, VIEW_COLUMNS
from riskloom.plans.cleaning_sql import CLEANED_APPLICATIONS, RAW_APPLICATIONS
from riskloom.plans.views_sql import LABELLED_ROWS, ML_FEATURES
from riskloom.schema import TABLE_SCHEMAS, RAW_COLUMN_TYPES

_TEXT_COLUMNS = {
    name
    for fields in TABLE_SCHEMAS.values()
    for name, field in fields.items()
    if field.type == "string"
}
CATEGORICAL_FEATURES = [name for name in FEATURES if name in _TEXT_COLUMNS]
NUMERIC_FEATURES = [name for name in FEATURES if name not in _TEXT_COLUMNS]

_FEATURES_CTE = f"WITH features AS MATERIALIZED ({ML_FEATURES})"

NULL_PROFILE = (
    f"{_FEATURES_CTE}, source AS MATERIALIZED ({RAW_APPLICATIONS})"
    + " UNION ALL ".join(
        f"""
    SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({name} IS NULL) AS n_missing
    FROM {dataset} HAVING n_missing > 0
    """
        for dataset, columns in (
            ("source", RAW_COLUMN_TYPES),
            ("features", VIEW_COLUMNS),
        )
        for name in columns
    )
)

MISSING_RATE_BY_GROUP = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{group}' AS group_column, {group} AS group_value, count(*) AS n_rows,
           count(*) - count({name}) AS n_missing, 100 * n_missing / n_rows AS pct_missing
    FROM ({RAW_APPLICATIONS}) WHERE {group} IS NOT NULL GROUP BY {group}
    """
    for name, group in (
        ("loan_int_rate", "loan_grade"),
        ("person_emp_length", "employment_type"),
    )
)

IMPUTE_HISTOGRAM = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{stage}' AS stage, floor({name}) AS bin_start, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER () AS density
    FROM ({subquery}) WHERE {name} IS NOT NULL GROUP BY bin_start
    """
    for name in ("loan_int_rate", "person_emp_length")
    for stage, subquery in (
        ("before", RAW_APPLICATIONS),
        ("after", CLEANED_APPLICATIONS),
    )
)

_NUMERIC_CASTS = ", ".join(
    f"{name}::DOUBLE AS {name}"
    for name, dtype in RAW_COLUMN_TYPES.items()
    if dtype != "string"
    and name not in ("loan_status", "city_latitude", "city_longitude")
)
REDUNDANCY_SCAN = f"""
    WITH cells AS (
        SELECT *, value / greatest(max(abs(value)) OVER (PARTITION BY name), 1) AS scaled
        FROM (SELECT source_row, {_NUMERIC_CASTS} FROM ({RAW_APPLICATIONS}))
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE source_row))))
    SELECT a.name AS column_a, b.name AS column_b, count(a.value - b.value) AS n_rows,
           nullif(corr(a.scaled, b.scaled), 'NaN') AS correlation, avg(abs(a.value - b.value)) AS mean_abs_diff
    FROM cells AS a JOIN cells AS b ON a.source_row = b.source_row AND a.name < b.name GROUP BY ALL
"""

VALUE_DISTRIBUTION = _FEATURES_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS category, count(*) AS n_rows,
           100 * count(*) / sum(count(*)) OVER () AS pct_rows, 100 * avg(loan_status) AS default_pct
    FROM features WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in ("loan_status", *CATEGORICAL_FEATURES))

NUMERIC_PROFILE = _FEATURES_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
           min(value) AS min_value, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.99) AS p99,
           quantile_cont(value, 0.999) AS p999, max(value) AS max_value
    FROM (SELECT {name}::DOUBLE AS value FROM features)
    """ for name in NUMERIC_FEATURES)

# Scale rates to basis points so that quartiles and IQR fences are multiples of 1/8 and exact as doubles.
RATE_BOX_STATS = f"""
    {_FEATURES_CTE}, rates AS (
        SELECT loan_grade, (100 * loan_int_rate)::DOUBLE AS rate,
               quantile_cont(rate, [0.25, 0.5, 0.75]) OVER (PARTITION BY loan_grade) AS q,
               rate BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM features WHERE loan_grade IS NOT NULL AND loan_int_rate IS NOT NULL)
    SELECT loan_grade, count(*) AS n_loans, min(rate) FILTER (inside) / 100 AS lower_whisker,
           q[1] / 100 AS q1, q[2] / 100 AS median_rate, q[3] / 100 AS q3,
           max(rate) FILTER (inside) / 100 AS upper_whisker, count(*) FILTER (NOT inside) AS n_outliers
    FROM rates GROUP BY loan_grade, q
"""

_INCOME_P99 = "(SELECT round(quantile_cont(income::DOUBLE, 0.99), 5) FROM features)"
INCOME_TAIL_CHECK = _FEATURES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{segment}' AS segment, count(*) AS n_loans, min(income) AS min_income, max(income) AS max_income,
           avg(loan_status) AS default_rate,
           max(abs(loan_amnt / nullif(income, 0) - loan_percent_income)) AS max_ratio_gap
    FROM features WHERE {condition}
    """
    for segment, condition in (
        ("all", "true"),
        ("top_percent", f"income > {_INCOME_P99}"),
        ("rest", f"income <= {_INCOME_P99}"),
        ("over_million", "income > 1000000"),
    )
)

BLOCK_RATES = f"""
    SELECT block_no, count(*) AS n_loans, min(loan_id) AS first_loan_id, max(loan_id) AS last_loan_id,
           avg(loan_status) AS default_rate
    FROM (SELECT *, (ntile(5) OVER (ORDER BY loan_id) - 1)::INT AS block_no FROM ({LABELLED_ROWS}))
    GROUP BY block_no
"""
