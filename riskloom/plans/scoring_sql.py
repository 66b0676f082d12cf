"""DuckDB SQL equivalents of form validation and model scoring. Trees are traversed with a recursive CTE."""

from riskloom.features import AT_APPLICATION, PORTFOLIO, get_features
from riskloom.ml.bundles import RELEASED_BUNDLES
from riskloom.plans.cleaning_sql import nan_to_null_sql
from riskloom.plans.ingest_sql import LATEST_VALID_ARRIVALS
from riskloom.plans.views_sql import ML_FEATURES
from riskloom.schema import FORM_FIELDS, FormField


def released_scores_sql(
    relation: str, key: str, feature_set: str = AT_APPLICATION
) -> str:
    """Build a query that scores ``relation`` with the feature set's released bundle and returns ``(key, score)``."""
    features = get_features(feature_set)
    bundle_filter = f"bundle_name = '{RELEASED_BUNDLES[feature_set]}'"
    return f"""
        WITH RECURSIVE nodes AS (SELECT * FROM model_nodes WHERE {bundle_filter}),
        cells AS (
            FROM (SELECT {key}, {", ".join(f"{name}::VARCHAR AS {name}" for name in features)} FROM {relation})
            UNPIVOT INCLUDE NULLS (text FOR feature IN ({", ".join(features)}))),
        inputs AS MATERIALIZED (
            SELECT {key}, input_no, coalesce(IF(kind = 'one_hot', (text = category)::DOUBLE,
                   (nullif(try_cast(text AS DOUBLE), 'NaN') - center) / spread), 0) AS value
            FROM cells JOIN model_inputs USING (feature) WHERE {bundle_filter}),
        walk AS (
            SELECT {key}, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no, 1 AS node_no FROM {relation}
            UNION ALL
            SELECT {key}, tree_no, 2 * node_no + IF(value < split_value, 0, 1)
            FROM walk JOIN nodes USING (tree_no, node_no) JOIN inputs USING ({key}, input_no))
        SELECT {key}, 1 / (1 + exp(-sum(leaf_value::DECIMAL(18, 15))::DOUBLE)) AS score
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE input_no = -1 GROUP BY {key}
    """


def decisions_sql(applicants_query: str, key: str, shown: str) -> str:
    """Build a query for the decisions on ``applicants_query``, whose ``refusal`` column is null for scorable rows."""
    return f"""
        WITH applicants AS MATERIALIZED ({applicants_query})
        SELECT {shown}, coalesce(refusal, IF(score >= 0.53, 'REJECT', 'APPROVE')) AS decision,
               IF(refusal IS NULL, score, NULL) AS score
        FROM applicants JOIN ({released_scores_sql("applicants", key)}) USING ({key})
    """


def _valid_values_sql(field: FormField) -> str:
    return (
        f"BETWEEN {field.limits[0]} AND {field.limits[1]}"
        if field.limits
        else f"IN {field.options}"
    )


_SORTED_FORM_FIELDS = sorted(FORM_FIELDS, key=lambda field: field.name)
_MISSING_FIELD_EXPRS = ", ".join(
    f"IF({field.name} IS NULL, '{field.name}', NULL)" for field in _SORTED_FORM_FIELDS
)
_INVALID_FIELD_EXPRS = ", ".join(
    f"IF({field.name} NOT {_valid_values_sql(field)}, '{field.name}', NULL)"
    for field in _SORTED_FORM_FIELDS
)

VALIDATED_FORMS = f"""
    SELECT *, concat_ws(',', {_MISSING_FIELD_EXPRS}) AS missing_fields, concat_ws(',', {_INVALID_FIELD_EXPRS}) AS invalid_fields,
           coalesce(emp_length > age - 14, false) AS emp_over_age,
           missing_fields || invalid_fields = '' AND NOT emp_over_age AS is_valid
    FROM (SELECT DISTINCT {nan_to_null_sql({field.name: field.type for field in _SORTED_FORM_FIELDS})} FROM application_forms)
"""

VALIDATE_APPLICATIONS = f"SELECT form_id, missing_fields, invalid_fields, emp_over_age, is_valid FROM ({VALIDATED_FORMS})"

_REFUSAL_REASON = """
    CASE WHEN age IS NULL OR default_on_file IS NULL THEN 'INCOMPLETE'
         WHEN emp_length > age - 14 THEN 'INVALID' END AS refusal
"""
_BORROWER_JOINS = """
    LEFT JOIN customers USING (client_id) LEFT JOIN credit_bureau USING (client_id) LEFT JOIN cities USING (city_id)
"""

SCORE_PENDING_LOANS = decisions_sql(
    f"SELECT * EXCLUDE (created_at), {_REFUSAL_REASON} FROM loans {_BORROWER_JOINS} WHERE loan_status IS NULL",
    key="loan_id",
    shown="loan_id, client_id",
)

INGEST_AND_SCORE = decisions_sql(
    f"SELECT *, {_REFUSAL_REASON} FROM ({LATEST_VALID_ARRIVALS}) {_BORROWER_JOINS}",
    key="application_ref",
    shown="application_ref, client_id, application_date, is_new",
)

SCORE_PORTFOLIO = f"""
    WITH features AS MATERIALIZED ({ML_FEATURES})
    SELECT loan_id, portfolio.score AS portfolio_score, application.score AS application_score
    FROM ({released_scores_sql("features", "loan_id", PORTFOLIO)}) AS portfolio
    JOIN ({released_scores_sql("features", "loan_id")}) AS application USING (loan_id)
"""
