"""DuckDB SQL reference queries for class weights, standardization and one-hot encoding."""

from riskloom.plans.scoring_sql import VALIDATED_FORMS
from riskloom.plans.views_sql import LABELLED_ROWS
from riskloom.schema import FORM_FIELDS

_NUMERIC_FEATURES = [field.name for field in FORM_FIELDS if field.type != "string"]
_CATEGORICAL_FEATURES = [field.name for field in FORM_FIELDS if field.type == "string"]

CLASS_WEIGHTS = f"""
    WITH labels AS (
        SELECT loan_status, count(*) AS n_rows, sum(count(*)) OVER () AS total
        FROM ({LABELLED_ROWS}) GROUP BY loan_status)
    SELECT loan_status, n_rows, n_rows / total AS share, total / (2 * n_rows) AS balanced_weight,
           IF(loan_status = 0, 1, (total - n_rows) / n_rows) AS boosting_weight
    FROM labels
"""

_SCALED_COLUMNS = ", ".join(f"""
    coalesce(({name} - (SELECT avg({name}) FROM training))
             / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM training), 0) AS {name}
    """ for name in _NUMERIC_FEATURES)
STANDARDIZE_FEATURES = f"""
    WITH training AS MATERIALIZED ({LABELLED_ROWS})
    SELECT form_id, {_SCALED_COLUMNS} FROM ({VALIDATED_FORMS})
"""

_UNPIVOT_CLAUSE = (
    f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(_CATEGORICAL_FEATURES)}))"
)
ONE_HOT_FEATURES = f"""
    WITH slots AS (
        SELECT feature, value, row_number() OVER (ORDER BY list_position({_CATEGORICAL_FEATURES}, feature), value) - 1 AS slot
        FROM ({LABELLED_ROWS}) {_UNPIVOT_CLAUSE} WHERE value IS NOT NULL GROUP BY feature, value),
    answers AS (SELECT DISTINCT form_id, feature, value FROM application_forms {_UNPIVOT_CLAUSE})
    SELECT form_id, coalesce(string_agg(slot, ',' ORDER BY slot), '') AS hot_slots,
           (count(*) - count(slot))::INT AS n_unmatched, (SELECT count(*) FROM slots)::INT AS n_slots
    FROM answers LEFT JOIN slots USING (feature, value) GROUP BY form_id
"""
