"""DuckDB reference query for the final output of the form stream."""

from riskloom.plans.scoring_sql import VALIDATED_FORMS, decisions_sql

STREAMED_DECISIONS = decisions_sql(
    f"SELECT *, IF(is_valid, NULL, 'INVALID') AS refusal FROM ({VALIDATED_FORMS})",
    key="form_id",
    shown="form_id, submitted_at::DATE AS submitted_on",
)
