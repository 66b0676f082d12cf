"""DuckDB SQL reference queries for decisions at the minimum-cost threshold and calibration input scores."""

from riskloom.plans.backtests_sql import SELECT_DECISION_THRESHOLD
from riskloom.plans.scoring_sql import SCORE_PENDING_LOANS, released_scores_sql
from riskloom.streaming.forms_sql import STREAMED_DECISIONS

ROLLED_OUT_DECISIONS = f"""
    WITH prior AS (
        SELECT 'form' AS case_kind, form_id AS case_id, score, decision AS prior_decision FROM ({STREAMED_DECISIONS})
        UNION ALL SELECT 'loan', loan_id, score, decision FROM ({SCORE_PENDING_LOANS})),
    chosen AS (SELECT coalesce(recommended_threshold, 0.53) AS threshold FROM ({SELECT_DECISION_THRESHOLD}))
    SELECT case_kind, case_id, score, threshold,
           IF(score IS NULL, prior_decision, IF(score >= threshold, 'REJECT', 'APPROVE')) AS decision, prior_decision
    FROM prior, chosen
"""

SCORED_LOANS = f"""
    WITH known AS MATERIALIZED (
        SELECT * EXCLUDE (created_at)
        FROM loans JOIN customers USING (client_id) JOIN credit_bureau USING (client_id)
        LEFT JOIN cities USING (city_id))
    SELECT loan_id, score, loan_status, data_source, loan_amnt::DOUBLE AS amount,
           coalesce(amount * loan_int_rate * loan_term_months / 1200, 0) AS interest
    FROM known JOIN ({released_scores_sql("known", "loan_id")}) USING (loan_id)
"""
