"""DuckDB SQL equivalents of the daily upsert and its audit reports."""

from riskloom.schema import LOAN_TERMS

_LOAN_TERMS_SQL = ", ".join(LOAN_TERMS)

_DEDUPLICATED_ARRIVALS = """
    SELECT *, count(*) AS n_copies,
           left(sha256(client_id || '-' || strftime(application_date, '%Y-%m-%d')), 32) AS application_ref,
           coalesce(application_date IS NOT NULL AND client_id IN (SELECT client_id FROM customers)
                    AND loan_amnt > 0
                    AND regexp_full_match(coalesce(loan_grade, 'A'), '[A-G]')
                    AND coalesce(loan_term_months, 12) IN (12, 24, 36, 60)
                    AND length(coalesce(loan_intent, '')) <= 30, false) AS is_accepted
    FROM daily_applications GROUP BY ALL
"""

LATEST_VALID_ARRIVALS = f"""
    SELECT *, application_ref NOT IN (SELECT application_ref FROM loans) AS is_new
    FROM ({_DEDUPLICATED_ARRIVALS}) WHERE is_accepted
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY application_ref)
"""

# The loan table after the upsert, excluding the IDs assigned to new loans.
MERGED_LOANS = f"""
    WITH winners AS ({LATEST_VALID_ARRIVALS})
    SELECT application_ref, loan_id AS prior_loan_id, 'untouched' AS outcome, client_id, {_LOAN_TERMS_SQL},
           loan_status, loan_date, data_source
    FROM loans ANTI JOIN winners USING (application_ref)
    UNION ALL
    SELECT application_ref, loan_id, IF(is_new, 'inserted', 'updated'), client_id, {_LOAN_TERMS_SQL},
           NULL, application_date, 'synthetic_daily'
    FROM winners LEFT JOIN (SELECT application_ref, loan_id FROM loans) USING (application_ref)
"""

INGEST_AUDIT = f"""
    SELECT application_date, sum(n_copies)::BIGINT AS n_received, sum(n_copies - 1)::BIGINT AS n_redelivered,
           count(*) FILTER (NOT is_accepted) AS n_rejected,
           count(*) FILTER (is_accepted AND is_new IS NULL) AS n_superseded,
           count(*) FILTER (NOT is_new) AS n_updated, count(*) FILTER (is_new) AS n_inserted
    FROM ({_DEDUPLICATED_ARRIVALS}) LEFT JOIN (SELECT arrival_id, is_new FROM ({LATEST_VALID_ARRIVALS})) USING (arrival_id)
    GROUP BY ALL
"""

INGEST_BY_DAY = """
    WITH daily AS (SELECT * FROM loans WHERE data_source = 'synthetic_daily'),
    calendar AS (
        SELECT unnest(generate_series(min(loan_date), max(loan_date), INTERVAL 1 DAY))::DATE AS loan_date FROM daily)
    SELECT loan_date, count(loan_id) AS n_loans, coalesce(sum(loan_amnt), 0) AS total_amount,
           count(loan_id) = 0 AS missed
    FROM calendar LEFT JOIN daily USING (loan_date) GROUP BY ALL
"""
