"""DuckDB reference SQL for the backtests, evaluating every loan at every threshold by brute force."""

from riskloom.plans.scoring_sql import released_scores_sql
from riskloom.plans.views_sql import LABELLED_ROWS

# Costs are scaled by 1200 (12 months * 100 percent) so that they stay exact decimals.
_COST_COLUMNS = """
    loan_amnt::DECIMAL(28, 2) * 1200 AS principal,
    coalesce(loan_amnt::DECIMAL(28, 2) * loan_int_rate * loan_term_months, 0) AS interest
"""

_CASES_CTE = f"""
    WITH latest AS (
        SELECT * FROM (SELECT DISTINCT * FROM loan_scores)
        QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, loan_id)),
    cases AS MATERIALIZED (
        SELECT *, loan_status = 1 AS defaulted, {_COST_COLUMNS} FROM latest JOIN loans USING (loan_id)
        WHERE score BETWEEN 0 AND 1 AND data_source = 'historical' AND loan_status IN (0, 1))
"""

_CONFUSION_AGGREGATES = """
    count(*) FILTER (defaulted AND score >= threshold) AS n_tp,
    count(*) FILTER (NOT defaulted AND score >= threshold) AS n_fp,
    count(*) FILTER (defaulted AND score < threshold) AS n_fn,
    count(*) FILTER (NOT defaulted AND score < threshold) AS n_tn,
    count(*) AS n,
    sum(IF(defaulted AND score < threshold, principal, 0)) AS lost_principal,
    sum(IF(NOT defaulted AND score >= threshold, interest, 0)) AS lost_interest
"""

_CLASSIFICATION_RATES = """
    (n_fn + n_tn) / n AS approval_rate,
    IF(n_tp = 0, 0, n_tp / (n_tp + n_fp)) AS precision_rate,
    IF(n_tp = 0, 0, n_tp / (n_tp + n_fn)) AS recall_rate,
    IF(n_tp = 0, 0, 2 / (1 / precision_rate + 1 / recall_rate)) AS f1,
    (lost_principal + lost_interest) / 1200 / n AS avg_cost
"""

_THRESHOLD_GRID_CTE = f"""
    grid AS (
        SELECT model_name, k, threshold, {_CONFUSION_AGGREGATES}
        FROM (SELECT *, k / 200 AS threshold FROM (SELECT *, unnest(range(2, 199)) AS k FROM cases)) GROUP BY ALL),
    cheapest AS (
        SELECT *, lost_principal * (100 - recovery_pct) + lost_interest * 100 AS cost,
               CASE k % 4 WHEN 1 THEN k - 1 WHEN 3 THEN k + 1 ELSE k END AS rounded_k
        FROM (SELECT *, unnest([0, 20, 40]) AS recovery_pct FROM grid)
        QUALIFY row_number() OVER (PARTITION BY model_name, recovery_pct ORDER BY cost, k) = 1)
"""

_ROC_POINTS_CTE = """
    points AS (
        SELECT model_name, score, defaulted,
               count(*) FILTER (defaulted) OVER downwards AS tp, count(*) FILTER (NOT defaulted) OVER downwards AS fp,
               count(*) FILTER (defaulted) OVER scorer AS p, count(*) FILTER (NOT defaulted) OVER scorer AS n,
               count(*) FILTER (defaulted) OVER (PARTITION BY model_name, score) AS tied
        FROM cases WINDOW scorer AS (PARTITION BY model_name), downwards AS (scorer ORDER BY score DESC))
"""

RANKING_METRICS = f"""
    {_CASES_CTE}, {_ROC_POINTS_CTE}
    SELECT model_name, count(*) AS n_cases, max(p) AS n_defaults, avg(score) AS mean_score,
           avg(defaulted::INT) AS default_rate, avg((tp - tied / 2) / nullif(p, 0)) FILTER (NOT defaulted) AS roc_auc,
           avg(tp / (tp + fp)) FILTER (defaulted) AS average_precision
    FROM points GROUP BY model_name
"""

ROC_POINTS = f"""
    {_CASES_CTE}, {_ROC_POINTS_CTE}
    SELECT DISTINCT model_name, score, tp AS true_positives, fp AS false_positives, tp / nullif(p, 0) AS tpr,
           fp / nullif(n, 0) AS fpr, tp / (tp + fp) AS precision_rate
    FROM points
"""

CALIBRATION_TABLE = f"""
    {_CASES_CTE},
    sorted AS (
        SELECT model_name, list(score ORDER BY score) AS scores, unnest(range(11)) * (count(*) - 1) AS tenths
        FROM cases GROUP BY model_name),
    edges AS (
        SELECT DISTINCT model_name, scores[tenths // 10 + 1]
               + coalesce((scores[tenths // 10 + 2] - scores[tenths // 10 + 1]) * (tenths % 10) / 10, 0) AS edge
        FROM sorted),
    bins AS (
        SELECT model_name, (row_number() OVER upwards)::INT AS bin_no, edge AS lower_edge,
               coalesce(lead(edge) OVER upwards, edge) AS upper_edge
        FROM edges WINDOW upwards AS (PARTITION BY model_name ORDER BY edge))
    SELECT model_name, bin_no, lower_edge, upper_edge, count(*) AS n_cases, avg(score) AS mean_score,
           avg(loan_status) AS default_rate
    FROM cases JOIN bins USING (model_name) WHERE score <= upper_edge AND (score > lower_edge OR bin_no = 1)
    GROUP BY ALL
"""

COST_PROFILE = f"""
    {_CASES_CTE}
    SELECT model_name, count(*) AS n_cases, avg(loan_int_rate) AS mean_int_rate,
           avg(loan_term_months) / 12 AS mean_term_years, avg(loan_amnt) AS mean_cost_fn,
           avg(interest) / 1200 AS mean_cost_fp,
           mean_cost_fp / nullif(mean_cost_fp + mean_cost_fn, 0) AS closed_form_threshold
    FROM cases GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
    {_CASES_CTE}, {_THRESHOLD_GRID_CTE}
    SELECT model_name, threshold, n_fn, n_fp, lost_principal / 1200 AS cost_fn, lost_interest / 1200 AS cost_fp,
           cost_fn + cost_fp AS total_cost
    FROM grid
"""

RECOVERY_SENSITIVITY = f"""
    {_CASES_CTE}, {_THRESHOLD_GRID_CTE}
    SELECT model_name, recovery_pct, threshold AS best_threshold, cost / 120000 AS total_cost,
           total_cost / n AS avg_cost
    FROM cheapest
"""

THRESHOLD_METRICS = f"""
    {_CASES_CTE}
    SELECT model_name, n_tp, n_fp, n_fn, n_tn, {_CLASSIFICATION_RATES}
    FROM (SELECT model_name, {_CONFUSION_AGGREGATES} FROM (SELECT *, 53 / 100 AS threshold FROM cases) GROUP BY model_name)
"""

THRESHOLD_COMPARISON = f"""
    {_CASES_CTE}, {_THRESHOLD_GRID_CTE}, {_ROC_POINTS_CTE},
    rules AS (
        SELECT DISTINCT model_name, 'naive' AS rule_name, 0.5::DOUBLE AS threshold FROM cases
        UNION ALL
        SELECT model_name, 'youden', first(score ORDER BY tp * n - fp * p DESC, score DESC) FROM points GROUP BY 1
        UNION ALL
        SELECT model_name, 'f1_max', first(threshold ORDER BY n_tp / (2 * n_tp + n_fp + n_fn) DESC, k)
        FROM grid GROUP BY 1
        UNION ALL
        SELECT model_name, 'recall_90', coalesce(max(threshold) FILTER (n_tp >= 9 * n_fn), 0.01) FROM grid GROUP BY 1
        UNION ALL
        SELECT model_name, 'min_cost', rounded_k / 200 FROM cheapest WHERE recovery_pct = 0)
    SELECT model_name, rule_name, threshold, {_CLASSIFICATION_RATES}
    FROM (SELECT model_name, rule_name, threshold, {_CONFUSION_AGGREGATES} FROM cases JOIN rules USING (model_name) GROUP BY ALL)
    WHERE n_tp + n_fn > 0 AND n_fp + n_tn > 0
"""

SELECT_DECISION_THRESHOLD = f"""
    WITH labelled AS MATERIALIZED ({LABELLED_ROWS}),
    cases AS MATERIALIZED (
        SELECT '' AS model_name, score, loan_status = 1 AS defaulted, {_COST_COLUMNS}
        FROM labelled JOIN ({released_scores_sql("labelled", "loan_id")}) USING (loan_id)),
    {_THRESHOLD_GRID_CTE}, best AS (SELECT * FROM cheapest WHERE recovery_pct = 0)
    SELECT count(*) AS n_loans, avg(defaulted::INT) AS default_rate, avg(score) AS mean_score,
           (SELECT threshold FROM best) AS best_threshold, (SELECT cost / 120000 / n FROM best) AS avg_cost,
           (SELECT rounded_k / 200 FROM best) AS recommended_threshold,
           (SELECT (n_fn + n_tn) / n FROM grid WHERE k = (SELECT rounded_k FROM best)) AS approval_rate,
           (SELECT threshold FROM cheapest WHERE recovery_pct = 20) AS threshold_recovery_20,
           (SELECT threshold FROM cheapest WHERE recovery_pct = 40) AS threshold_recovery_40
    FROM cases
"""
