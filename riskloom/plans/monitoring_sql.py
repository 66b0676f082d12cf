"""DuckDB SQL reference queries for feature drift and the backtest of released models."""

from riskloom.features import AT_APPLICATION, get_features
from riskloom.ml.bundles import RELEASED_BUNDLES
from riskloom.plans.profiling_sql import CATEGORICAL_FEATURES
from riskloom.plans.scoring_sql import released_scores_sql
from riskloom.plans.views_sql import LABELLED_ROWS, ML_FEATURES


def _unpivot_features_sql(table: str, period_expr: str) -> str:
    return " UNION ALL ".join(
        (
            f"SELECT {period_expr} AS week_start, '{name}' AS feature, NULL::DOUBLE AS number, {name} AS text FROM {table}"
            if name in CATEGORICAL_FEATURES
            else f"SELECT {period_expr}, '{name}', IF(isnan({name}::DOUBLE), NULL, {name}::DOUBLE), NULL FROM {table}"
        )
        for name in get_features(AT_APPLICATION)
    )


APPLICATION_DRIFT = f"""
    WITH features AS MATERIALIZED ({ML_FEATURES}), forms AS MATERIALIZED (SELECT DISTINCT * FROM application_forms),
    book AS MATERIALIZED ({_unpivot_features_sql("features", "NULL::DATE")}),
    known AS (
        SELECT feature, list(DISTINCT text) AS texts,
               coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS numbers
        FROM book GROUP BY feature),
    scales AS (
        SELECT feature, texts, numbers[1] AS lowest, numbers[-1] AS highest,
               list_transform(range(1, 10), lambda k: numbers[(k * len(numbers) + 9) // 10]) AS edges
        FROM known),
    binned AS (
        SELECT feature, week_start,
               CASE WHEN number IS NOT NULL THEN 'decile ' || len(list_filter(edges, lambda edge: edge < number))
                    WHEN text IS NULL THEN 'missing' WHEN list_contains(texts, text) THEN '= ' || text
                    ELSE 'other' END AS bin,
               bin = 'other' OR (number IS NOT NULL AND (number BETWEEN lowest AND highest) IS NOT TRUE) AS is_unseen
        FROM (FROM book UNION ALL {_unpivot_features_sql("forms", "date_trunc('week', submitted_at)::DATE")})
        JOIN scales USING (feature)),
    shares AS MATERIALIZED (
        SELECT feature, week_start, bin, count(*) AS n, count(*) FILTER (is_unseen) AS n_unseen,
               count(*) / sum(count(*)) OVER (PARTITION BY feature, week_start) AS share
        FROM binned GROUP BY feature, week_start, bin),
    compared AS (
        SELECT feature, week_start, bin, n, n_unseen, greatest(share, 0.0001) AS f, greatest(base, 0.0001) AS b
        FROM (SELECT DISTINCT feature, week_start FROM shares WHERE week_start IS NOT NULL)
        JOIN (SELECT feature, bin, max(share) FILTER (week_start IS NULL) AS base FROM shares GROUP BY ALL)
            USING (feature)
        LEFT JOIN shares USING (feature, week_start, bin))
    SELECT feature, week_start, sum(n)::BIGINT AS n_forms,
           coalesce(sum(n) FILTER (bin = 'missing'), 0)::BIGINT AS n_missing, sum(n_unseen)::BIGINT AS n_unseen,
           sum((f - b) * ln(f / b)) AS psi
    FROM compared GROUP BY feature, week_start
"""

_SCORES = " UNION ALL ".join(
    f"SELECT '{name}' AS bundle_name, * FROM ({released_scores_sql('labelled', 'loan_id', feature_set)})"
    for feature_set, name in RELEASED_BUNDLES.items()
)

RELEASED_MODEL_METRICS = f"""
    WITH labelled AS MATERIALIZED ({LABELLED_ROWS}),
    cases AS (
        SELECT bundle_name, unnest([strftime(loan_date, '%Y-%m'), 'all']) AS period, score, loan_status
        FROM ({_SCORES}) JOIN loans USING (loan_id)),
    ranked AS (
        SELECT *, avg(loan_status) OVER from_top AS precision_rate,
               sum(loan_status) OVER from_top - sum(loan_status) OVER (PARTITION BY bundle_name, period, score) / 2
                   AS defaults_above
        FROM cases WINDOW from_top AS (PARTITION BY bundle_name, period ORDER BY score DESC)),
    measured AS (
        SELECT bundle_name, period, count(*) AS n_loans, avg(score) AS mean_score, avg(loan_status) AS base_rate,
               avg(defaults_above) FILTER (loan_status = 0) / nullif(sum(loan_status), 0) AS roc_auc,
               IF(min(loan_status) = 0, avg(precision_rate) FILTER (loan_status = 1), NULL) AS pr_auc
        FROM ranked GROUP BY bundle_name, period)
    SELECT measured.*, pr_auc / base_rate AS lift, roc_auc - metrics.roc_auc AS roc_auc_gap,
           pr_auc - metrics.pr_auc AS pr_auc_gap, abs(roc_auc_gap) < 0.02 AND abs(pr_auc_gap) < 0.02 AS agrees
    FROM measured JOIN model_bundles USING (bundle_name)
"""
