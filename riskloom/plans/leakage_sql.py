"""DuckDB SQL equivalents of the leakage scans, computed one feature or feature pair at a time."""

from riskloom.plans.profiling_sql import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from riskloom.plans.views_sql import LABELLED_ROWS, ML_FEATURES

_LABELLED_CTE = f"WITH scanned AS MATERIALIZED ({LABELLED_ROWS})"

SEPARATION_SCAN = _LABELLED_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_groups, min(pct) AS min_default_pct, max(pct) AS max_default_pct,
           max(pct) - min(pct) AS spread_pp
    FROM (SELECT 100 * avg(loan_status) AS pct FROM scanned WHERE {name} IS NOT NULL GROUP BY {name})
    """ for name in CATEGORICAL_FEATURES)

# AUC via the Mann-Whitney U statistic, computed from the mid-ranks of the defaulted loans.
SINGLE_FEATURE_AUC = _LABELLED_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_rows,
           (avg(mid_rank) FILTER (loan_status = 1) - (sum(loan_status) + 1) / 2) / sum(1 - loan_status) AS auc,
           abs(auc - 0.5) AS separation_strength
    FROM (SELECT loan_status, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
          FROM scanned WHERE {name} IS NOT NULL WINDOW upwards AS (ORDER BY {name}))
    HAVING count(DISTINCT mid_rank) > 1 AND count(DISTINCT loan_status) = 2
    """ for name in NUMERIC_FEATURES)

_NUMERIC_CASTS = ", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)
_VARIANCE_RATIOS = " UNION ALL ".join(f"""
    SELECT '{name}' AS categorical_feature, numeric_feature, count(variance) FILTER (category IS NOT NULL) AS n_groups,
           avg(variance) FILTER (category IS NOT NULL) / nullif(max(variance) FILTER (is_overall), 0) AS variance_ratio
    FROM (SELECT numeric_feature, category, grouping(category) = 1 AS is_overall, var_samp(value) AS variance
          FROM (SELECT {name} AS category, {_NUMERIC_CASTS} FROM scanned)
          UNPIVOT INCLUDE NULLS (value FOR numeric_feature IN ({", ".join(NUMERIC_FEATURES)}))
          GROUP BY numeric_feature, ROLLUP (category))
    GROUP BY numeric_feature
    """ for name in CATEGORICAL_FEATURES)

VARIANCE_RATIO_SCAN = f"""
    WITH scanned AS MATERIALIZED ({ML_FEATURES})
    SELECT *, variance_ratio IS NOT NULL AND row_number() OVER (
               ORDER BY variance_ratio NULLS LAST, categorical_feature, numeric_feature) <= 10 AS in_top_ten
    FROM ({_VARIANCE_RATIOS})
"""

LEAKAGE_AUDIT = f"""
    {_LABELLED_CTE}, pairs AS MATERIALIZED ({_VARIANCE_RATIOS})
    SELECT feature, IF(feature IN {CATEGORICAL_FEATURES}, 'categorical', 'numeric') AS kind, spread_pp, auc,
           (SELECT min(variance_ratio) FROM pairs WHERE feature IN (categorical_feature, numeric_feature))
               AS lowest_variance_ratio,
           feature NOT IN ('gender', 'marital_status') AS in_portfolio,
           in_portfolio AND feature NOT IN ('loan_grade', 'loan_int_rate') AS in_at_application
    FROM (SELECT unnest({CATEGORICAL_FEATURES + NUMERIC_FEATURES}) AS feature)
    LEFT JOIN ({SEPARATION_SCAN}) USING (feature) LEFT JOIN ({SINGLE_FEATURE_AUC}) USING (feature)
"""
