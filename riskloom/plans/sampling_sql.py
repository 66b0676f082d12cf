"""DuckDB SQL equivalent of the sampling baseline."""

from riskloom.plans.sampling import CATEGORICAL_COLUMNS, LOWER_BOUNDS

_FREQUENCIES = [f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS category, count(*) AS n,
           count(*) / sum(count(*)) OVER () AS share, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS std_value
    FROM loans WHERE data_source = 'historical' AND {name} IS NOT NULL GROUP BY {name}
    """ for name in CATEGORICAL_COLUMNS]
_MOMENTS = [f"""
    SELECT '{name}', NULL, count({name}), NULL, avg({name}), stddev_samp({name})
    FROM loans WHERE data_source = 'historical'
    """ for name in LOWER_BOUNDS]

SAMPLING_BASELINE = " UNION ALL ".join(_FREQUENCIES + _MOMENTS)
