"""Scheduled daily job that samples a small batch of synthetic applications from historical loan distributions.

The baseline contains only historical loans, so synthetic rows never affect later samples. Columns are
sampled independently, so a sampled ratio may be inconsistent with the sampled amount.
"""

from __future__ import annotations

import logging
import random
import secrets
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.lending import application_ref
from riskloom.functions.randomness import DEFAULT_SEED, standard_normal, uniform
from riskloom.functions.statistics import sample_stddev
from riskloom.operators.reshaping import unpivot_columns, with_column_share
from riskloom.plans.ingest import LOAN_VALUE_COLUMNS, prepare_upsert
from riskloom.schema import LOAN_TERMS
from riskloom.session import logged_job, stage
from riskloom.sources.loan_table import APPLICATION_REF, read_historical_loans
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BATCH_DATE = date(2026, 6, 15)
MIN_BATCH_SIZE = 50
MAX_BATCH_SIZE = 100

# Columns sampled from a normal distribution, mapped to their minimum allowed values.
LOWER_BOUNDS = {
    "loan_amnt": 1,
    "loan_int_rate": 0,
    "loan_percent_income": 0,
    "other_debt": 0,
    "debt_to_income_ratio": 0,
}
CATEGORICAL_COLUMNS = ("loan_intent", "loan_grade", "loan_term_months")
# Frequency-weighted sampling is equivalent to taking the value from a random baseline loan.
_RESAMPLED_COLUMNS = ("client_id", *CATEGORICAL_COLUMNS)

# Oversampling factor: expected candidates per draw. The probability of collecting too few is below 1e-40.
_CANDIDATES_PER_DRAW = 5


def _compute_baseline_stats(baseline_df: DataFrame) -> Row:
    """Compute non-null counts of the resampled columns and mean and stddev of the numeric columns in one pass."""
    numeric_df = baseline_df.withColumns(
        {name: F.col(name).cast("double") for name in LOWER_BOUNDS}
    )
    return numeric_df.agg(
        *[F.count(name).alias(name) for name in _RESAMPLED_COLUMNS],
        *[
            F.array(F.avg(name), sample_stddev(name)).alias(name)
            for name in LOWER_BOUNDS
        ],
    ).first()


def _resample_values(
    baseline_df: DataFrame, stats: Row, n_draws: int, seed: int
) -> dict[str, list[Any]]:
    """Sample ``n_draws`` values for each resampled column, uniformly with replacement.

    Each loan gets a random sort key, which defines a permutation without a global sort. Row indices
    are drawn with replacement, and the k-th distinct index maps to the loan with the k-th smallest
    key. Only the few loans with small keys need to be collected to the driver.
    """
    candidate_exprs = []
    for name in _RESAMPLED_COLUMNS:
        sort_key = uniform(seed, name, "loan_id")
        is_candidate = F.col(name).isNotNull() & (
            sort_key * stats[name] < _CANDIDATES_PER_DRAW * n_draws
        )
        candidate_exprs.append(
            F.when(is_candidate, F.struct(sort_key, name)).alias(name)
        )
    candidates = baseline_df.select(*candidate_exprs).dropna(how="all").collect()

    samples = {}
    for name in _RESAMPLED_COLUMNS:
        shuffled_values = (
            value for _, value in sorted(row[name] for row in candidates if row[name])
        )
        rng = random.Random(f"{seed} {name}")
        indices = [rng.randrange(max(stats[name], 1)) for _ in range(n_draws)]
        value_by_index = {
            index: next(shuffled_values, None) for index in dict.fromkeys(indices)
        }
        samples[name] = [value_by_index[index] for index in indices]
    return samples


def sample_applications(baseline_df: DataFrame, n_draws: int, seed: int) -> DataFrame:
    """Return ``n_draws`` synthetic applications numbered by ``draw_no``, or no rows if the baseline is empty."""
    stats = _compute_baseline_stats(baseline_df)
    column_types = {field.name: field.dataType for field in baseline_df.schema}

    def sample_clipped_normal(name: str) -> Column:
        (mean, stddev), decimal_type = stats[name], column_types[name]
        if mean is None:
            return F.lit(None)
        upper_bound = float(
            Decimal(10**decimal_type.precision - 1).scaleb(-decimal_type.scale)
        )
        value = mean + (stddev or 0.0) * standard_normal(seed, name, "id")
        return F.bround(
            F.least(F.greatest(value, F.lit(LOWER_BOUNDS[name])), F.lit(upper_bound)),
            decimal_type.scale,
        )

    exprs = {name: sample_clipped_normal(name) for name in LOWER_BOUNDS}
    for name, values in _resample_values(baseline_df, stats, n_draws, seed).items():
        exprs[name] = F.lit(values)[F.col("id")]
    draws_df = baseline_df.sparkSession.range(
        n_draws if stats["client_id"] else 0, numPartitions=1
    )
    return draws_df.select(
        F.col("id").alias("draw_no"),
        *[exprs[name].cast(column_types[name]).alias(name) for name in exprs],
    )


def ingest_sampled_batch(
    warehouse: Warehouse, day: date, seed: int | None
) -> DataFrame:
    """Sample and upsert the batch for ``day``. If ``seed`` is None, generate one and log it for reproducibility."""
    seed = secrets.randbits(32) if seed is None else seed
    n_draws = random.Random(seed).randint(MIN_BATCH_SIZE, MAX_BATCH_SIZE)
    log.info("sampling %d applications for %s with seed %d", n_draws, day, seed)
    latest_draws_df = (
        sample_applications(read_historical_loans(warehouse), n_draws, seed)
        .groupBy("client_id")
        .agg(
            F.max(F.struct("draw_no", *LOAN_TERMS)).alias("last"),
            F.count("*").cast("int").alias("n_draws"),
        )
        .select("client_id", "n_draws", "last.*", F.lit(day).alias("loan_date"))
        .withColumns(
            {
                APPLICATION_REF: application_ref("client_id", "loan_date"),
                "created_at": F.lit(day).cast("timestamp_ntz"),
            }
        )
    )
    upsert = prepare_upsert(warehouse, stage(latest_draws_df), order="draw_no")
    warehouse.publish(upsert.tables)
    return upsert.loans.select(APPLICATION_REF, "n_draws", *LOAN_VALUE_COLUMNS)


@logged_job("sampled ingest")
def daily_sampled_ingest(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    day: date = BATCH_DATE,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Sample 50 to 100 applications for ``day``, deduplicate to the latest draw per client, and upsert them."""
    return ingest_sampled_batch(
        Warehouse.for_job(spark, data_dir, target_dir), day, seed
    )


def sampling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline distributions for daily sampling: numeric moments and category frequencies."""
    baseline_df = read_historical_loans(Warehouse(spark, data_dir))
    numeric_df = baseline_df.select(
        *[F.col(name).cast("double") for name in LOWER_BOUNDS]
    )
    moment_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.avg(name).alias("mean_value"),
            sample_stddev(name).alias("std_value"),
        )
        for name in LOWER_BOUNDS
    ]
    moments_df = numeric_df.agg(F.array(*moment_exprs).alias("columns")).select(
        F.inline("columns")
    )
    by_category = unpivot_columns(baseline_df, CATEGORICAL_COLUMNS, "string").groupBy(
        "column_name", F.col("value").alias("category")
    )
    frequencies_df = with_column_share(
        by_category.agg(F.count("*").alias("n")), "n", "share"
    )
    return frequencies_df.unionByName(moments_df, allowMissingColumns=True)
