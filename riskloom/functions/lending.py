"""Column expressions for lending: loan filters, keys, totals and decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.features import LABEL
from riskloom.schema import DAILY_SOURCE, HISTORICAL_SOURCE

# Decision threshold of the application model: scores at or above it are rejected.
OPERATING_THRESHOLD = 0.53

APPROVE = "APPROVE"
REJECT = "REJECT"
INVALID = "INVALID"
INCOMPLETE = "INCOMPLETE"


def is_historical() -> Column:
    return F.col("data_source") == HISTORICAL_SOURCE


def is_daily() -> Column:
    return F.col("data_source") == DAILY_SOURCE


def is_labelled() -> Column:
    """Check whether the loan has a known outcome: repaid (0) or defaulted (1)."""
    return F.col(LABEL).isin(0, 1)


def application_ref(client_id_col: str, date_col: str) -> Column:
    """Build the upsert key. A client has one application per day, and later submissions update it."""
    natural_key = F.concat(
        F.col(client_id_col), F.lit("-"), F.col(date_col).cast("string")
    )
    return F.substring(F.sha2(natural_key, 256), 1, 32)


def sum_amount(amount_col: str = "loan_amnt") -> Column:
    """Return the exact sum of an amount column, or 0 if there are no rows."""
    return F.coalesce(F.sum(amount_col), F.lit(0)).cast("decimal(38,2)")


def margin_to_probability(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def score_to_decision(score: Column, threshold: float) -> Column:
    """Reject scores at or above ``threshold`` and approve the rest. A null score returns null."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"the threshold must lie within 0..1, not {threshold}")
    return F.when(score >= threshold, REJECT).when(score < threshold, APPROVE)
