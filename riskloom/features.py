"""Column roles in the training view and the feature sets available to models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

LABEL = "loan_status"
IDENTIFIERS = ("loan_id", "client_id")

# The columns of the training view, in order.
VIEW_COLUMNS = (
    "loan_id",
    "client_id",
    "loan_intent",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "debt_to_income_ratio",
    "loan_status",
    "age",
    "income",
    "home_ownership",
    "emp_length",
    "default_on_file",
    "cred_hist_length",
    "credit_utilization_ratio",
    "past_delinquencies",
    "country",
    "loan_term_months",
    "other_debt",
    "gender",
    "marital_status",
    "education_level",
    "employment_type",
    "open_accounts",
)
FEATURES = tuple(
    column for column in VIEW_COLUMNS if column not in (*IDENTIFIERS, LABEL)
)

# Protected attributes must not be used in credit decisions.
PROTECTED_FEATURES = ("gender", "marital_status")
# Underwriting sets these after the decision, so they would leak its outcome into an application model.
POST_DECISION_FEATURES = ("loan_grade", "loan_int_rate")

PORTFOLIO = "portfolio"
AT_APPLICATION = "at_application"
EXCLUDED_FEATURES = {
    PORTFOLIO: PROTECTED_FEATURES,
    AT_APPLICATION: PROTECTED_FEATURES + POST_DECISION_FEATURES,
}
FEATURE_SETS = tuple(EXCLUDED_FEATURES)


def get_features(feature_set: str) -> tuple[str, ...]:
    """Return the features in the named set, in training view order."""
    if feature_set not in EXCLUDED_FEATURES:
        raise ValueError(
            f"unknown feature set {feature_set!r}; choose from {', '.join(FEATURE_SETS)}"
        )
    return tuple(
        feature for feature in FEATURES if feature not in EXCLUDED_FEATURES[feature_set]
    )


@dataclass(frozen=True)
class FeatureTypes:
    """Feature names split into numeric and categorical."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.numeric and not self.categorical:
            raise ValueError("the list of feature columns is empty")
        if overlap := sorted(set(self.numeric) & set(self.categorical)):
            raise ValueError(
                f"listed as both numeric and categorical: {', '.join(overlap)}"
            )

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] | None = None) -> FeatureTypes:
        """Infer the types of ``features`` from the schema of ``df``. Defaults to all columns except ids and label."""
        if features is None:
            features = [
                column for column in df.columns if column not in (*IDENTIFIERS, LABEL)
            ]
        numeric = tuple(
            name
            for name in features
            if isinstance(df.schema[name].dataType, NumericType)
        )
        return cls(numeric, tuple(name for name in features if name not in numeric))
