"""Schemas and constraints for the warehouse tables and input tables."""

from __future__ import annotations

from dataclasses import dataclass

HISTORICAL_SOURCE = "historical"
DAILY_SOURCE = "synthetic_daily"

MAX_AGE = 100
MIN_WORKING_AGE = 14


@dataclass(frozen=True)
class Field:
    """A column definition. ``check`` is a SQL CHECK constraint, which passes when it evaluates to true or null."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    check: str | None = None


def _index_by_name(*fields: Field) -> dict[str, Field]:
    return {field.name: field for field in fields}


# Column types, maximum lengths and constraints of the four warehouse tables.
TABLE_SCHEMAS = {
    "cities": _index_by_name(
        Field("city_id", "bigint", required=True),
        Field("country", "string", required=True, max_length=50),
        Field("state", "string", required=True, max_length=50),
        Field("city", "string", required=True, max_length=50),
        Field("latitude", "decimal(9,6)", required=True),
        Field("longitude", "decimal(9,6)", required=True),
    ),
    "customers": _index_by_name(
        Field("client_id", "string", required=True, max_length=20),
        Field("age", "smallint", required=True, check=f"age BETWEEN 18 AND {MAX_AGE}"),
        Field("income", "decimal(14,2)", required=True, check="income >= 0"),
        Field(
            "home_ownership",
            "string",
            required=True,
            max_length=20,
            check="home_ownership IN ('RENT', 'OWN', 'MORTGAGE', 'OTHER')",
        ),
        Field(
            "emp_length",
            "decimal(5,2)",
            check=f"emp_length BETWEEN 0 AND age - {MIN_WORKING_AGE}",
        ),
        Field("gender", "string", max_length=10),
        Field("marital_status", "string", max_length=20),
        Field("education_level", "string", max_length=20),
        Field("employment_type", "string", max_length=20),
        Field("city_id", "bigint"),
        Field("created_at", "timestamp_ntz", required=True),
    ),
    "credit_bureau": _index_by_name(
        Field("client_id", "string", required=True, max_length=20),
        Field(
            "default_on_file",
            "string",
            required=True,
            max_length=1,
            check="default_on_file IN ('Y', 'N')",
        ),
        Field(
            "cred_hist_length", "smallint", required=True, check="cred_hist_length >= 0"
        ),
        Field("open_accounts", "smallint", check="open_accounts >= 0"),
        Field(
            "credit_utilization_ratio",
            "decimal(5,4)",
            check="credit_utilization_ratio BETWEEN 0 AND 1",
        ),
        Field("past_delinquencies", "smallint", check="past_delinquencies >= 0"),
    ),
    "loans": _index_by_name(
        Field("loan_id", "bigint", required=True),
        Field("application_ref", "string", required=True, max_length=64),
        Field("client_id", "string", required=True, max_length=20),
        Field("loan_intent", "string", max_length=30),
        Field(
            "loan_grade",
            "string",
            max_length=1,
            check="loan_grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')",
        ),
        Field("loan_amnt", "decimal(14,2)", required=True, check="loan_amnt > 0"),
        Field("loan_int_rate", "decimal(5,2)"),
        Field(
            "loan_term_months", "smallint", check="loan_term_months IN (12, 24, 36, 60)"
        ),
        Field("loan_status", "smallint", check="loan_status IN (0, 1)"),
        Field("loan_percent_income", "decimal(6,4)"),
        Field("other_debt", "decimal(14,2)"),
        Field("debt_to_income_ratio", "decimal(6,4)"),
        Field("loan_date", "date", required=True),
        Field(
            "data_source",
            "string",
            required=True,
            max_length=16,
            check=f"data_source IN ('{HISTORICAL_SOURCE}', '{DAILY_SOURCE}')",
        ),
        Field("created_at", "timestamp_ntz", required=True),
    ),
}

LOAN_FIELDS = TABLE_SCHEMAS["loans"]
CITY_NATURAL_KEY = ("country", "state", "city")

# Application columns that describe the requested loan.
LOAN_TERMS = (
    "loan_intent",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_term_months",
    "loan_percent_income",
    "other_debt",
    "debt_to_income_ratio",
)

# Columns of the denormalized source spreadsheet, in export order.
RAW_COLUMN_TYPES = {
    "client_id": "string",
    "person_age": "double",
    "person_income": "double",
    "person_home_ownership": "string",
    "person_emp_length": "double",
    "gender": "string",
    "marital_status": "string",
    "education_level": "string",
    "employment_type": "string",
    "country": "string",
    "state": "string",
    "city": "string",
    "city_latitude": "double",
    "city_longitude": "double",
    "cb_person_default_on_file": "string",
    "cb_person_cred_hist_length": "int",
    "open_accounts": "int",
    "credit_utilization_ratio": "double",
    "past_delinquencies": "int",
    "loan_intent": "string",
    "loan_grade": "string",
    "loan_amnt": "double",
    "loan_int_rate": "double",
    "loan_term_months": "int",
    "loan_status": "int",
    "loan_percent_income": "double",
    "other_debt": "double",
    "debt_to_income_ratio": "double",
    "loan_to_income_ratio": "double",
}


def _map_raw_columns_to_fields() -> dict[str, Field]:
    fields_by_name = {
        name: field
        for table_schema in TABLE_SCHEMAS.values()
        for name, field in table_schema.items()
    }
    return {
        column: fields_by_name[column.removeprefix(prefix)]
        for column in RAW_COLUMN_TYPES
        for prefix in ("person_", "cb_person_", "city_")
        if column.removeprefix(prefix) in fields_by_name
    }


# Excludes loan_to_income_ratio, which duplicates loan_percent_income and is not stored.
RAW_COLUMN_FIELDS = _map_raw_columns_to_fields()


@dataclass(frozen=True)
class FormField:
    """An application form field whose value must be a number within ``limits`` or one of ``options``."""

    name: str
    type: str
    limits: tuple[float, float] | None = None
    options: tuple[str | int, ...] = ()


# Application form fields and their allowed values.
FORM_FIELDS = (
    FormField(
        "loan_intent",
        "string",
        options=(
            "DEBTCONSOLIDATION",
            "EDUCATION",
            "HOMEIMPROVEMENT",
            "MEDICAL",
            "PERSONAL",
            "VENTURE",
        ),
    ),
    FormField("loan_amnt", "double", limits=(500, 40_000)),
    FormField("loan_percent_income", "double", limits=(0, 1)),
    FormField("debt_to_income_ratio", "double", limits=(0, 1.2)),
    FormField("age", "int", limits=(18, MAX_AGE)),
    FormField("income", "double", limits=(0, 10_000_000)),
    FormField("home_ownership", "string", options=("MORTGAGE", "OTHER", "OWN", "RENT")),
    FormField("emp_length", "double", limits=(0, 60)),
    FormField("default_on_file", "string", options=("N", "Y")),
    FormField("cred_hist_length", "int", limits=(0, 30)),
    FormField("credit_utilization_ratio", "double", limits=(0, 1)),
    FormField("past_delinquencies", "int", limits=(0, 20)),
    FormField("country", "string", options=("Canada", "UK", "USA")),
    FormField("loan_term_months", "int", options=(12, 24, 36, 60)),
    FormField("other_debt", "double", limits=(0, 2_000_000)),
    FormField(
        "education_level",
        "string",
        options=("Bachelor", "High School", "Master", "PhD"),
    ),
    FormField(
        "employment_type",
        "string",
        options=("Full-time", "Part-time", "Self-employed", "Unemployed"),
    ),
    FormField("open_accounts", "int", limits=(0, 20)),
)

COLUMN_TYPES = {
    **{
        table: {name: field.type for name, field in fields.items()}
        for table, fields in TABLE_SCHEMAS.items()
    },
    "raw_applications": {"source_row": "bigint", **RAW_COLUMN_TYPES},
    "export_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "daily_applications": {
        "arrival_id": "bigint",
        "received_at": "timestamp_ntz",
        "application_date": "date",
        "client_id": "string",
        **{name: LOAN_FIELDS[name].type for name in LOAN_TERMS},
    },
    "application_forms": {
        "form_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **{field.name: field.type for field in FORM_FIELDS},
    },
    "loan_scores": {
        "score_id": "bigint",
        "loan_id": "bigint",
        "model_name": "string",
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
    "model_bundles": {
        "bundle_name": "string",
        "feature_set": "string",
        "feature_names": "array<string>",
        "trained_at": "timestamp_ntz",
        "trained_on_n_rows": "bigint",
        "metrics": "struct<roc_auc: double, pr_auc: double, roc_auc_std: double, pr_auc_std: double>",
        # Bundles saved by other tools lack the remaining columns, which then read as null.
        "metrics_method": "string",
        "holdout_metrics": "struct<roc_auc: double, pr_auc: double>",
        "positive_weight": "double",
        "threshold": "double",
        "training_marks": "array<bigint>",
    },
    "model_inputs": {
        "bundle_name": "string",
        "input_no": "int",
        "input_name": "string",
        "feature": "string",
        "kind": "string",
        "category": "string",
        "center": "double",
        "spread": "double",
    },
    "model_nodes": {
        "bundle_name": "string",
        "tree_no": "int",
        "node_no": "int",
        "input_no": "int",
        "split_value": "double",
        "leaf_value": "double",
        "cover": "bigint",
    },
}

# Explicit DDL schema for every table that can be read from Parquet. Schemas are never inferred.
TABLE_DDL = {
    table: ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    for table, columns in COLUMN_TYPES.items()
}
