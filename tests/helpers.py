"""Test data builders and assertion helpers. All people, places and loans in the tests are synthetic."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import COLUMN_TYPES
from riskloom.sources.files import HadoopFileStore

NOON = datetime(2026, 6, 10, 12)

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DEFAULT_DEMOGRAPHICS = {
    "gender": "Female",
    "marital_status": "Single",
    "education_level": "PhD",
    "employment_type": "Full-time",
}
_DEFAULT_CREDIT_HISTORY = {
    "open_accounts": 3,
    "credit_utilization_ratio": 0.25,
    "past_delinquencies": 0,
}
_DEFAULT_CUSTOMER_PROFILE = {
    "age": 40,
    "income": 50_000,
    "home_ownership": "RENT",
    "emp_length": 5,
}
_DEFAULT_BUREAU_RECORD = {
    "default_on_file": "N",
    "cred_hist_length": 4,
    **_DEFAULT_CREDIT_HISTORY,
}
_DEFAULT_LOCATION = {"country": "UK", "state": "North", "city": "Aston"}
_DEFAULT_LOAN_TERMS = {
    "loan_intent": "MEDICAL",
    "loan_grade": "B",
    "loan_amnt": 1000,
    "loan_int_rate": 10,
    "loan_term_months": 12,
    "loan_percent_income": 0.02,
    "other_debt": 500,
    "debt_to_income_ratio": 0.03,
}

# A valid default row for each table. Tests override only the fields they need.
VALID_ROW_TEMPLATES = {
    "cities": {"city_id": 1, **_DEFAULT_LOCATION, "latitude": 52, "longitude": -1},
    "customers": {
        "client_id": "A",
        **_DEFAULT_CUSTOMER_PROFILE,
        **_DEFAULT_DEMOGRAPHICS,
        "city_id": 1,
        "created_at": NOON,
    },
    "credit_bureau": {"client_id": "A", **_DEFAULT_BUREAU_RECORD},
    "loans": {
        "client_id": "A",
        **_DEFAULT_LOAN_TERMS,
        "loan_status": 0,
        "loan_date": date(2025, 1, 15),
        "data_source": "historical",
        "created_at": datetime(2026, 1, 1),
    },
    "raw_applications": {
        **{
            f"person_{name}": value for name, value in _DEFAULT_CUSTOMER_PROFILE.items()
        },
        **_DEFAULT_DEMOGRAPHICS,
        **_DEFAULT_LOCATION,
        "city_latitude": 52,
        "city_longitude": -1,
        "cb_person_default_on_file": "N",
        "cb_person_cred_hist_length": 4,
        **_DEFAULT_CREDIT_HISTORY,
        **_DEFAULT_LOAN_TERMS,
        "loan_status": 0,
        "loan_to_income_ratio": 0.02,
    },
    "daily_applications": {
        "received_at": NOON,
        "application_date": NOON.date(),
        "client_id": "A",
        **_DEFAULT_LOAN_TERMS,
    },
    "application_forms": {
        "submitted_at": NOON,
        **_DEFAULT_LOAN_TERMS,
        **_DEFAULT_CUSTOMER_PROFILE,
        **_DEFAULT_BUREAU_RECORD,
        **_DEFAULT_DEMOGRAPHICS,
        "country": "UK",
    },
    "loan_scores": {"model_name": "agency", "scored_at": NOON},
    "export_lines": {"file_name": "export.csv"},
}


def _to_arrow_type(data_type):
    if data_type.startswith("decimal"):
        return pa.decimal128(*map(int, data_type.strip("decimal()").split(",")))
    if data_type.startswith("struct"):
        return pa.struct(
            [
                (field.split(":")[0].strip(), pa.float64())
                for field in data_type[7:-1].split(",")
            ]
        )
    if data_type.startswith("array"):
        return pa.list_(_to_arrow_type(data_type[6:-1]))
    aliases = dict(
        bigint="int64",
        int="int32",
        smallint="int16",
        date="date32",
        timestamp_ntz="timestamp[us]",
    )
    return pa.type_for_alias(aliases.get(data_type, data_type))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        columns = {}
        for column, data_type in COLUMN_TYPES[name].items():
            values = [
                (VALID_ROW_TEMPLATES.get(name, {}) | row).get(column) for row in rows
            ]
            if data_type.startswith("decimal"):
                values = [
                    None if value is None else Decimal(str(value)) for value in values
                ]
            columns[column] = pa.array(values, _to_arrow_type(data_type))
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table(columns),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def loans(*rows):
    """Build loan rows with sequential IDs starting at 1, unless a row sets its own."""
    return [
        {"loan_id": i, "application_ref": f"ref-{i}"} | row
        for i, row in enumerate(rows, 1)
    ]


def make_raw_applications(*rows):
    """Build source rows numbered from 1, each with a distinct client ID unless the row sets its own."""
    return [
        {"source_row": i, "client_id": f"C{i}"} | row for i, row in enumerate(rows, 1)
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in COLUMN_TYPES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal ignoring order, comparing doubles to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(left, float)
                and right is not None
                and math.isclose(left, right, abs_tol=1e-11)
            )
            assert (
                is_close or left == right
            ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame matches the query result on the columns the query returns."""
    columns, expected = run_sql(data_dir, sql)
    assert_same_rows(df.select(*columns).collect(), expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(commit_no, after=False):
    """Simulate a crash just before, or just after, a job's ``commit_no``-th commit takes effect."""
    original_commit = HadoopFileStore.create_atomically
    commit_counter = count(1)

    def commit_or_crash(*args, **kwargs):
        should_crash = next(commit_counter) == commit_no
        if after or not should_crash:
            original_commit(*args, **kwargs)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(HadoopFileStore, "create_atomically", commit_or_crash):
        yield


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
