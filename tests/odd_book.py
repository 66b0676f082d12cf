"""A small synthetic edge-case dataset with deliberate nulls, ties, duplicates and constraint violations."""

import random
from datetime import date, timedelta
from math import nan

from riskloom.features import get_features
from riskloom.ml.bundles import RELEASED_BUNDLES
from tests.helpers import NOON, write_tables

N_CLIENTS = 90
N_LOANS = 400

# BROKER is a hot key with a third of the rows. The last two IDs differ from a real one only in case or whitespace.
_CLIENT_IDS = ["BROKER"] * 45 + [f"C{i}" for i in range(N_CLIENTS)] + ["c1", "C1 "]
_TEXT_VALUES = [
    "MEDICAL",
    "MEDICAL",
    "VENTURE",
    "medical",
    " MEDICAL",
    "",
    'it\'s, "odd" \\',
    "é",
    "é",
    "😀",
    None,
]
_LOAN_TERM_CHOICES = {
    "loan_intent": [*_TEXT_VALUES, "x" * 31],
    "loan_grade": [*"AABBCDG", "a", "", None],
    "loan_amnt": [500, 1000, 1000, 2500.55, 9000, 40_000, 0, -10],
    "loan_int_rate": [5, 7.5, 7.5, 10.99, 11, 11.01, 99, None],
    "loan_term_months": [12, 24, 36, 36, 60, 48, None],
    "loan_percent_income": [0, 0.1, 0.25, 1, None],
    "debt_to_income_ratio": [0.1, 0.3, 0.4, 1.2],
}


def _generate_random_rows(rng, n_rows, choices):
    return [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(n_rows)
    ]


def _generate_mutated_rows(rng, n_rows, choices):
    """Generate rows that override only three columns of the valid row template, so that some stay valid."""
    return [
        {column: rng.choice(choices[column]) for column in rng.sample(list(choices), 3)}
        for _ in range(n_rows)
    ]


def _with_sequential_ids(rows, column, step=7):
    return [row | {column: step * i} for i, row in enumerate(rows, 1)]


def _with_labels(rng, rows):
    """Add noisy labels in which loans with a high loan-to-income ratio mostly default, giving models a signal."""

    def sample_label(row):
        likely_label = int((row.get("loan_percent_income") or 0) >= 0.25)
        return rng.choice([likely_label] * 8 + [0, 1, 2, None])

    return [row | {"loan_status": sample_label(row)} for row in rows]


def _with_duplicates(rng, rows):
    return rows + [rows[0]] * (len(rows) // 2) + rng.sample(rows, 10)


def make_small_bundle(name, feature_set):
    """Build a three-tree model bundle. One tree splits twice on an input, one is a single leaf, and none uses the last input."""
    inputs = [
        ("loan_amnt", "loan_amnt", "scaled", "", 1000.0, 500.0),
        ("age", "age", "scaled", "", 40.0, 10.0),
        ("loan_intent_MEDICAL", "loan_intent", "one_hot", "MEDICAL", 0.0, 1.0),
        ("loan_intent_odd", "loan_intent", "one_hot", _TEXT_VALUES[6], 0.0, 1.0),
        ("income", "income", "scaled", "", 0.0, 1.0),
    ]
    nodes = [
        (0, 1, 0, 0.0, 0.0, 100),
        (0, 2, -1, 0.0, -0.9, 30),
        (0, 3, 2, 0.5, 0.0, 70),
        (0, 6, 0, 4.0, 0.0, 45),
        (0, 7, -1, 0.0, 0.4, 25),
        (0, 12, -1, 0.0, -0.2, 35),
        (0, 13, 1, -1.0, 0.0, 10),
        (0, 26, -1, 0.0, 1.5, 3),
        (0, 27, -1, 0.0, 0.7, 7),
        (1, 1, -1, 0.0, 0.05, 100),
        (2, 1, 3, 0.5, 0.0, 100),
        (2, 2, 1, 0.0, 0.0, 90),
        (2, 3, -1, 0.0, -0.6, 10),
        (2, 4, -1, 0.0, 0.3, 40),
        (2, 5, -1, 0.0, -0.1, 50),
    ]
    bundle_key = {"bundle_name": name}
    input_columns = ("input_name", "feature", "kind", "category", "center", "spread")
    node_columns = (
        "tree_no",
        "node_no",
        "input_no",
        "split_value",
        "leaf_value",
        "cover",
    )
    metadata = {
        "feature_set": feature_set,
        "feature_names": list(get_features(feature_set)),
        "trained_at": NOON,
        "trained_on_n_rows": 100,
        "metrics": {"roc_auc": 0.8, "pr_auc": 0.6},
    }
    return {
        "model_bundles": [bundle_key | metadata],
        "model_inputs": [
            bundle_key | {"input_no": i} | dict(zip(input_columns, row))
            for i, row in enumerate(inputs)
        ],
        "model_nodes": [bundle_key | dict(zip(node_columns, row)) for row in nodes],
    }


def write_edge_case_tables(data_dir):
    rng = random.Random(5)
    dates = [
        date(2024, 2, 1) + timedelta(days=offset)
        for offset in (0, 1, 28, 40, 45, 59, 70)
    ]
    timestamps = [NOON + timedelta(hours=hours) for hours in (0, 11.999, 12, 100)]
    clients = [
        {"client_id": client_id} for client_id in dict.fromkeys(_CLIENT_IDS[:-2])
    ]

    customers = _generate_random_rows(
        rng,
        len(clients),
        {
            "age": [-5, 5, 18, 20, 29, 30, 30, 100, 144],
            "income": [0, 30_000, 30_000, 52_000.01, 1_000_000, 2_500_000],
            "home_ownership": ["RENT", "OWN", "rent", "x" * 21],
            "emp_length": [0, 4, 6, 6.01, -1, None],
            "gender": [None],
            "city_id": [1, 1, 2, 3, 4, 99, None],
        },
    )
    bureau_rows = _generate_random_rows(
        rng,
        len(clients) - 5,
        {
            "default_on_file": ["N", "N", "Y", "y"],
            "credit_utilization_ratio": [0, 0.5, 0.5, 1, 1.2, None],
            "open_accounts": [None],
            "past_delinquencies": [0, 0, 1, -1, None],
        },
    )
    loan_choices = {
        **_LOAN_TERM_CHOICES,
        "client_id": _CLIENT_IDS,
        "loan_date": dates,
        "data_source": ["historical"] * 6 + ["synthetic_daily", "Historical"],
    }
    loans = _with_sequential_ids(
        _with_labels(rng, _generate_random_rows(rng, N_LOANS, loan_choices)), "loan_id"
    )
    raw_choices = {
        **_LOAN_TERM_CHOICES,
        "client_id": ["SAME", "SAME", "x" * 21, "", None],
        "person_age": [17.49, 17.5, 22, 100, 100.4, 144, -40_000, nan, None],
        "person_emp_length": [0, 8, 8.005, 26, 26.004, 123, -0.004, -1, nan, None],
        "person_income": [0.005, -0.004, 1.005, 1e12, 1e300, nan],
        "loan_int_rate": [2.675, 10.995, -1.5, 999.995, 1e20, nan, None],
        "city": ["Aston", "aston", "Brill", None],
        "city_latitude": [52.0000005, 53, 1000, nan],
        "open_accounts": [-1, 40_000, None],
    }
    raw_rows = _with_sequential_ids(
        _with_labels(rng, _generate_mutated_rows(rng, 300, raw_choices)), "source_row"
    )
    feed_choices = {
        **_LOAN_TERM_CHOICES,
        "client_id": [*_CLIENT_IDS, None],
        "application_date": [*dates, None],
        "received_at": timestamps,
    }
    form_choices = {
        **_LOAN_TERM_CHOICES,
        "submitted_at": timestamps,
        "age": [17, 18, 30, 100, None],
        "emp_length": [0, 26, 26.5, 61, nan],
        "country": ["USA", "usa", None],
    }
    score_choices = {
        "loan_id": [row["loan_id"] for row in loans] + [1],
        "model_name": ["fine", "fine", "Fine", ""],
        "score": [
            0,
            0.005,
            0.01,
            0.145,
            0.29,
            0.53,
            0.53,
            0.53,
            0.57,
            0.58,
            0.99,
            1,
            -1,
            999,
            nan,
            None,
        ],
    }
    repaid_loans = [
        row
        for row in loans
        if row["loan_status"] == 0 and row["data_source"] == "historical"
    ]
    scores = _generate_random_rows(rng, 900, score_choices)
    scores += [
        {"model_name": "smooth", "loan_id": row["loan_id"], "score": rng.random()}
        for row in loans
    ]
    scores += [
        {"model_name": "flat", "loan_id": row["loan_id"], "score": 0.5} for row in loans
    ]
    scores += [
        {"model_name": "few", "loan_id": row["loan_id"], "score": i / 7}
        for i, row in enumerate(repaid_loans[:3])
    ]
    scores += [
        {"model_name": "one", "loan_id": repaid_loans[0]["loan_id"], "score": 0.3}
    ]

    for feature_set, name in RELEASED_BUNDLES.items():
        write_tables(data_dir, **make_small_bundle(name, feature_set))
    return write_tables(
        data_dir,
        cities=[
            {"city_id": 1},
            {"city_id": 2, "state": "South"},
            {"city_id": 3, "country": "USA"},
            {"city_id": 4, "country": "", "latitude": 0.000001},
        ],
        customers=[client | row for client, row in zip(clients, customers)],
        credit_bureau=[client | row for client, row in zip(clients, bureau_rows)]
        + [{"client_id": "c1"}],
        loans=[row | {"application_ref": f"ref-{row['loan_id']}"} for row in loans],
        raw_applications=[
            {"client_id": f"S{row['source_row']}"} | row for row in raw_rows
        ],
        daily_applications=_with_duplicates(
            rng,
            _with_sequential_ids(
                _generate_random_rows(rng, 300, feed_choices), "arrival_id"
            ),
        ),
        application_forms=_with_duplicates(
            rng,
            _with_sequential_ids(
                _generate_mutated_rows(rng, 120, form_choices), "form_id"
            ),
        ),
        loan_scores=_with_duplicates(rng, _with_sequential_ids(scores, "score_id")),
        model_bundles=[
            {"bundle_name": "empty"},
            {"bundle_name": "nan", "metrics": {"roc_auc": nan, "pr_auc": 1}},
        ],
    )
