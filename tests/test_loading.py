"""Tests for cleaning, loading and export parsing, using inputs small enough to verify by hand."""

import csv
import io
import math
from datetime import date

import numpy as np
import pytest

from riskloom.plans import cleaning, cleaning_sql, importing, views
from riskloom.schema import RAW_COLUMN_TYPES
from riskloom.sources.exports import read_export_files
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    VALID_ROW_TEMPLATES,
    write_tables,
    collect_sorted_rows,
    run_sql,
    settings,
    make_raw_applications,
)


def _make_applicants(*age_emp_pairs):
    return make_raw_applications(
        *[
            {"person_age": age, "person_emp_length": emp_length}
            for age, emp_length in age_emp_pairs
        ]
    )


def test_outlier_checks_use_original_values(spark, tmp_path):
    applicants = _make_applicants(
        (144, 4),
        (21, 123),
        (40, 26),
        (None, 90),
        (math.nan, math.nan),
        (101, None),
        (100, -3),
    )
    cleaned_df = cleaning.clean_outliers(
        spark, write_tables(tmp_path, raw_applications=applicants)
    )
    assert [row[2:] for row in collect_sorted_rows(cleaned_df)] == [
        (None, None, True, True),
        (21, None, False, True),
        (40, 26, False, False),
        (None, 90, False, False),
        (None, None, False, False),
        (None, None, True, False),
        (100, -3, False, False),
    ]


def test_median_imputation_excludes_outliers_and_skips_all_null_column(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_applications=_make_applicants(
            (20, None), (23, None), (144, None), (150, None)
        ),
    )
    imputed_rows = collect_sorted_rows(
        cleaning.impute_median(spark, data_dir),
        "person_age",
        "person_emp_length",
        "n_filled",
    )
    assert imputed_rows == [
        (20, None, 0),
        (21.5, None, 1),
        (21.5, None, 1),
        (23, None, 0),
    ]
    approx_imputed_df = cleaning.approx_impute_median(spark, data_dir)
    assert set(
        collect_sorted_rows(approx_imputed_df, "person_emp_length", "emp_filled")
    ) == {(None, False)}


def test_approximate_medians_are_within_rank_tolerance(spark, medium_book):
    imputed_rows = collect_sorted_rows(
        cleaning.approx_impute_median(spark, medium_book)
    )
    for index, column in enumerate(cleaning.IMPUTED_COLUMNS, 1):
        _, capped_rows = run_sql(
            medium_book,
            f"SELECT {column} FROM ({cleaning_sql.CAPPED_APPLICATIONS}) ORDER BY source_row",
        )
        assert [
            (None if row[index + 3] else row[index],) for row in imputed_rows
        ] == capped_rows
        (fill_value,) = {row[index] for row in imputed_rows if row[index + 3]}
        values = [value for (value,) in capped_rows if value is not None]
        assert (
            max(
                sum(v < fill_value for v in values), sum(v > fill_value for v in values)
            )
            <= 0.5001 * len(values) + 1
        )


def test_strict_validation_reports_rows_invalidated_by_imputation(spark, tmp_path):
    invalid_dir = write_tables(
        tmp_path / "bad",
        raw_applications=_make_applicants((50, 20), (18, None), (60, 20), (19, None)),
    )
    with pytest.raises(
        cleaning.InvariantError, match="emp_over_age: 2 rows, starting with 2,4"
    ):
        cleaning.schema_invariants(spark, invalid_dir, strict=True)
    repairable_dir = write_tables(
        tmp_path / "good",
        raw_applications=_make_applicants((50, 2), (None, None), (20, 99)),
    )
    assert cleaning.schema_invariants(spark, repairable_dir, strict=True).count() == 6


@pytest.fixture
def source(tmp_path):
    rows = make_raw_applications(
        {
            "client_id": "A",
            "loan_amnt": 0,
            "person_age": 144,
            "loan_int_rate": 10.99,
            "city": "Nowhere",
        },
        {
            "client_id": "A",
            "person_age": 17.5,
            "person_emp_length": 1,
            "person_income": 1.005,
            "loan_int_rate": 11,
        },
        {"client_id": "A", "loan_int_rate": None},
        {"client_id": "B", "city": "Brill", "loan_int_rate": math.nan},
        {"client_id": "C", "city_latitude": 10, "loan_int_rate": None},
    )
    return write_tables(tmp_path / "source", raw_applications=rows)


def _make_csv_line(**overrides):
    row = VALID_ROW_TEMPLATES["raw_applications"] | {"client_id": "A"} | overrides
    return ",".join(str(row[column]) for column in RAW_COLUMN_TYPES)


def test_malformed_export_lines_are_quarantined(spark, tmp_path):
    # Synthetic lines, most of them deliberately corrupted.
    expected_by_line = {
        ",".join(RAW_COLUMN_TYPES): None,
        "": None,
        _make_csv_line(city='"Ash, ""Old"" Town"', client_id="#1"): (
            "ok",
            "#1",
            'Ash, "Old" Town',
            40,
        ),
        _make_csv_line(city=" a\\b ", client_id='""', person_age=""): (
            "ok",
            None,
            " a\\b ",
            None,
        ),
        _make_csv_line(city='""""', person_age='"-.5"'): ("ok", "A", '"', -0.5),
        _make_csv_line(city='"x\\"', client_id="null"): ("ok", "null", "x\\", 40),
        _make_csv_line(city="é" * 50_000): ("ok", "A", "é" * 50_000, 40),
        "," * 28: ("ok", None, None, None),
        " ": ("field_count", None, None, None),
        _make_csv_line() + ",": ("field_count", None, None, None),
        _make_csv_line(person_age="forty", city="a,b"): (
            "field_count",
            None,
            None,
            None,
        ),
        _make_csv_line(person_age="forty"): ("bad_number", None, None, None),
        _make_csv_line(person_income='"1,000"'): ("bad_number", None, None, None),
        _make_csv_line(loan_term_months="12.0"): ("bad_number", None, None, None),
        _make_csv_line(open_accounts=2**31): ("bad_number", None, None, None),
    }
    data_dir = write_tables(
        tmp_path / "in",
        export_lines=[
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(expected_by_line)
        ],
    )
    parsed_df = importing.read_source_export(spark, data_dir, str(tmp_path / "out"))
    expected = [
        (line_no, *outcome)
        for line_no, outcome in enumerate(expected_by_line.values())
        if outcome
    ]
    assert (
        collect_sorted_rows(
            parsed_df, "line_no", "status", "client_id", "city", "person_age"
        )
        == expected
    )

    warehouse = Warehouse(spark, tmp_path / "out")
    assert warehouse.read("export_rows").dtypes[2:] == list(RAW_COLUMN_TYPES.items())
    malformed_lines = sorted(
        (line,)
        for line, outcome in expected_by_line.items()
        if outcome and outcome[0] != "ok"
    )
    assert (
        collect_sorted_rows(warehouse.read("rejected_export_lines"), "line")
        == malformed_lines
    )


def test_export_parsing_matches_csv_module(spark, medium_book):
    def parse_line(line):
        (fields,) = csv.reader(io.StringIO(line))
        if len(fields) != len(RAW_COLUMN_TYPES):
            return {"status": "field_count"}
        converters = [
            {"string": str, "double": float, "int": np.int32}[dtype]
            for dtype in RAW_COLUMN_TYPES.values()
        ]
        try:
            values = [
                convert(field) if field else None
                for convert, field in zip(converters, fields)
            ]
        except (ValueError, OverflowError):
            return {"status": "bad_number"}
        return {"status": "ok", **dict(zip(RAW_COLUMN_TYPES, values))}

    parsed_df = importing.read_source_export(spark, medium_book)
    _, lines = run_sql(
        medium_book,
        "FROM export_lines WHERE line != '' AND line NOT LIKE 'client_id,%' ORDER BY ALL",
    )
    assert collect_sorted_rows(parsed_df) == [
        (file_name, line_no, *map(parse_line(line).get, parsed_df.columns[2:]))
        for file_name, line_no, line in lines
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for file_name in ("a.csv", "b.csv"):
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 501))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_export_files(spark, str(tmp_path)).collect()
    assert len(lines) == 1000 and all(row.line == str(row.line_no) for row in lines)


def test_loads_warehouse_directly_from_csv_files(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "\r\n".join(
            [
                ",".join(RAW_COLUMN_TYPES),
                _make_csv_line(client_id="Z"),
                "oops",
                _make_csv_line(),
            ]
        )
    )
    (tmp_path / "csv" / "b.csv").write_text(
        "\n".join(
            [
                _make_csv_line(),
                _make_csv_line(client_id="B", person_age=""),
                _make_csv_line(city=""),
            ]
        )
    )
    for _ in range(2):
        report_df = importing.load_source_export(
            spark, str(tmp_path), str(tmp_path / "book"), files=str(tmp_path / "csv")
        )
        assert [row[1:] for row in collect_sorted_rows(report_df)] == [
            (3, 1, 0, 2),
            (3, 0, 2, 1),
        ]
    features_df = views.ml_features(spark, str(tmp_path / "book"))
    assert collect_sorted_rows(features_df, "loan_id", "client_id", "age") == [
        (1, "Z", 40),
        (2, "A", 40),
        (3, "B", 40),
    ]
