"""Tests that the CLI exposes every job with typed options."""

from datetime import date

import pytest

from riskloom import cli
from riskloom.plans import dashboard, sampling
from tests.helpers import collect_sorted_rows


def test_options_are_parsed_to_job_parameter_types():
    argv = [
        "daily_sampled_ingest",
        "--data-dir",
        "book",
        "--day",
        "2026-07-01",
        "--seed",
        "none",
    ]
    assert vars(cli.build_parser().parse_args([*argv, "--target-dir", "out"])) == {
        "job": sampling.daily_sampled_ingest,
        "data_dir": "book",
        "target_dir": "out",
        "day": date(2026, 7, 1),
        "seed": None,
        "output": None,
    }


def test_write_job_requires_target_dir(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["daily_ingest", "--data-dir", "book"])
    assert "required: --target-dir" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_output_option_writes_result_as_parquet(spark, small_book, tmp_path):
    output_path = str(tmp_path / "grades")
    cli.main(["grade_summary", "--data-dir", small_book, "--output", output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        dashboard.grade_summary(spark, small_book)
    )
