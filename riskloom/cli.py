"""CLI: ``python -m riskloom JOB --data-dir DIR [options]``. Options are generated from each job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    adhoc,
    appending,
    backtests,
    cleaning,
    dashboard,
    experiments,
    explaining,
    importing,
    ingest,
    leakage,
    loading,
    monitoring,
    policy,
    preparation,
    profiling,
    quality,
    releasing,
    sampling,
    scoring,
    training,
    views,
    workflows,
)
from riskloom.session import build_session
from riskloom.streaming import feed, forms

_DATA_MODULES = (cleaning, loading, importing, appending, ingest, sampling, feed)
_REPORT_MODULES = (views, dashboard, adhoc, quality, profiling, leakage)
_MODEL_MODULES = (preparation, training, experiments, releasing, backtests, monitoring)
_DECISION_MODULES = (scoring, forms, policy, explaining, workflows)
MODULES = _DATA_MODULES + _REPORT_MODULES + _MODEL_MODULES + _DECISION_MODULES


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with the signature ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_option_parser(annotation: object) -> Callable[[str], object]:
    """Return a parser for the annotated type. Tuples are comma-separated, and ``none`` means ``None`` if optional."""
    base_type, *other_types = typing.get_args(annotation) or (annotation,)

    def value(text: str) -> object:
        if text == "none" and type(None) in other_types:
            return None
        if typing.get_origin(annotation) is tuple:
            return tuple(map(base_type, text.split(",")))
        return date.fromisoformat(text) if base_type is date else base_type(text)

    return value


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
        annotations = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            annotation = annotations[parameter.name]
            # Require target_dir: by default a job publishes to a scratch directory, which is useless after exit.
            if (
                parameter.default is inspect.Parameter.empty
                or parameter.name == "target_dir"
            ):
                subparser.add_argument(option, required=True)
            elif annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    type=_get_option_parser(annotation),
                    default=parameter.default,
                    help="%(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    result = job(build_session(f"riskloom {job.__name__}"), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
