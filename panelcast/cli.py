"""Command-line interface: `python -m panelcast JOB ...`, with one option per job parameter."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast import plans, streaming
from panelcast.session import start_session
from panelcast.sources.scratch import cleanup_scratch
from panelcast.sources.tables import CsvTable, Table
from panelcast.study import Study

Job = Callable[..., DataFrame]
JOB_PACKAGES = (plans, streaming)


def discover_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Job]:
    """Find the public functions in the packages' `jobs` modules that take `spark` first."""
    modules = (
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
        if module_info.name.endswith(".jobs")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def study_file(path: str) -> Study:
    try:
        return Study.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("panelcast", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            type_name = parameter.annotation.removesuffix(" | None")
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type={"str": str, "int": int, "Study": study_file}[type_name],
                required=parameter.default is parameter.empty
                or parameter.name == "out_dir",
                default=argparse.SUPPRESS,
            )
        subparser.add_argument(
            "--result", help="store the returned rows here; else some are shown"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="store the result as CSV"
        )
    return parser


def run(
    spark: SparkSession, job: Job, result: str | None, csv: bool, **job_kwargs: Any
) -> None:
    result_df = job(spark, **job_kwargs)
    if result is None:
        result_df.show(truncate=False)
    else:
        (CsvTable if csv else Table)(spark, result).write(result_df)


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    args = build_parser(packages).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    with start_session() as spark:
        try:
            run(spark, **vars(args))
        finally:
            cleanup_scratch(spark)
