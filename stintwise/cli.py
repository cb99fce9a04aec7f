"""Command-line interface: ``python -m stintwise JOB --data-dir DIR [--work-dir DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stintwise.errors import DataCheckError, MissingInputError, WriteConflictError
from stintwise.plans import (
    accounting,
    comparison,
    corrections,
    deliveries,
    drift,
    evaluation,
    experiments,
    explanations,
    exploration,
    features,
    final_model,
    full_study,
    leakage,
    quality,
    report,
    selection,
    splits,
    tracking,
)
from stintwise.session import build_session
from stintwise.sources.workspace import Workspace
from stintwise.streaming import live_laps, monitors
from stintwise.streaming.runner import Pace

JOB_MODULES = (
    deliveries,
    quality,
    exploration,
    drift,
    leakage,
    report,
    splits,
    features,
    experiments,
    selection,
    final_model,
    explanations,
    full_study,
    accounting,
    evaluation,
    comparison,
    tracking,
    corrections,
    live_laps,
    monitors,
)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_MODULES`` that take ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add flags for the job's directories and simple parameters; models are set from Python."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name.endswith("_dir"):
            parser.add_argument(flag, required=default is parameter.empty)
        elif isinstance(default, Pace):
            trigger_help = (
                'keep running, with this time between batches, such as "30 seconds"'
            )
            parser.add_argument(
                "--every", dest=name, type=Pace, default=default, help=trigger_help
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, int | str):
            parser.add_argument(flag, type=type(default), default=default)
        elif isinstance(default, tuple) and isinstance(default[0], int | str):
            parser.add_argument(flag, type=type(default[0]), nargs="+", default=default)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stintwise", description="Run one job of a lap study."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--export-dir", help="also store the result as CSV in this folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job, master, export_dir, n_rows = map(
        options.pop, ("job", "master", "export_dir", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stintwise").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result_df = job(spark, **options)
    except (DataCheckError, MissingInputError, WriteConflictError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if export_dir:
        print(Workspace.open(spark, export_dir).export_csv(job.__name__, result_df))
    result_df.show(n_rows, truncate=60)
    return 0
