"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from tillhouse.analytics import jobs as analytics
from tillhouse.functions.dates import utc_now
from tillhouse.incremental import jobs as incremental
from tillhouse.models import jobs as models
from tillhouse.operators.timeseries import Calendar
from tillhouse.plans import jobs as plans
from tillhouse.predict import jobs as predict
from tillhouse.quality import jobs as quality
from tillhouse.session import build_session
from tillhouse.sources import jobs as sources
from tillhouse.sources.database import Database
from tillhouse.streaming import jobs as streaming

Job = Callable[..., DataFrame]

# These parameters default to fixed timestamps in the Python API and to the current UTC time in the CLI.
TIMESTAMP_PARAMETERS = ("loaded_at", "checked_at", "as_of")


def all_jobs() -> dict[str, Job]:
    """Return all warehouse jobs, keyed by name."""
    return discover_jobs(
        plans, sources, models, quality, incremental, streaming, analytics, predict
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the `@job` functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and hasattr(function, "__wrapped__")
        and function.__module__ == module.__name__
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job from `jobs` (default: all jobs), show and optionally save its result, and return the exit code."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, master, save_path, fail_if = (
        options.pop(name) for name in ("job", "master", "save", "fail_if")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    spark = build_session(master)
    result = jobs[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(100, truncate=60)
    return int(fail_if is not None and not result.where(fail_if).isEmpty())


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillhouse", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--fail-if",
            metavar="SQL",
            help="exit with 1 if any row of the result meets this condition",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    origin = get_origin(parameter.annotation)
    type_args = get_args(parameter.annotation)
    value_type = (
        str if origin is Literal else next(iter(type_args), parameter.annotation)
    )
    converter, metavar = _OPTION_PARSERS.get(value_type, (value_type, None))
    is_required = parameter.default is inspect.Parameter.empty
    defaults_to_now = parameter.name in TIMESTAMP_PARAMETERS
    display_default = (
        "the current UTC time"
        if defaults_to_now
        else None if is_required else parameter.default
    )
    parser.add_argument(
        option,
        type=converter,
        metavar=metavar,
        choices=type_args if origin is Literal else None,
        nargs="*" if origin is Sequence else None,
        required=is_required,
        default=utc_now() if defaults_to_now else argparse.SUPPRESS,
        help=None if display_default is None else f"default: {display_default}",
    )


def _calendar(text: str) -> Calendar:
    start, _, end = text.partition("..")
    try:
        return Calendar(date.fromisoformat(start), date.fromisoformat(end))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _database(path: str) -> Database:
    """Load database settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_OPTION_PARSERS = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM:SS"),
    Calendar: (_calendar, "FIRST..LAST"),
    Database: (_database, "SETTINGS.json"),
}
