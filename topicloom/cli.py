"""Command-line interface: ``python -m topicloom JOB INPUT [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from topicloom.plans import (
    database,
    estimates,
    fitting,
    saved_model,
    search,
    store,
    streams,
    tasks,
    text,
)
from topicloom.session import create_local_session
from topicloom.sources.versions import VersionedTable

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    text,
    fitting,
    saved_model,
    search,
    estimates,
    store,
    tasks,
    database,
    streams,
)


def find_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find the modules' public functions that take ``spark`` as their first parameter and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )


def parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` strings into a job's keyword arguments. Values that are not valid JSON stay strings."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if (
            name not in parameters
            or parameters[name].kind is not inspect.Parameter.KEYWORD_ONLY
        ):
            raise ValueError(f"{job.__name__} has no setting {name!r}.")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        default = parameters[name].default
        job_kwargs[name] = type(default)(**value) if is_dataclass(default) else value
    return job_kwargs


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name:31}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="topicloom",
        description="Run one job.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "input",
        metavar="INPUT",
        help="the data folder, texts, model, inbox or database to read",
    )
    parser.add_argument(
        "more",
        nargs="*",
        metavar="FOLDER",
        help="data folders for the tables that INPUT lacks",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="publish the result there instead of showing its first rows",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with this many cores",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the requested job from ``modules``."""
    jobs = find_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        job_kwargs = parse_job_arguments(jobs[args.job], args.set)
        inspect.signature(jobs[args.job]).bind(None, args.input, **job_kwargs)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    spark = (
        create_local_session(args.local)
        if args.local
        else SparkSession.builder.getOrCreate()
    )
    result_df = jobs[args.job](
        spark, [args.input, *args.more] if args.more else args.input, **job_kwargs
    )
    if args.save:
        VersionedTable(spark, args.save).publish(result_df)
    else:
        result_df.show(100, truncate=60)
