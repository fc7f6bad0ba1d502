"""Command-line interface for listing, describing and running the built-in jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from types import ModuleType
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from opslake.defaults import NOW_CONFIG_KEY, TimeSpec
from opslake.errors import OpslakeError
from opslake.plans import jobs as plan_jobs
from opslake.plans import table_jobs
from opslake.reports import jobs as report_jobs
from opslake.session import build_session
from opslake.streaming import jobs as stream_jobs
from opslake.streaming.runner import Pacing

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_export_jobs() -> dict[str, Job]:
    """Return the jobs that require only an export directory, keyed by name."""
    return discover_jobs(report_jobs, plan_jobs, stream_jobs)


def get_all_jobs() -> dict[str, Job]:
    """Return all export jobs and single-table jobs, keyed by name."""
    return {**get_export_jobs(), **discover_jobs(table_jobs)}


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_value(text: str, annotation: Any) -> Any:
    if annotation is str or (annotation == str | None and text != "null"):
        return text
    if annotation is TimeSpec:
        return datetime.fromisoformat(text)
    return Pacing(**json.loads(text)) if annotation is Pacing else json.loads(text)


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` strings into job arguments, as plain text, ISO timestamps or JSON."""
    parameters = _get_job_options(job)
    raw_options = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := sorted(raw_options.keys() - parameters.keys()):
        raise ValueError(
            f"{job.__name__} has no option {unknown}, only {list(parameters)}"
        )
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    if missing := sorted(required - raw_options.keys()):
        raise ValueError(f"{job.__name__} needs the options {missing}")
    return {
        name: _parse_value(text, parameters[name].annotation)
        for name, text in raw_options.items()
    }


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="opslake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and its options"
    )
    describe_parser.add_argument("job", choices=sorted(jobs), metavar="job")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=sorted(jobs), metavar="job")
    run_parser.add_argument(
        "folder", help="the folder of the exports, or of the table to act on"
    )
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="an argument of the job"
    )
    run_parser.add_argument(
        "--out", help="a new folder for the result, which is otherwise previewed"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        help="the reporting moment in UTC, from which default dates count; else the present",
    )
    return parser


def _describe(job: Job) -> None:
    print(inspect.getdoc(job), end="\n\n")
    for parameter in _get_job_options(job).values():
        is_required = parameter.default is parameter.empty
        print(
            f"  {parameter.name}",
            "(required)" if is_required else f"= {parameter.default!r}",
        )


def _run_job(
    parser: argparse.ArgumentParser, job: Job, args: argparse.Namespace
) -> None:
    try:
        options = parse_options(job, args.options)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master).newSession()
    spark.conf.set(NOW_CONFIG_KEY, args.now.isoformat())
    try:
        result_df = job(spark, args.folder, **options)
    except (OpslakeError, AnalysisException) as error:
        parser.exit(1, f"opslake: {error}\n")
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the CLI with the given jobs, defaulting to `get_all_jobs()`."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        _describe(jobs[args.job])
    else:
        _run_job(parser, jobs[args.job], args)
