"""The command line: `mostrador <job>... --settings settings.toml`."""

import argparse
import dataclasses
import inspect
import logging
import tomllib
from collections.abc import Sequence
from typing import Any

from mostrador.jobs import JOB_GROUPS, JOBS, Job
from mostrador.session import build_session
from mostrador.settings import Settings
from mostrador.sinks.published import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run jobs sequentially in one Spark session, stopping at the first failure.

    Arguments for all jobs are validated before any job starts. If `target` is set, each report
    (a job with no `target` parameter) is published under its job name.
    """
    parser = _build_parser()
    options = parser.parse_args(argv)
    settings = Settings.from_file(options.settings) if options.settings else Settings()
    overrides = dict(options.set)
    jobs = [JOBS[name] for name in options.jobs]
    if unknown_params := set(overrides).difference(["target"], *map(_parameters, jobs)):
        parser.error(
            f"none of these jobs has a parameter {', '.join(sorted(unknown_params))}"
        )
    try:
        job_calls = [
            (job, build_job_arguments(job, settings, overrides)) for job in jobs
        ]
    except TypeError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(" ".join(["mostrador", *options.jobs]), settings.spark)
    target = (settings.shared | overrides).get("target")
    for job, arguments in job_calls:
        result_df = job(spark, **arguments)
        if target and "target" not in _parameters(job):
            result_df = publish(result_df, target, job.__name__)
        if options.show or not arguments.get("target", target):
            result_df.show(options.show or 20, truncate=40)


def build_job_arguments(
    job: Job, settings: Settings, overrides: dict[str, Any]
) -> dict[str, Any]:
    """Build a job's keyword arguments, raising `TypeError` if any are missing or unknown."""
    parameter_types = _parameters(job)
    arguments = settings.arguments(job.__name__, parameter_types)
    arguments |= {
        name: value for name, value in overrides.items() if name in parameter_types
    }
    try:
        inspect.signature(job).bind(None, **arguments)
    except TypeError as error:
        raise TypeError(f"{job.__name__}: {error}") from error
    for name, value in arguments.items():
        if dataclasses.is_dataclass(parameter_types[name]):
            arguments[name] = parameter_types[name](**value)
    return arguments


def _parameters(job: Job) -> dict[str, Any]:
    return {
        name: param.annotation
        for name, param in inspect.signature(job).parameters.items()
    }


def _assignment(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _format_job_list() -> str:
    lines = []
    for title, group in JOB_GROUPS.items():
        lines.append(f"\n{title}:")
        lines += [
            f"  {job.__name__}\n      {job.__doc__.splitlines()[0]}" for job in group
        ]
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mostrador",
        description="Run sales analytics jobs on Spark.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="job", help="see the list below"
    )
    parser.add_argument("--settings", metavar="FILE", help="a TOML file of settings")
    parser.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="give one parameter of the jobs, as a TOML value or plain text",
    )
    parser.add_argument("--show", type=int, metavar="ROWS", help="print the first rows")
    return parser
