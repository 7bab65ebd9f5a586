"""Command-line interface: ``python -m legwork <job> <data_dir> [options]``."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from legwork.jobs import Job, discover_jobs
from legwork.plans.report_runs import LEG_FILES, PASSENGER_FILES, run_reports_from_files
from legwork.plans.reports import ReportSettings
from legwork.scratch import temporary_steps
from legwork.session import build_session
from legwork.sources.delimited import PREVIEW_ROWS

REPORTS_COMMAND = "reports"


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus one that runs the five reports on raw files."""
    parser = argparse.ArgumentParser(
        prog="legwork", description="Travel-record analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    reports = subparsers.add_parser(
        REPORTS_COMMAND, help="Store the five travel reports for a folder of raw files."
    )
    reports.add_argument(
        "input_dir", help="folder with the comma-separated input files"
    )
    reports.add_argument(
        "output_dir", help="folder for the reports, the typed tables and the quarantine"
    )
    path_help = "file, folder or glob pattern in input_dir; default: %(default)s"
    reports.add_argument("--leg-files", default=LEG_FILES, help=path_help)
    reports.add_argument("--passenger-files", default=PASSENGER_FILES, help=path_help)
    for field in dataclasses.fields(ReportSettings):
        _add_option(reports, field.name, field.type, field.default)

    add_job_commands(subparsers.add_parser, discover_jobs())
    return parser


def add_job_commands(
    add_parser: Callable[..., argparse.ArgumentParser], jobs: Mapping[str, Job]
) -> None:
    """Register a subcommand for each job, exposing its parameters as options."""
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )


def run_job(
    spark: SparkSession, job: Job, save: str | None, **parameters: object
) -> None:
    """Run a job and write its result to ``save`` as Parquet, or show a preview if no path is given."""
    result = job(spark, **parameters)
    if save:
        result.write.parquet(save)
    else:
        result.show(PREVIEW_ROWS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command, then clean up its intermediate tables."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("legwork").setLevel(logging.INFO)
    spark = build_session(f"legwork {command}")
    with temporary_steps():
        if command == REPORTS_COMMAND:
            settings_kwargs = {
                field.name: options.pop(field.name)
                for field in dataclasses.fields(ReportSettings)
            }
            run_reports_from_files(
                spark, settings=ReportSettings(**settings_kwargs), **options
            )
        else:
            run_job(spark, discover_jobs()[command], **options)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    value_type = (typing.get_args(annotation) or [annotation])[0]
    parse = date.fromisoformat if value_type is date else value_type
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=parse,
        default=default,
        help=f"default: {default}",
    )
