"""Command-line interface for corpus jobs: ``python -m legwork.llm <job> <data_dir> [options]``."""

import argparse
from collections.abc import Sequence

from legwork.cli import add_job_commands, run_job
from legwork.jobs import get_module_jobs
from legwork.llm import queries
from legwork.scratch import temporary_steps
from legwork.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then clean up its intermediate tables."""
    jobs = get_module_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="legwork.llm", description="Training data from documents and pages."
    )
    add_job_commands(
        parser.add_subparsers(dest="command", required=True, metavar="job").add_parser,
        jobs,
    )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    with temporary_steps():
        run_job(build_session(f"legwork {command}"), jobs[command], **options)


if __name__ == "__main__":
    main()
