"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Mapping, Sequence

from postpulse.errors import PostpulseError
from postpulse.plans.catalog import FILE_JOBS, JOBS, Job
from postpulse.session import build_session
from postpulse.storage.location import Location

RESULT_TABLE = "result"


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS | FILE_JOBS,
    about: str = "Engagement statistics and popularity prediction on Spark.",
) -> int:
    """Run the job named on the command line and return the exit status."""
    options = vars(_build_parser(jobs, about).parse_args(argv))
    job = jobs[options.pop("job")]
    master = options.pop("master")
    rows_to_show = options.pop("show")
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    result_dir = None if job_writes_output else options.pop("output_dir")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postpulse").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result = job(spark, **options)
        if result_dir:
            result = (Location(spark, result_dir) / RESULT_TABLE).write_table(result)
        result.show(rows_to_show, truncate=60)
    except PostpulseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Job], about: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postpulse", description=about)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder of the <table>.parquet inputs",
        )
        subparser.add_argument(
            "--output", dest="output_dir", help="folder to keep the results in"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "data_dir", "output_dir"):
            continue
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(param_type) is Sequence:
            option_kwargs = {"type": typing.get_args(param_type)[0], "nargs": "+"}
        else:
            option_kwargs = {"type": param_type}
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        subparser.add_argument(
            flag, default=default, help=f"default: {default}", **option_kwargs
        )
