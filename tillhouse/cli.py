"""Command-line interface: `tillhouse JOB [DATA_DIR] [options]` runs a job and prints its first rows in sorted order.

A job's keyword parameters become its CLI options. The exit code is 0 on success, 1 on job failure and 2 on
a usage error, so that a scheduler can block downstream jobs.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.errors import InvalidOptionError, JobFailedError
from tillhouse.jobs import FAILURE_CONDITIONS, JOBS, Job
from tillhouse.session import start_session

log = logging.getLogger(__name__)

DEFAULT_SHOW_ROWS = 30

# Help text for options shared across jobs. Job-specific options are documented in each job's docstring.
SHARED_OPTIONS = {
    "lake_dir": "the lake's root folder; by default a new one under spark.checkpoint.dir",
    "output_dir": "the folder to write to; by default a new one under spark.checkpoint.dir",
    "table": "the name of one of the seven tables",
    "start": "the start of the period",
    "end": "the end of the period",
    "as_of": "the day that counts as today",
    "seed": "the same seed gives the same result",
    "expected": "rows by table name",
    "tolerance": "the share of the expected rows by which a count may differ",
    "max_files": "the most files in one batch",
    "every_seconds": "keep running, with a batch this often",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the job named in `argv` and return the exit code."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    try:
        result_df = job(start_session(args.master, dict(args.conf)), **options)
        _output_result(result_df, args.save_to, args.show, args.fail_if)
    except JobFailedError as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    except InvalidOptionError as error:
        log.error("%s", error)
        return 2
    return 0


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Run one job.",
        epilog="Arguments can be kept in a file, one per line, and given as @FILE.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in _get_job_options(job):
            _add_job_option(subparser, option)
        _add_common_options(subparser, FAILURE_CONDITIONS.get(job))
    return parser


def _output_result(
    result_df: DataFrame,
    save_to: str | None,
    show_rows: int,
    failure_condition: str | None,
) -> None:
    if save_to:
        result_df.write.parquet(save_to)
        result_df = result_df.sparkSession.read.parquet(save_to)
    if show_rows:
        result_df.orderBy(*result_df.columns).show(show_rows, truncate=False)
    if failure_condition and (
        failed_count := result_df.where(failure_condition).count()
    ):
        raise JobFailedError(
            f"{failure_condition} holds for {failed_count} of the rows of its result."
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_job_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    is_required = option.default is option.empty
    if option.kind is not option.KEYWORD_ONLY:
        parser.add_argument(
            option.name,
            nargs=None if is_required else "?",
            help="the folder with the input tables",
        )
        return
    flag = "--" + option.name.replace("_", "-")
    if option.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=option.default
        )
        return
    type_parser, metavar = _get_type_parser(option.annotation)
    default_help = (
        "" if is_required or option.default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        flag,
        type=type_parser,
        metavar=metavar,
        required=is_required,
        default=option.default,
        help=SHARED_OPTIONS.get(option.name, "") + default_help,
    )


def _add_common_options(
    parser: argparse.ArgumentParser, failure_condition: str | None
) -> None:
    group = parser.add_argument_group("options of every job")
    group.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    group.add_argument(
        "--show",
        type=int,
        default=DEFAULT_SHOW_ROWS,
        metavar="ROWS",
        help="default: %(default)s",
    )
    group.add_argument(
        "--fail-if",
        default=failure_condition,
        metavar="CONDITION",
        help="fail if this SQL condition holds for a row of the result (default: %(default)s)",
    )
    group.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    group.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )


def _get_type_parser(annotation: object) -> tuple[Callable[[str], object], str]:
    """Return the string parser and argparse metavar for a type annotation."""
    base_type = typing.get_origin(annotation) or annotation
    type_args = typing.get_args(annotation)
    if base_type is types.UnionType:
        return _get_type_parser(type_args[0])
    if base_type is date:
        return date.fromisoformat, "YYYY-MM-DD"
    if base_type is Sequence:
        return (
            lambda text: list(map(_get_type_parser(type_args[0])[0], text.split(","))),
            "A,B",
        )
    if base_type is Mapping:
        return (
            lambda text: {
                name: type_args[1](value)
                for name, value in map(_parse_spark_conf, text.split(","))
            },
            "NAME=VALUE,...",
        )
    return base_type, "TEXT" if base_type is str else "NUMBER"


def _parse_spark_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} isn't of the form NAME=VALUE")
    return name, value
