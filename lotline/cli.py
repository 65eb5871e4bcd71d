"""Command-line interface: ``python -m lotline <job> --input <data directory> --output <directory>``."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException, PySparkException, SparkRuntimeException
from pyspark.sql import SparkSession

from lotline.catalog import Job, get_all_jobs
from lotline.operators.layout import Field, LayoutError
from lotline.session import build_session
from lotline.sources.csv_folders import write_csv
from lotline.sources.folders import InvalidInputError
from lotline.sources.tables import save_table
from lotline.streaming.jobs import STREAM_JOBS

RESULT_WRITERS = {"parquet": save_table, "csv": write_csv}
RESUME_OPTIONS = ("report_only", "reuse_model")
INPUT_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS", "USER_RAISED_EXCEPTION")


class _AddFieldAction(argparse.Action):
    """Collect ``--field NAME=PATH[@ATTRIBUTE]`` options into a mapping."""

    def __call__(self, parser, namespace, text, option_string=None):
        name, _, field_spec = text.partition("=")
        field = Field.parse(field_spec)
        if not name or not field.path:
            parser.error(
                f"--field takes NAME=PATH or NAME=PATH@ATTRIBUTE, not {text!r}"
            )
        namespace.fields = getattr(namespace, "fields", {}) | {name: field}


def _positive_number_type(number_type: type) -> Callable[[str], float]:
    def positive_number(text: str) -> float:
        if not number_type(text) > 0:
            raise ValueError(text)
        return number_type(text)

    return positive_number


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common options, followed by one option per job parameter."""
    subparser.set_defaults(job=job)
    subparser.add_argument("--input", required=True, help="folder that holds the input")
    subparser.add_argument(
        "--output",
        help="folder for the job's files and its result; without it, rows are shown",
    )
    subparser.add_argument(
        "--format",
        choices=RESULT_WRITERS,
        default="parquet",
        help="format of <output>/result",
    )
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "output_dir":
            continue
        flag = "--" + name.replace("_", "-")
        if name == "fields":
            subparser.add_argument(
                "--field",
                action=_AddFieldAction,
                default=argparse.SUPPRESS,
                metavar="NAME=PATH[@ATTR]",
            )
        elif type_hints[name] is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            subparser.add_argument(flag, type=type_hints[name], required=True)
        else:
            value_type = next(iter(typing.get_args(type_hints[name])), type_hints[name])
            converter = str if value_type is str else _positive_number_type(value_type)
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all jobs, plus ``follow`` for streaming jobs."""
    parser = argparse.ArgumentParser(prog="lotline", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    if jobs:
        return parser

    follow_parser = subparsers.add_parser(
        "follow", help="Run a stream on the files that land in a folder."
    )
    follow_parser.add_argument("stream", choices=STREAM_JOBS)
    follow_parser.add_argument(
        "--input",
        required=True,
        help="data folder whose tables are folders that receive new files",
    )
    follow_parser.add_argument(
        "--output",
        required=True,
        help="folder for the stream's tables and saved progress",
    )
    follow_parser.add_argument(
        "--every",
        help="run on, with a batch this often ('1 minute'); else catch up and stop",
    )
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, cli_options = arguments.job, vars(arguments) | {"output_dir": arguments.output}
    job_kwargs = {
        name: cli_options[name]
        for name in inspect.signature(job).parameters
        if name in cli_options
    }
    result = job(spark, arguments.input, **job_kwargs)
    if arguments.output is None:
        result.show(truncate=40)
    else:
        RESULT_WRITERS[arguments.format](result, f"{arguments.output}/result")


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    stream = STREAM_JOBS[arguments.stream](spark, arguments.output)
    if arguments.every is None:
        stream.catch_up(arguments.input)
    else:
        stream.run(arguments.input, processingTime=arguments.every)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a command. Invalid paths or values exit with a one-line error instead of a stack trace."""
    parser = build_parser(jobs)
    arguments = parser.parse_args(argv)
    if arguments.output is None and any(
        getattr(arguments, name, False) for name in RESUME_OPTIONS
    ):
        parser.error("going on from an earlier run needs its --output")
    run_command = _run_stream if arguments.command == "follow" else _run_job
    try:
        run_command(build_session(f"lotline {arguments.command}"), arguments)
    except (
        AnalysisException,
        SparkRuntimeException,
        FileExistsError,
        LayoutError,
        InvalidInputError,
    ) as error:
        if (
            isinstance(error, PySparkException)
            and error.getCondition() not in INPUT_ERROR_CLASSES
        ):
            raise
        raise SystemExit(f"lotline {arguments.command}: {error}") from None
