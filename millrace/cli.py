"""Command-line interface: ``python -m millrace <job> <folder> [options]``. Options come from job signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.archive_paths import Layout
from millrace.jobs.catalog import JOBS
from millrace.jobs.inventory import archive_inventory
from millrace.model import ARCHIVE_ROOT, BATCH_SECONDS
from millrace.session import build_session
from millrace.sources.tables import Pace
from millrace.streaming.archiver import ArchiveSettings

COMMANDS = {**JOBS, "archive_inventory": archive_inventory}
PRINTED_ROWS = 50

_NUMBER_TYPES = {"int": int, "int | None": int, "float": float}


class Program(NamedTuple):
    """A CLI and its jobs, keyed by name. Each job takes a session and a directory and returns a report."""

    name: str
    description: str
    commands: Mapping[str, Callable[..., DataFrame]]


EVENT_LOG_CLI = Program(
    "millrace", "Read, archive and audit a partitioned event log.", COMMANDS
)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is parameter.VAR_KEYWORD:
        parser.epilog = inspect.getdoc(ArchiveSettings)
        for setting in inspect.signature(ArchiveSettings).parameters.values():
            _add_option(parser, setting.replace(default=None))
    elif parameter.name == "pace":
        follow_help = f"keep running, with a batch every so many seconds (default: {BATCH_SECONDS})"
        parser.add_argument(
            "--follow",
            nargs="?",
            type=float,
            const=BATCH_SECONDS,
            default=None,
            help=follow_help,
        )
        parser.add_argument(
            "--max-files", type=int, default=None, help="new files per batch"
        )
        parser.add_argument(
            "--max-bytes", type=int, default=None, help="new bytes per batch"
        )
    elif parameter.name == "layout":
        parser.add_argument(
            "--archive-root",
            default=ARCHIVE_ROOT,
            help="the path that listed folders begin with",
        )
        parser.add_argument(
            "--undated",
            action="store_true",
            default=False,
            help="include hourly/unknown",
        )
    elif parameter.annotation.startswith("bool"):
        parser.add_argument(flag, action=argparse.BooleanOptionalAction)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        default_help = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            flag, type=_NUMBER_TYPES.get(parameter.annotation, str), help=default_help
        )


def parse_arguments(
    argv: Sequence[str] | None, program: Program = EVENT_LOG_CLI
) -> tuple[Callable[..., DataFrame], dict, str | None]:
    """Return the selected job, its keyword arguments and the report output path."""
    parser = argparse.ArgumentParser(prog=program.name, description=program.description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in program.commands.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, dir_parameter, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_parameter.name)
        subparser.add_argument(
            "--report",
            default=None,
            help="write the whole report here instead of printing its head",
        )
        for parameter in parameters:
            _add_option(subparser, parameter)

    options = vars(parser.parse_args(argv))
    if "follow" in options:
        options["pace"] = Pace(
            options.pop("follow"), options.pop("max_files"), options.pop("max_bytes")
        )
    if "archive_root" in options:
        options["layout"] = Layout(options.pop("archive_root"), options.pop("undated"))
    return program.commands[options.pop("job")], options, options.pop("report")


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    program: Program = EVENT_LOG_CLI,
) -> None:
    job, options, report_path = parse_arguments(argv, program)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    report = job(spark or build_session(f"{program.name} {job.__name__}"), **options)
    if report_path:
        report.write.parquet(report_path)
    else:
        report.show(PRINTED_ROWS, truncate=False)
