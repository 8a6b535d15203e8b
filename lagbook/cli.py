"""Run a job from the command line: ``python -m lagbook JOB BOOK [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from lagbook.plans import JOBS
from lagbook.session import build_session

_FORMATS = ("parquet", "orc", "csv", "json")


def _parse_datetime(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, or ``now`` for the local time at job start."""
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


_PARSERS: dict[type, Callable[[str], Any]] = {
    datetime: _parse_datetime,
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
    Mapping: json.loads,
}


def _add_job_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": _PARSERS[get_args(param_type)[0]], "nargs": "+"}
    else:
        kwargs = {"type": _PARSERS[get_origin(param_type) or param_type]}
    flag = "--" + param.name.replace("_", "-")
    hint = "an ISO time or 'now'; " if param_type is datetime else ""
    parser.add_argument(
        flag, default=param.default, help=f"{hint}default: %(default)s", **kwargs
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="lagbook", description="Run a ready-made job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "book", help="the folder of the input tables, or catalog:DATABASE"
        )
        command.add_argument(
            "--output", help="a new folder for the result; without it, a preview"
        )
        command.add_argument("--format", default="parquet", choices=_FORMATS)
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_job_option(command, param)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job selected on the command line, and write or preview its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, book, output, fmt = (
        options.pop(name) for name in ("job", "book", "output", "format")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lagbook").setLevel(logging.INFO)
    result = jobs[job](build_session(), book, **options)
    if output:
        result.write.format(fmt).option("header", True).save(output)
    else:
        result.show(100, truncate=False)
