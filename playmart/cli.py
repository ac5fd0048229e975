"""Command-line interface: `python -m playmart <command> ...`.

Arguments and help text are generated from the functions in `playmart.commands`: a parameter
without a default is positional, and one with a default is an option.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from playmart.commands import CHOICES, COMMANDS, QUERIES
from playmart.plans.lake_export import ExportError
from playmart.quality.checks import QualityError
from playmart.session import build_session
from playmart.sinks.constraints import ConstraintError
from playmart.sinks.manifest import StoreError

log = logging.getLogger("playmart")

# These errors have self-explanatory messages, so they are logged without a traceback.
_EXPECTED_ERRORS = (
    ConstraintError,
    ExportError,
    FileNotFoundError,
    QualityError,
    StoreError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    job = COMMANDS[args.command]
    try:
        result = job(
            build_session(),
            *(_resolve_argument(args, p) for p in _command_parameters(job)),
        )
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    _output_result(result, args)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="Star schema jobs on Spark."
    )
    parser.add_argument(
        "--output", help="write a resulting table to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to print without --output"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in _command_parameters(job):
            _add_argument(subparser, parameter.name, parameter.default)
    subparsers.add_parser("queries", help="List the queries on landed tables.")
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _command_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    option = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(name, choices=CHOICES.get(name), metavar=name)
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_argument(parser, field, value)
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option, type=type(default), default=default, help="[%(default)s]"
        )


def _resolve_argument(args: argparse.Namespace, parameter: inspect.Parameter) -> Any:
    if not dataclasses.is_dataclass(parameter.default):
        return getattr(args, parameter.name)
    overrides = {
        field: getattr(args, field) for field in dataclasses.asdict(parameter.default)
    }
    return dataclasses.replace(parameter.default, **overrides)


def _output_result(result: Any, args: argparse.Namespace) -> None:
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2))
