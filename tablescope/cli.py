"""Command-line interface. Each function in `tablescope.commands` is a subcommand with options from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from tablescope.commands import COMMANDS
from tablescope.runtime.session import build_session
from tablescope.runtime.storage import clear_scratch
from tablescope.sources.outputs import write_table

_PREVIEW_ROWS = 25


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> int:
    """Run one command in its own Spark session and return the exit code."""
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablescope").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    except (ValueError, FileExistsError) as error:
        print(f"tablescope: {error}", file=sys.stderr)
        return 2
    finally:
        clear_scratch(spark)
    return 0


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, write its main result if `--save` is set, and show the first rows."""
    options = dict(vars(args))
    command = options.pop("command")
    save_path = options.pop("save")
    result = command(spark, **options)
    (write_table(result, save_path) if save_path else result).show(
        _PREVIEW_ROWS, truncate=100
    )


def build_parser(commands: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tablescope", description="Table, finance, text and model jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the main result there as Parquet"
        )
        subparser.set_defaults(command=command)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter to the parser: as an option if it is keyword-only, otherwise as a positional argument."""
    arg_type = parameter.annotation
    if get_origin(arg_type) is UnionType:
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    kwargs = (
        {"type": get_args(arg_type)[0], "nargs": "+"}
        if get_origin(arg_type) is Sequence
        else {"type": arg_type}
    )
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(option, required=True, **kwargs)
    else:
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )
