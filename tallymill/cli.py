"""CLI with one subcommand per job, stream and report, generated from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill import catalog
from tallymill.session import build_session

MAX_DISPLAY_ROWS = 50


def build_parser(
    functions: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser that maps required parameters to positional arguments and the rest to options.

    Subcommands default to the library's jobs and reports. Pass ``functions`` to override them.
    """
    parser = argparse.ArgumentParser(
        "tallymill", description="Run a job, a stream or a report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in (
        functions or catalog.discover_jobs() | catalog.discover_reports()
    ).items():
        summary = inspect.getdoc(function).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] | None = None
) -> None:
    """Run a subcommand. A DataFrame result is written if ``--save`` is set and shown otherwise."""
    arguments = vars(build_parser(functions).parse_args(argv))
    function: Callable = arguments.pop("function")
    output_path = arguments.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = function(build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    flag = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            default=default,
            type=json.loads if isinstance(default, int | float) else str,
            nargs="+" if isinstance(default, tuple) else None,
            help="default: %(default)s",
        )
