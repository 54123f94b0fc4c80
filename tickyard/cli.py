"""Command-line interface: ``python -m tickyard COMMAND --help``.

Each function in ``commands.COMMANDS`` becomes a subcommand. Its parameters after ``spark`` become options,
configured in ``_OPTIONS``; those without a default are required. Named queries are exposed as ``query NAME``
in the same way.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tickyard.commands import COMMANDS, FEED_BY_NAME, query
from tickyard.plans.catalog import discover_queries
from tickyard.session import build_session

_OPTIONS = {
    "responses": {"help": "Parquet table of provider responses"},
    "rules": {"help": "Parquet table of alert limits (default: the built-in rules)"},
    "rule_book": {"help": "folder of the versions of the alert rules"},
    "rejected": {
        "help": "table for the rejected responses (default: _rejected in a topic folder, or a new folder)"
    },
    "file": {"help": "the raw file to chart, as the file list names it"},
    "fast_bars": {"help": "lengths of the fast average", "type": int, "nargs": "+"},
    "slow_bars": {"help": "lengths of the slow average", "type": int, "nargs": "+"},
    "symbols": {"help": "comma-separated symbols to track (default: all)"},
    "symbol": {"help": "the symbol to chart"},
    "topics": {"help": "kafka://HOST:PORT, or a folder of topic records"},
    "raw_zone": {"help": "folder of the raw zone"},
    "warehouse": {"help": "folder of the warehouse"},
    "database": {"help": "name of the warehouse in the catalog"},
    "root": {"help": "folder for topics, raw zone, warehouse and checkpoints"},
    "source": {"help": "folder to read"},
    "output": {"help": "where to write"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "drain": {"help": "handle what has arrived and stop", "action": "store_true"},
    "batch_limit": {
        "help": "most records (from Kafka) or files (from a folder) in one batch",
        "type": int,
    },
    "feed": {"help": "which table", "choices": list(FEED_BY_NAME)},
    "day": {"help": "only this folder day, YYYY-MM-DD", "type": date.fromisoformat},
    "start": {"help": "first day, YYYY-MM-DD", "type": date.fromisoformat},
    "end": {"help": "last day, YYYY-MM-DD", "type": date.fromisoformat},
    "as_of": {
        "help": "the UTC time to report for instead of now",
        "type": datetime.fromisoformat,
    },
    "restore_point": {
        "help": "the UTC time from which loads are not trusted",
        "type": datetime.fromisoformat,
    },
    "days_back": {"help": "newest bars to publish per response", "type": int},
    "train_before": {
        "help": "the UTC time at which the training period ends",
        "type": datetime.fromisoformat,
    },
    "split_at": {
        "help": "the UTC time that parts the first run from the second",
        "type": datetime.fromisoformat,
    },
    "holidays": {
        "help": "weekdays without trading, YYYY-MM-DD",
        "type": date.fromisoformat,
        "nargs": "*",
    },
    "data": {"help": "folder of input tables, or a warehouse"},
}


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(function)
    return subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )


def _add_options(
    parser: argparse.ArgumentParser, parameters: Iterable[inspect.Parameter]
) -> None:
    for parameter in parameters:
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        option = parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **_OPTIONS[parameter.name],
            **kwargs,
        )
        if option.default and not option.nargs:
            option.help += " (default: %(default)s)"


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickyard", description="Market quotes on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        command_parser = _add_command(
            subparsers, function.__name__.replace("_", "-"), function
        )
        command_parser.set_defaults(function=function)
        _add_options(command_parser, _get_parameters(function)[1:])

    query_parser = _add_command(subparsers, "query", query)
    query_parser.set_defaults(function=query)
    query_subparsers = query_parser.add_subparsers(
        required=True, metavar="NAME", dest="name"
    )
    path_parameters = [
        parameter
        for parameter in _get_parameters(query)
        if parameter.name in ("data", "output")
    ]
    for name, function in discover_queries().items():
        _add_options(
            _add_command(query_subparsers, name, function),
            [*path_parameters, *_get_parameters(function)[2:]],
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickyard").setLevel(logging.INFO)
    return function(SparkSession.getActiveSession() or build_session(), **options) or 0
