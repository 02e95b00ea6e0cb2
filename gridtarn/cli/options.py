"""Options shared by multiple commands."""

import argparse
import inspect
import json
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import SparkSession

from gridtarn.sources.catalog import TableName
from gridtarn.sources.named import table_named
from gridtarn.sources.tables import FORMATS, Table

Action = Callable[[SparkSession, argparse.Namespace], object]


class Commands:
    """Subcommand registry. An action's docstring is its help text, and any DataFrame it returns is its report."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._commands = parser.add_subparsers(
            dest="command", metavar="command", required=True
        )

    def add(self, name: str, action: Action) -> argparse.ArgumentParser:
        command = self._commands.add_parser(
            name, help=inspect.getdoc(action), description=inspect.getdoc(action)
        )
        command.set_defaults(action=action)
        common = command.add_argument_group("options of all commands")
        common.add_argument(
            "--format", choices=FORMATS, default="parquet", help="the format of tables"
        )
        common.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows of the report to print",
        )
        common.add_argument(
            "--output", metavar="PATH", help="store the whole report as a table instead"
        )
        return command

    def add_for_table(self, name: str, action: Action) -> argparse.ArgumentParser:
        """Register a command whose first argument is a table, to be resolved with ``resolve_table``."""
        command = self.add(name, action)
        command.add_argument(
            "table",
            nargs="?",
            help="the table's path; a registered table needs only --name",
        )
        command.add_argument(
            "--name",
            type=table_name,
            metavar="SCHEMA.TABLE",
            help="its name in the catalog",
        )
        return command


def resolve_table(spark: SparkSession, options: argparse.Namespace) -> Table:
    if options.table:
        return Table(spark, options.table, options.format, options.name)
    if not options.name:
        raise ValueError("give the table's path or its --name")
    return table_named(spark, options.name)


def table_name(text: str) -> TableName:
    schema, _, table = text.rpartition(".")
    return TableName(schema or "default", table)


def assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name.strip(), value


def parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, trying the value as JSON, then as an ISO date or datetime, then as a plain string."""
    name, value = assignment(text)
    for parse in (json.loads, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value
