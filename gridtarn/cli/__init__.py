"""Command-line interface. Run with ``python -m gridtarn <command>`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridtarn.cli import changing, jobs, loading, querying
from gridtarn.cli.options import Commands
from gridtarn.errors import LakeError
from gridtarn.session import build_session
from gridtarn.sources.tables import Table

log = logging.getLogger("gridtarn")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridtarn",
        description="A lakehouse for the monitoring data of a computing grid.",
    )
    commands = Commands(parser)
    for group in (loading, querying, changing, jobs):
        group.add_commands(commands)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Execute a parsed command, print or save its report, and return the exit code."""
    try:
        report = options.action(spark, options)
        if isinstance(report, DataFrame) and options.output:
            Table(spark, options.output, options.format).replace(report)
        elif isinstance(report, DataFrame):
            report.show(options.show, truncate=False)
    except (LakeError, AnalysisException, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with build_session(
        f"gridtarn {options.command}", delta=options.format == "delta"
    ) as spark:
        return run(spark, options)
