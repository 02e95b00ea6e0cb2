"""Commands that inspect and query tables, by path or through the catalog."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from gridtarn.cli.options import Commands, parameter
from gridtarn.lake import Lake
from gridtarn.plans.export import DEFAULT_ROW_LIMIT, export_schema
from gridtarn.plans.inspection import (
    count_rows_per_table,
    build_data_dictionary,
    inspect_table,
)
from gridtarn.plans.querying import register_table, save_managed_table
from gridtarn.sources.catalog import SESSION_CATALOG, analyze_table
from gridtarn.sources.named import run_sql


def add_commands(commands: Commands) -> None:
    commands.add("inspect", _inspect).add_argument("table", help="the table's path")

    register = commands.add("register", _register)
    for argument in ("schema", "name", "location"):
        register.add_argument(argument)
    register.add_argument(
        "--analyze",
        action="store_true",
        help="also store statistics for Spark's optimizer",
    )

    _add_schema_arguments(commands.add("inventory", _inventory))
    _add_schema_arguments(commands.add("describe", _describe))

    sql = _add_schema_arguments(commands.add("sql", _sql))
    sql.add_argument("statement")
    sql.add_argument(
        "--param",
        type=parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="the value of :NAME",
    )
    sql.add_argument(
        "--save-as",
        metavar="TABLE",
        help="save the result as a managed table of the schema",
    )

    export = _add_schema_arguments(commands.add("export", _export))
    export.add_argument("output_dir", help="a folder that all executors can reach")
    export.add_argument(
        "--limit",
        type=int,
        default=DEFAULT_ROW_LIMIT,
        help="rows per table; 0 means all",
    )
    export.add_argument(
        "--null-marker",
        metavar="TEXT",
        help="write this for null, in place of an empty field",
    )


def _inspect(spark: SparkSession, options: Namespace) -> None:
    """Show a table's schema, row count and five sample rows."""
    print(inspect_table(spark, options.table, options.format))


def _register(spark: SparkSession, options: Namespace) -> None:
    """Register existing files as an external table in the catalog."""
    table = register_table(
        spark, options.schema, options.name, options.location, options.format
    )
    if table.half_swap():
        raise table.unfinished_error()
    if options.analyze:
        analyze_table(spark, table.name)


def _inventory(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check that a catalog exists, and count the rows of each table in a schema."""
    return count_rows_per_table(spark, _resolve_schema(spark, options), options.catalog)


def _describe(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the columns of each table in a schema."""
    return build_data_dictionary(
        spark, _resolve_schema(spark, options), options.catalog
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL statement against a schema."""
    result = run_sql(
        spark,
        options.statement,
        _resolve_schema(spark, options),
        dict(options.param),
        options.catalog,
    )
    return (
        save_managed_table(result, options.schema, options.save_as)
        if options.save_as
        else result
    )


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export every table in a schema as CSV."""
    schema = _resolve_schema(spark, options)
    return export_schema(
        spark,
        options.output_dir,
        schema,
        options.limit,
        options.catalog,
        options.null_marker,
    )


def _add_schema_arguments(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("--catalog", default=SESSION_CATALOG)
    command.add_argument("--schema", default="default")
    command.add_argument(
        "--lake",
        metavar="ROOT",
        help="first register this lake's tables, if there is no metastore",
    )
    return command


def _resolve_schema(spark: SparkSession, options: Namespace) -> str:
    if options.lake:
        Lake(spark, options.lake, options.schema, options.format).register_all()
    return options.schema
