"""Read tables by catalog name without exposing partially applied changes.

The catalog only stores a table's location, which is inconsistent during a swap or after a writer is killed
mid-swap. Such a table is read by path instead, which returns its rows from before the change.
"""

import re
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridtarn.errors import NoSuchTableError
from gridtarn.functions.columns import quoted
from gridtarn.sources.catalog import (
    SESSION_CATALOG,
    TableName,
    current_schema,
    get_table_path,
)
from gridtarn.sources.inputs import open_table
from gridtarn.sources.tables import Table

# Matches the fully qualified table and view names in EXPLAIN output.
_RELATION_PATTERN = re.compile(r"SubqueryAlias (\w+)\.(\w+)\.(\w+)$", re.MULTILINE)


def table_named(spark: SparkSession, name: TableName) -> Table:
    """Resolve a catalog name to a ``Table`` for writing, detecting its storage format."""
    path = get_table_path(spark, name)
    if path is None:
        raise NoSuchTableError(f"the catalog has no table {name.sql}")
    return Table(spark, path, open_table(spark, path).format, name)


def read_by_name(spark: SparkSession, name: TableName) -> DataFrame:
    """Read a table or view by its catalog name."""
    table = _find_partially_swapped_table(spark, name)
    return table.read() if table else run_sql(spark, f"TABLE {name.sql}", schema=None)


def run_sql(
    spark: SparkSession,
    statement: str,
    schema: str | None = "default",
    parameters: Mapping[str, Any] | None = None,
    catalog: str = SESSION_CATALOG,
) -> DataFrame:
    """Run Spark SQL, resolving unqualified table names in ``schema``, or in the current schema if it is None.

    ``:name`` markers are bound to ``parameters`` as values, never interpolated. The session's current schema is
    restored afterwards. A partially swapped table returns its pre-swap rows when referenced by its unqualified
    name. Referencing it by a qualified name or through a view raises an error before the statement runs.
    """
    sql_args = dict(parameters or {})

    def find_partially_swapped_tables() -> dict[TableName, Table]:
        plan = (
            spark.sql(f"EXPLAIN EXTENDED {statement}", sql_args)
            .first()[0]
            .replace("`", "")
        )
        names = {
            TableName(parts[1], parts[2], parts[0])
            for parts in _RELATION_PATTERN.findall(plan)
        }
        return {
            name: table
            for name in names
            if (table := _find_partially_swapped_table(spark, name))
        }

    with ExitStack() as stack:
        if schema:
            stack.enter_context(current_schema(spark, schema, catalog))
        if partially_swapped := find_partially_swapped_tables():
            for name, table in partially_swapped.items():
                if (name.catalog, name.schema.lower()) == (
                    catalog,
                    (schema or "").lower(),
                ):
                    table.read().createTempView(quoted(name.table))
                    stack.callback(spark.catalog.dropTempView, name.table)
            for table in find_partially_swapped_tables().values():
                raise table.unfinished_error()
        return spark.sql(statement, sql_args)


def _find_partially_swapped_table(spark: SparkSession, name: TableName) -> Table | None:
    path = get_table_path(spark, name)
    return table if path and (table := Table(spark, path)).half_swap() else None
