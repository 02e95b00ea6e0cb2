"""Table and schema operations on the catalogs available to the session."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import AtomicType, StructType

from gridtarn.errors import CatalogError
from gridtarn.functions.columns import quoted
from gridtarn.sources.publishing import strip_version
from gridtarn.sources.storage import join

SESSION_CATALOG = "spark_catalog"

_STAGING_SUFFIX = "__gridtarn_draft"
_PLACEHOLDER_COMMENT_PREFIX = "gridtarn stand-in for "
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableName(NamedTuple):
    schema: str
    table: str
    catalog: str = SESSION_CATALOG

    @property
    def sql(self) -> str:
        return f"{_schema_sql(self.schema, self.catalog)}.{quoted(self.table)}"


def require_catalog(spark: SparkSession, catalog: str) -> list[str]:
    """Return all catalog names, raising ``CatalogError`` if ``catalog`` is not among them."""
    if spark.conf.get(f"spark.sql.catalog.{catalog}", None):
        # Spark lists a configured catalog only after its first use.
        spark.sql(f"SHOW SCHEMAS IN {quoted(catalog)}")
    names = [row.catalog for row in spark.sql("SHOW CATALOGS").collect()]
    if catalog not in names:
        raise CatalogError(
            f"there is no catalog {catalog}; available: {', '.join(names)}"
        )
    return names


def create_schema(
    spark: SparkSession,
    schema: str,
    location: str | None = None,
    catalog: str = SESSION_CATALOG,
) -> None:
    """Create a schema if it does not exist. Managed tables are stored in ``location`` or the session's warehouse."""
    location_clause = f" LOCATION {_sql_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_schema_sql(schema, catalog)}{location_clause}"
    )


def list_tables(
    spark: SparkSession, schema: str, catalog: str = SESSION_CATALOG
) -> list[TableName]:
    """List a schema's tables sorted by name, excluding temporary views and staging tables."""
    rows = spark.sql(f"SHOW TABLES IN {_schema_sql(schema, catalog)}").collect()
    names = (row.tableName for row in rows if not row.isTemporary)
    return sorted(
        TableName(schema, name, catalog)
        for name in names
        if not name.endswith(_STAGING_SUFFIX)
    )


def get_partition_columns(spark: SparkSession, name: TableName) -> list[str]:
    """Return the table's partition columns as registered in the catalog."""
    return list(_describe_extended(spark, name).get("# Partition Information", {}))


def get_table_location(spark: SparkSession, name: TableName) -> str | None:
    """Return the table's storage location, or None for a view."""
    return _get_table_details(spark, name).get("Location")


def get_table_path(spark: SparkSession, name: TableName) -> str | None:
    """Return the unversioned path that a table or its placeholder view refers to, or None if there is none."""
    details = (
        _get_table_details(spark, name) if spark.catalog.tableExists(name.sql) else {}
    )
    if details.get("Comment", "").startswith(_PLACEHOLDER_COMMENT_PREFIX):
        return details["Comment"].removeprefix(_PLACEHOLDER_COMMENT_PREFIX)
    return strip_version(details["Location"]) if "Location" in details else None


def is_managed(spark: SparkSession, name: TableName) -> bool:
    """Return whether the table is managed, meaning that dropping it also deletes its data files."""
    return _get_table_details(spark, name).get("Type") == "MANAGED"


def register_external_table(
    spark: SparkSession,
    name: TableName,
    location: str,
    format: str,
    table_schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Register a table over existing files, or update its location, schema and partitions. Only metadata changes."""
    table_type = _check_existing_entry(spark, name, strip_version(location))
    if table_type in ("MANAGED", "EXTERNAL") and format != "delta":
        spark.catalog.refreshTable(name.sql)
        same_schema = (
            spark.table(name.sql).schema.simpleString() == table_schema.simpleString()
        )
        same_location = get_table_location(spark, name) == location
        existing_partition_cols = get_partition_columns(spark, name)
        if not (partition_by or existing_partition_cols):
            if not same_schema:
                _set_columns(spark, name, table_schema)
            if not same_location:
                spark.sql(
                    f"ALTER TABLE {name.sql} SET LOCATION {_sql_string_literal(location)}"
                )
            return
        if (
            same_schema
            and same_location
            and existing_partition_cols == list(partition_by)
        ):
            spark.sql(f"MSCK REPAIR TABLE {name.sql} SYNC PARTITIONS")
            return
        if table_type == "MANAGED":
            raise CatalogError(
                f"{name.sql} is a managed table that is partitioned otherwise or elsewhere"
            )
    if format == "delta":
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name.sql} USING delta LOCATION {_sql_string_literal(location)}"
        )
        return
    # A new table has no registered partitions, so use a staging name until they have all been recovered.
    staging_name = (
        name._replace(table=name.table + _STAGING_SUFFIX) if partition_by else name
    )
    _drop_entry(
        spark,
        staging_name,
        _check_existing_entry(spark, staging_name, strip_version(location)),
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    storage_clause = (
        f"USING {format} {partition_clause} LOCATION {_sql_string_literal(location)}"
    )
    spark.sql(
        f"CREATE TABLE {staging_name.sql} ({table_schema.toDDL()}) {storage_clause}"
    )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {staging_name.sql}")
        _drop_entry(spark, name, table_type)
        spark.sql(
            f"ALTER TABLE {staging_name.sql} RENAME TO {quoted(name.schema)}.{quoted(name.table)}"
        )


def create_placeholder_view(
    spark: SparkSession,
    name: TableName,
    path: str,
    table_schema: StructType,
    message: str,
) -> bool:
    """Replace a table with a placeholder view that has the same schema and fails with ``message`` when read.

    For a managed table, do nothing and return False, because dropping it would delete its data files.
    """
    table_type = _check_existing_entry(spark, name, path)
    if table_type == "MANAGED":
        return False
    _drop_entry(spark, name, table_type)
    error_expr = f"raise_error({_sql_string_literal(message)})"
    query = f"SELECT CAST({error_expr} AS STRUCT<{table_schema.toDDL()}>) AS row FROM range(1) WHERE CAST({error_expr} AS BOOLEAN)"
    spark.sql(
        f"CREATE VIEW {name.sql} COMMENT {_sql_string_literal(_PLACEHOLDER_COMMENT_PREFIX + path)} AS SELECT row.* FROM ({query})"
    )
    return True


def alter_partitions(
    spark: SparkSession,
    name: TableName,
    location: str,
    added: Iterable[str],
    dropped: Iterable[str],
) -> None:
    """Add and drop partitions, given as paths relative to ``location``, without scanning the other partitions."""
    if add_specs := " ".join(
        f"{_partition_sql(p)} LOCATION {_sql_string_literal(join(location, p))}"
        for p in added
    ):
        spark.sql(f"ALTER TABLE {name.sql} ADD IF NOT EXISTS {add_specs}")
    if drop_specs := ", ".join(map(_partition_sql, dropped)):
        spark.sql(f"ALTER TABLE {name.sql} DROP IF EXISTS {drop_specs}")
    spark.catalog.refreshTable(name.sql)


def analyze_table(spark: SparkSession, name: TableName) -> None:
    """Store table size and statistics for atomic-type columns in the catalog for Spark's optimizer."""
    atomic_cols = [
        quoted(field.name)
        for field in spark.table(name.sql).schema
        if isinstance(field.dataType, AtomicType)
    ]
    columns_clause = f"FOR COLUMNS {', '.join(atomic_cols)}" if atomic_cols else ""
    spark.sql(f"ANALYZE TABLE {name.sql} COMPUTE STATISTICS {columns_clause}")


@contextmanager
def current_schema(
    spark: SparkSession, schema: str, catalog: str = SESSION_CATALOG
) -> Iterator[None]:
    """Temporarily resolve unqualified table names against ``schema``."""
    previous_schema = _schema_sql(
        spark.catalog.currentDatabase().strip("`"), spark.catalog.currentCatalog()
    )
    spark.sql(f"USE {_schema_sql(schema, catalog)}")
    try:
        yield
    finally:
        spark.sql(f"USE {previous_schema}")


def _check_existing_entry(
    spark: SparkSession, name: TableName, path: str
) -> str | None:
    """Return the table type of ``name``, or None if it does not exist. Raise if it does not refer to ``path``."""
    if not spark.catalog.tableExists(name.sql):
        return None
    if get_table_path(spark, name) != path:
        raise CatalogError(f"{name.sql} is taken by a table that is not at {path}")
    return _get_table_details(spark, name)["Type"]


def _drop_entry(spark: SparkSession, name: TableName, table_type: str | None) -> None:
    """Drop a catalog entry only if it is a view or external table, so no data files are deleted."""
    if table_type in ("VIEW", "EXTERNAL"):
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name.sql}")


def _set_columns(
    spark: SparkSession, name: TableName, table_schema: StructType
) -> None:
    # SQL cannot drop or retype a column of a Parquet table, and dropping a managed table would delete its files.
    jvm_session = spark._jsparkSession
    external_catalog = jvm_session.sharedState().externalCatalog()
    external_catalog.alterTableSchema(
        name.schema.lower(),
        name.table.lower(),
        jvm_session.parseDataType(table_schema.json()),
    )
    spark.catalog.refreshTable(name.sql)


def _partition_sql(folder: str) -> str:
    pairs = (map(unquote, segment.split("=", 1)) for segment in folder.split("/"))
    terms = (
        f"{quoted(key)} = {'NULL' if value == _NULL_PARTITION else _sql_string_literal(value)}"
        for key, value in pairs
    )
    return f"PARTITION ({', '.join(terms)})"


def _describe_extended(
    spark: SparkSession, name: TableName
) -> dict[str, dict[str, str]]:
    """The output of ``DESCRIBE EXTENDED`` by section heading."""
    section: dict[str, str] = {}
    sections = {}
    for label, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {name.sql}").collect():
        if label.startswith("# ") and not value:
            section = sections[label] = {}
        elif label not in ("", "# col_name"):
            section[label] = value
    return sections


def _get_table_details(spark: SparkSession, name: TableName) -> dict[str, str]:
    return _describe_extended(spark, name).get("# Detailed Table Information", {})


def _schema_sql(schema: str, catalog: str) -> str:
    return f"{quoted(catalog)}.{quoted(schema)}"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
