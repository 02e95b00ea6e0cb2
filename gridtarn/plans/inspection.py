"""Inspect tables by path or through the catalog."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtarn.datasets import TRACE
from gridtarn.functions.attempts import has_valid_end
from gridtarn.functions.columns import MICROSECOND_FORMATS
from gridtarn.functions.epochs import epoch_time
from gridtarn.lake import Lake
from gridtarn.operators.ranking import top_n_with_position
from gridtarn.operators.union import union_by_name
from gridtarn.sources.catalog import (
    SESSION_CATALOG,
    list_tables,
    get_partition_columns,
    require_catalog,
)
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.inputs import read_traces
from gridtarn.sources.named import read_by_name
from gridtarn.sources.tables import Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class TableInspection:
    """A table's schema, row count and preview rows as JSON."""

    schema: StructType
    row_count: int
    preview: list[str]

    def __str__(self) -> str:
        return "\n".join(
            [
                self.schema.treeString(),
                f"{self.row_count} rows, among them:",
                *self.preview,
            ]
        )


def inspect_table(
    spark: SparkSession, path: str, format: str = "parquet"
) -> TableInspection:
    """Inspect a table by path. The row count reads only file footers. Fails if no table exists at ``path``."""
    df = Table(spark, path, format).read()
    row_json = F.to_json(
        F.struct("*"), {**MICROSECOND_FORMATS, "ignoreNullFields": "false"}
    )
    preview = [text for (text,) in df.select(row_json).take(PREVIEW_ROWS)]
    return TableInspection(df.schema, df.count(), preview)


def describe_columns(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return the position, name and SQL type of each column."""
    records = [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(schema, 1)
    ]
    return create_metadata_df(
        spark, records, "position int, column_name string, data_type string"
    )


def count_rows_per_table(
    spark: SparkSession, schema: str = "default", catalog: str = SESSION_CATALOG
) -> DataFrame:
    """Count the rows of every table in a schema with a single query. Fails if the catalog does not exist."""
    require_catalog(spark, catalog)
    report_schema = (
        "catalog_name string, schema_name string, table_name string, row_count bigint"
    )
    count_dfs = [
        read_by_name(spark, name).select(
            F.lit(catalog).alias("catalog_name"),
            F.lit(schema).alias("schema_name"),
            F.lit(name.table).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for name in list_tables(spark, schema, catalog)
    ]
    return (
        union_by_name(count_dfs)
        if count_dfs
        else create_metadata_df(spark, [], report_schema)
    )


def build_data_dictionary(
    spark: SparkSession, schema: str = "default", catalog: str = SESSION_CATALOG
) -> DataFrame:
    """Every column of every table of a schema, with its type and whether the table is partitioned by it."""
    records = []
    for name in list_tables(spark, schema, catalog):
        partition_columns = get_partition_columns(spark, name)
        for position, (column_name, data_type) in enumerate(
            spark.table(name.sql).dtypes, 1
        ):
            records.append(
                (
                    name.table,
                    position,
                    column_name,
                    data_type,
                    column_name in partition_columns,
                )
            )
    report_schema = "table_name string, position int, column_name string, data_type string, is_partition boolean"
    return create_metadata_df(spark, records, report_schema)


def inspect_migrated_trace(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Attach the trace table, log its inspection, and return its columns with the total and preview row counts."""
    table = (lake or Lake.scratch(spark)).attach(TRACE, data_dir)
    inspection = inspect_table(spark, table.path, table.format)
    log.info("%s\n%s", table.path, inspection)
    count_columns = {
        "row_count": F.lit(inspection.row_count).cast("bigint"),
        "preview_rows": F.lit(len(inspection.preview)),
    }
    return describe_columns(spark, inspection.schema).withColumns(count_columns)


def catalog_inventory(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Attach all datasets, then return the row count of each table registered in the lake's schema."""
    lake = lake or Lake.scratch(spark, registered=True)
    lake.attach_all(data_dir)
    return count_rows_per_table(spark, lake.schema)


def describe_schema_tables(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Attach all datasets, then return their column metadata from the catalog."""
    lake = lake or Lake.scratch(spark, registered=True)
    lake.attach_all(data_dir)
    return build_data_dictionary(spark, lake.schema)


def latest_traces_preview(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most recently ended attempts with formatted times. Unlike a plain limit, this is deterministic."""
    preview_columns = ["trace_id", "job_id", "site", "status", "finaltimestamp"]
    order_by = [
        F.desc_nulls_last(name)
        for name in ("finaltimestamp", "trace_id", "job_id", "site", "status")
    ]
    latest_df = top_n_with_position(
        read_traces(spark, data_dir).filter(has_valid_end()).select(*preview_columns),
        count,
        order_by,
    )
    return latest_df.select(
        "position",
        *preview_columns,
        epoch_time("finaltimestamp", "ms").cast("string").alias("final_time"),
    )
