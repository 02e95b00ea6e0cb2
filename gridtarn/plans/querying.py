"""Register tables in the catalog and query them with SQL."""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.datasets import TRACE
from gridtarn.errors import CatalogError
from gridtarn.functions.attempts import failed, has_valid_end
from gridtarn.functions.epochs import epoch_date
from gridtarn.lake import Lake
from gridtarn.sources.catalog import (
    TableName,
    create_schema,
    is_managed,
    get_partition_columns,
    get_table_path,
)
from gridtarn.sources.inputs import read_traces
from gridtarn.sources.named import run_sql
from gridtarn.sources.tables import Table

TRACE_MONTHS_SQL = """
    SELECT year, month, count(*) AS row_count,
           min(finaltimestamp) AS first_final, max(finaltimestamp) AS last_final
    FROM IDENTIFIER(:table)
    GROUP BY year, month
"""

SITE_MONTH_REPORT_SQL = """
    SELECT site, status, count(*) AS row_count, count(DISTINCT job_id) AS jobs,
           sum(greatest(wall_time, 0)) AS wall_seconds, max(max_rss_mb) AS max_rss_mb
    FROM trace
    WHERE year = :year AND month = :month
    GROUP BY site, status
"""

# Aggregate each table to one row per job first, so duplicate records and the probe job cause no join fan-out.
CORE_HOURS_BY_EXECUTABLE_SQL = """
    WITH used AS (
        SELECT job_id, sum(CAST(cores AS BIGINT) * wall_time) AS core_seconds
        FROM (SELECT DISTINCT job_id, trace_id, cores, wall_time FROM trace WHERE year = :year)
        WHERE cores > 0 AND wall_time > 0
        GROUP BY job_id
    )
    SELECT executable, priority, count(*) AS jobs, sum(core_seconds) / 3600 AS core_hours
    FROM used
    JOIN (SELECT job_id, min(priority) AS priority FROM job_info GROUP BY job_id) USING (job_id)
    LEFT JOIN (SELECT job_id, min(executable) AS executable FROM mon_jdls_parsed GROUP BY job_id) USING (job_id)
    GROUP BY executable, priority
"""


def register_table(
    spark: SparkSession, schema: str, name: str, location: str, format: str = "parquet"
) -> Table:
    """Register the files at ``location`` as the external table ``schema.name`` without copying or modifying them.

    All partitions are visible immediately, and later writes through this package keep the catalog entry up to date,
    even when given only the path. Register again after another tool modifies the table. While a commit is
    incomplete, this package reads the previous data under the table name, and other readers get an error.
    """
    return Table(spark, location, format, TableName(schema, name)).register()


def save_managed_table(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Save a DataFrame as a managed table in its own warehouse folder, and read it back by name.

    Saving again replaces the data and schema. Unlike Spark's overwrite, the old data is kept until the write completes.
    """
    spark = df.sparkSession
    table_name = TableName(schema, name)
    create_schema(spark, schema)
    if not spark.catalog.tableExists(table_name.sql):
        df.write.saveAsTable(table_name.sql, format="parquet")
    elif is_managed(spark, table_name) and not get_partition_columns(spark, table_name):
        Table(spark, get_table_path(spark, table_name), name=table_name).replace(
            df, new_schema=True
        )
    else:
        raise CatalogError(
            f"{table_name.sql} exists and is not an unpartitioned managed table"
        )
    return spark.table(table_name.sql)


def register_table_in_place(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Register the trace table's files in place and summarize its monthly partitions through the catalog."""
    lake = lake or Lake.scratch(spark, registered=True)
    unregistered_table = replace(lake, schema=None).attach(TRACE, data_dir)
    table = register_table(
        spark,
        lake.schema,
        TRACE.name,
        unregistered_table.path,
        unregistered_table.format,
    )
    return run_sql(spark, TRACE_MONTHS_SQL, lake.schema, {"table": table.name.table})


def site_month_report(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    year: int = 2024,
    month: int = 9,
) -> DataFrame:
    """Attach the traces and report one month's attempts by site and status, scanning only that month's partition."""
    lake = lake or Lake.scratch(spark, registered=True)
    lake.attach(TRACE, data_dir)
    return run_sql(
        spark, SITE_MONTH_REPORT_SQL, lake.schema, {"year": year, "month": month}
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    statement: str = CORE_HOURS_BY_EXECUTABLE_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Attach all datasets, then run a SQL statement against ``trace``, ``job_info`` and ``mon_jdls_parsed``.

    The default statement reports core hours in 2024 by executable and priority.
    """
    lake = lake or Lake.scratch(spark, registered=True)
    lake.attach_all(data_dir)
    return run_sql(
        spark,
        statement,
        lake.schema,
        {"year": 2024} if parameters is None else parameters,
    )


def create_managed_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save row counts, failure counts and wall time per site and day as the managed table ``site_daily_summary``.

    Rows without a valid end time are grouped under a null day, so the counts reconcile with the source.
    """
    lake = lake or Lake.scratch(spark, registered=True)
    day = F.when(has_valid_end(), epoch_date("finaltimestamp", "ms")).alias("day")
    summary = (
        read_traces(spark, data_dir)
        .groupBy("site", day)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(failed()).alias("failed_rows"),
            F.sum(F.greatest("wall_time", F.lit(0))).alias("wall_seconds"),
        )
    )
    return save_managed_table(summary, lake.schema, "site_daily_summary")
