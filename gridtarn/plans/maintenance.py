"""Storage maintenance: statistics and audits of table data files. Nothing is deleted.

The audits compare two DataFrames. A *file manifest* has ``(file_uri, table_name, size_bytes, removed_at)`` for
each file that a table references or once referenced, and a *listing* has ``(object_path, size_bytes, modified_at)``
for each object in storage. Both can come from an inventory service or directly from the file system.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.datasets import TRACE
from gridtarn.functions.columns import truncating_div
from gridtarn.functions.epochs import utc_literal
from gridtarn.functions.paths import parent_directory, is_hidden_path, uri_to_path
from gridtarn.lake import Lake
from gridtarn.operators.compaction import TARGET_FILE_BYTES
from gridtarn.operators.statistics import (
    compute_exact_column_statistics,
    compute_file_statistics,
)
from gridtarn.operators.union import union_by_name
from gridtarn.sources.inputs import read_input, read_traces
from gridtarn.sources.table_files import file_record, table_listing
from gridtarn.sources.tables import Table

# Shorter retention is unsafe: a reader may still be using a removed file, or a writer an uncommitted one.
MIN_RETENTION = timedelta(days=7)


def find_stale_files(
    listing: DataFrame,
    manifest: DataFrame,
    run_time: datetime,
    retention: timedelta = MIN_RETENTION,
) -> DataFrame:
    """Return objects older than the retention period that no table has referenced during that period.

    ``reason`` is ``removed`` if a table once referenced the object, otherwise ``never_used``. The listing must
    exclude metadata files, which tables need but do not track in the manifest.
    """
    if retention < MIN_RETENTION:
        raise ValueError(f"the retention must be at least {MIN_RETENTION.days} days")
    cutoff = utc_literal(run_time - retention)
    references = manifest.groupBy(uri_to_path("file_uri").alias("object_path")).agg(
        F.bool_or(F.col("removed_at").isNull() | (F.col("removed_at") >= cutoff)).alias(
            "protected"
        )
    )
    return (
        listing.filter(F.col("modified_at") < cutoff)
        .join(references, "object_path", "left")
        .filter(~F.col("protected").eqNullSafe(True))
        .select(
            "object_path",
            "size_bytes",
            "modified_at",
            F.when(F.col("protected").isNull(), "never_used")
            .otherwise("removed")
            .alias("reason"),
        )
    )


def find_stale_table_files(
    tables: Sequence[Table], run_time: datetime, retention: timedelta = MIN_RETENTION
) -> DataFrame:
    """Find stale files in the tables' folders: superseded files, output of aborted runs and other orphan files."""
    if not tables:
        raise ValueError("there are no tables whose folders could be searched")
    listings = list(map(table_listing, tables))
    return find_stale_files(
        union_by_name(listings),
        union_by_name(map(file_record, tables, listings)),
        run_time,
        retention,
    )


def build_compaction_report(before: Table, after: Table, id_column: str) -> DataFrame:
    """Report each partition's rows, distinct ``ids`` and bytes after compaction, and file counts before and after."""
    partition_cols = after.layout().partition_by
    metric_dfs = [
        after.read()
        .groupBy(*partition_cols)
        .agg(F.count("*").alias("row_count"), F.count_distinct(id_column).alias("ids")),
        compute_file_statistics(before).select(
            *partition_cols, F.lit(1).alias("files_before")
        ),
        compute_file_statistics(after).select(
            *partition_cols,
            F.lit(1).alias("files_after"),
            F.col("size_bytes").alias("bytes_after"),
        ),
    ]
    metric_cols = ("row_count", "ids", "files_before", "files_after", "bytes_after")
    return (
        union_by_name(metric_dfs)
        .groupBy(*partition_cols)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def stale_files(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 3, 1),
    retention: timedelta = MIN_RETENTION,
) -> DataFrame:
    """Find stale objects in an inventory, excluding metadata files. ``run_time`` should be the time of the listing."""
    listing, manifest = (
        read_input(spark, data_dir, name) for name in ("store_listing", "table_files")
    )
    return find_stale_files(
        listing.filter(~is_hidden_path("object_path")), manifest, run_time, retention
    )


def missing_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that a table references but that are ``absent`` from storage or have the ``wrong_size``."""
    listing = read_input(spark, data_dir, "store_listing").withColumnRenamed(
        "size_bytes", "found_bytes"
    )
    return (
        _get_referenced_files(spark, data_dir)
        .join(listing, "object_path", "left")
        .filter(~F.col("size_bytes").eqNullSafe(F.col("found_bytes")))
        .select(
            "table_name",
            "object_path",
            F.when(F.col("found_bytes").isNull(), "absent")
            .otherwise("wrong_size")
            .alias("problem"),
            F.col("size_bytes").alias("expected_bytes"),
            "found_bytes",
        )
    )


def compaction_backlog(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Count the excess active files in each table directory, given a target file size of ``file_bytes``."""
    target_file_count = F.greatest(
        truncating_div(F.col("total_bytes") + (file_bytes - 1), file_bytes), F.lit(1)
    )
    return (
        _get_referenced_files(spark, data_dir)
        .groupBy("table_name", parent_directory("object_path").alias("directory"))
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
        .withColumns(
            {
                "needed_files": target_file_count,
                "surplus_files": F.greatest(
                    F.col("file_count") - target_file_count, F.lit(0)
                ),
            }
        )
    )


def column_stats_exact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write exact statistics for each trace column to ``processed/trace_statistics``."""
    statistics = compute_exact_column_statistics(
        read_traces(spark, data_dir).drop("folder")
    )
    return (lake or Lake.scratch(spark)).save_processed("trace_statistics", statistics)


def data_file_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the traces into a lake and report the size, row count and end time range of each file written."""
    table = (lake or Lake.scratch(spark)).load(TRACE, data_dir)
    column_mapping = {
        "nulls_finaltimestamp": "null_finals",
        "min_finaltimestamp": "min_final",
        "max_finaltimestamp": "max_final",
    }
    return compute_file_statistics(table, ["finaltimestamp"]).withColumnsRenamed(
        column_mapping
    )


def _get_referenced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's active files, deduplicated by normalized path."""
    return (
        read_input(spark, data_dir, "table_files")
        .filter(F.col("removed_at").isNull())
        .groupBy("table_name", uri_to_path("file_uri").alias("object_path"))
        .agg(F.max("size_bytes").alias("size_bytes"))
    )
