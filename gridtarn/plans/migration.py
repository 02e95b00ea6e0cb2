"""Migrations that consolidate a dataset's source folders into one table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.datasets import DESCRIPTIONS, JOB_INFO, TRACE
from gridtarn.errors import UnsafeTargetError
from gridtarn.functions.epochs import MONTH_KEYS, MonthPartitioning, month_keys
from gridtarn.operators.union import UnionMode, union_all
from gridtarn.sources.folders import (
    FolderScan,
    build_folder_report,
    scan_folders,
    get_loaded_dataframes,
)
from gridtarn.sources.storage import join, paths_overlap
from gridtarn.sources.tables import Layout, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationResult:
    """A migration's folder scan results and whether it wrote the table."""

    table: Table
    scans: list[FolderScan]
    written: bool

    def report(self) -> DataFrame:
        """Return the outcome and row count of each folder."""
        return build_folder_report(self.table.spark, self.scans)


def scan_sources(
    spark: SparkSession,
    source_root: str,
    folders: Sequence[str],
    months: MonthPartitioning | None = None,
    *,
    adopt_names: bool = False,
) -> list[FolderScan]:
    """Scan each folder once, as a migration would, and derive the ``year`` and ``month`` partition columns.

    A folder without the timestamp column is reported as an error. With ``adopt_names``, columns are first renamed
    by position to match the first loaded folder, which supports legacy dumps with different names in the same order.
    """
    scans = scan_folders(spark, source_root, list(dict.fromkeys(folders)))
    if adopt_names:
        column_names = next(
            (scan.rows.columns for scan in scans if scan.rows is not None), []
        )
        scans = [
            scan.then(lambda df: _rename_columns_by_position(df, column_names))
            for scan in scans
        ]
    return [scan.then(months.apply) for scan in scans] if months else scans


def migrate(
    spark: SparkSession,
    source_root: str,
    folders: Sequence[str],
    target: str | Table,
    months: MonthPartitioning | None = None,
    *,
    by: UnionMode = "position",
    adopt_names: bool = False,
    strict: bool = False,
    new_schema: bool = False,
    gather: bool = True,
    statistics: bool = True,
    change_id: str | None = None,
) -> MigrationResult:
    """Overwrite the ``target`` table with all rows from ``<source_root>/<folder>/data/*.parquet``.

    Source and target may be on different storage systems. Folders are unioned in the given order, matching columns
    ``by`` position or name, without deduplication. With ``months``, the table is partitioned by year and month.

    A folder that is missing, unreadable, empty or lacks the timestamp column is reported and skipped; with
    ``strict``, any of these except an empty folder fails the run. The run also fails if the folders cannot be
    unioned, or if the result is incompatible with the existing table and ``new_schema`` is not set. The existing
    table is left unchanged if the run fails, is interrupted or finds no usable folder.

    Rows are shuffled once to reduce the number of files per monthly partition. ``gather=False`` skips that shuffle
    at the cost of one file per task and month, which suits dumps that are already sorted by time.

    The new files are read back to compute statistics, which all subsequent writes keep up to date.
    ``statistics=False`` skips that pass for a table that has no statistics yet.
    """
    table = target if isinstance(target, Table) else Table(spark, target)
    for folder in folders:
        if paths_overlap(spark, table.path, join(source_root, folder)):
            raise UnsafeTargetError(
                f"the target {table.path} overlaps the source folder {folder}"
            )

    scans = scan_sources(spark, source_root, folders, months, adopt_names=adopt_names)
    source_dfs = get_loaded_dataframes(scans, strict=strict)
    if not source_dfs:
        log.warning("no folder is usable, so %s stays as it is", table.path)
        return MigrationResult(table, scans, written=False)

    combined_df = union_all(source_dfs, by)
    layout = Layout.of(combined_df, months)
    options = {"gather": gather, "new_schema": new_schema, "statistics": statistics}
    table.replace_fitted(
        combined_df,
        layout,
        **options,
        change_id=change_id,
        notes=summarize_scans(scans),
    )
    log.info("wrote %s", table.path)
    return MigrationResult(table, scans, written=True)


def migrate_traces(
    spark: SparkSession,
    source_root: str,
    folders: Sequence[str],
    target: str | Table,
    **options: Any,
) -> MigrationResult:
    """Migrate traces, partitioned by the month in which the attempt ended."""
    return migrate(spark, source_root, folders, target, TRACE.months, **options)


def migrate_job_records(
    spark: SparkSession,
    source_root: str,
    folders: Sequence[str],
    target: str | Table,
    **options: Any,
) -> MigrationResult:
    """Migrate job records, partitioned by the month in which the job was submitted."""
    return migrate(spark, source_root, folders, target, JOB_INFO.months, **options)


def migrate_descriptions(
    spark: SparkSession,
    source_root: str,
    folders: Sequence[str],
    target: str | Table,
    **options: Any,
) -> MigrationResult:
    """Migrate job descriptions, unchanged and unpartitioned."""
    return migrate(spark, source_root, folders, target, DESCRIPTIONS.months, **options)


def summarize_scans(scans: Sequence[FolderScan]) -> dict[str, int]:
    """Return the number of loaded folders and their total row count."""
    row_counts = [scan.row_count for scan in scans if scan.rows is not None]
    return {"folders_loaded": len(row_counts), "source_rows": sum(row_counts)}


def count_timezone_shifted_rows(table: Table) -> DataFrame:
    """Count the rows in each local-time monthly partition, and how many fall in a different month in UTC."""
    months = table.layout().months
    utc_keys = month_keys(months.column, months.unit)
    is_shifted = (F.col("year") != utc_keys["year"]) | (
        F.col("month") != utc_keys["month"]
    )
    return (
        table.read()
        .groupBy(*MONTH_KEYS)
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_shifted).alias("moved_rows")
        )
    )


def _rename_columns_by_position(df: DataFrame, column_names: list[str]) -> DataFrame:
    return df.toDF(*column_names[: len(df.columns)], *df.columns[len(column_names) :])
