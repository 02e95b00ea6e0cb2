"""Commands for data corrections and table maintenance."""

from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridtarn.cli.options import Commands, assignment, resolve_table
from gridtarn.datasets import DATASETS
from gridtarn.functions.epochs import TICKS_PER_SECOND
from gridtarn.lake import Lake
from gridtarn.operators.compaction import TARGET_FILE_BYTES, compact
from gridtarn.operators.row_changes import delete_where, update_where, upsert
from gridtarn.operators.statistics import (
    estimate_column_statistics,
    compute_exact_column_statistics,
    compute_file_statistics,
)
from gridtarn.plans.corrections import purge_jobs, repair_epochs
from gridtarn.plans.maintenance import MIN_RETENTION, find_stale_table_files
from gridtarn.plans.mirror import mirror_lake

_MIB = 1024 * 1024


def add_commands(commands: Commands) -> None:
    commands.add_for_table("delete", _delete).add_argument(
        "--where", required=True, metavar="SQL"
    )

    update = commands.add_for_table("update", _update)
    update.add_argument("--where", required=True, metavar="SQL")
    update.add_argument(
        "--set", type=assignment, action="append", required=True, metavar="COLUMN=SQL"
    )

    merge = commands.add_for_table("upsert", _upsert)
    merge.add_argument(
        "--changes", required=True, metavar="PATH", help="Parquet with one row per key"
    )
    merge.add_argument("--keys", nargs="+", required=True, metavar="COLUMN")

    repair = commands.add_for_table("repair", _repair)
    repair.add_argument(
        "--wrong-unit", nargs="+", choices=list(TICKS_PER_SECOND), required=True
    )

    purge = commands.add("purge", _purge)
    purge.add_argument("lake", help="the lake's root")
    purge.add_argument(
        "--changes", required=True, metavar="PATH", help="the change feed, as Parquet"
    )
    purge.add_argument("--schema", default="default")

    compaction = commands.add_for_table("compact", _compact)
    compaction.add_argument(
        "--target", metavar="PATH", help="write here and leave the table as it is"
    )
    compaction.add_argument("--file-mib", type=int, default=TARGET_FILE_BYTES // _MIB)

    commands.add_for_table("stats", _stats).add_argument(
        "--exact", action="store_true", help="also gives ranges"
    )
    commands.add_for_table("files", _files).add_argument(
        "--columns", nargs="+", default=[], metavar="COLUMN"
    )

    commands.add_for_table("recover", _recover)

    mirror = commands.add("mirror", _mirror)
    mirror.add_argument("lake", help="the lake's root")
    mirror.add_argument("copy", help="the root of the copy, on any store")
    mirror.add_argument(
        "--recheck",
        action="store_true",
        help="also read the files that earlier runs have compared",
    )

    stale = commands.add("stale", _stale)
    stale.add_argument("lake", help="the lake's root")
    stale.add_argument("--retention-days", type=int, default=MIN_RETENTION.days)


def _delete(spark: SparkSession, options: Namespace) -> None:
    """Delete the rows that match a condition."""
    delete_where(resolve_table(spark, options), options.where)


def _update(spark: SparkSession, options: Namespace) -> None:
    """Update the rows that match a condition."""
    update_where(resolve_table(spark, options), options.where, dict(options.set))


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert rows by key, replacing matching rows and inserting new ones."""
    upsert(
        resolve_table(spark, options), spark.read.parquet(options.changes), options.keys
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Convert epochs stored in the wrong unit in the time column used for partitioning."""
    repair_epochs(resolve_table(spark, options), *options.wrong_unit)


def _purge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Purge deleted jobs from all datasets in a lake."""
    lake = Lake(spark, options.lake, options.schema, options.format)
    return purge_jobs(
        [lake.table_of(dataset) for dataset in DATASETS],
        spark.read.parquet(options.changes),
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table into fewer files of bounded size."""
    compact(resolve_table(spark, options), options.target, options.file_mib * _MIB)


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Restore a table's files after an interrupted file swap. Must not run concurrently with a writer."""
    resolve_table(spark, options).prepare_change()


def _stats(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute null and distinct counts for each column."""
    table = resolve_table(spark, options)
    return (
        compute_exact_column_statistics(table.read())
        if options.exact
        else estimate_column_statistics(table)
    )


def _files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute statistics for each data file in a table."""
    return compute_file_statistics(resolve_table(spark, options), options.columns)


def _mirror(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sync and verify a replica of a lake's tables, rewriting only the partitions that differ."""
    return mirror_lake(spark, options.lake, options.copy, recheck=options.recheck)


def _stale(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a lake's unreferenced files that are past the retention period. Nothing is deleted."""
    tables = Lake(spark, options.lake, None, options.format).tables()
    return find_stale_table_files(
        tables, datetime.now(UTC), timedelta(days=options.retention_days)
    )
