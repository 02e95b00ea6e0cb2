"""Discover and read source folders. Each holds one dump of a dataset at ``<root>/<folder>/data/*.parquet``."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.errors import JOB_FAILURES, SourceError, describe_failure
from gridtarn.parallel import parallel_map
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.storage import Store, join, without_globs

log = logging.getLogger(__name__)


class ScanOutcome(StrEnum):
    LOADED = "loaded"
    EMPTY = "empty"
    ERROR = "error"


@dataclass(frozen=True)
class FolderScan:
    """The result of scanning one folder. ``rows`` is set only if the folder was loaded."""

    folder: str
    outcome: ScanOutcome
    row_count: int | None = None
    detail: str | None = None
    rows: DataFrame | None = None

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "FolderScan":
        """Transform a loaded folder's DataFrame. If the transformation fails, the outcome becomes ``ERROR``."""
        if self.rows is None:
            return self
        try:
            return replace(self, rows=transform(self.rows))
        except JOB_FAILURES as error:
            return replace(
                self,
                outcome=ScanOutcome.ERROR,
                detail=describe_failure(error),
                rows=None,
            )


def find_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """List the folders under ``root`` whose names start with ``prefix``, sorted by name."""
    return [
        e.name
        for e in Store(spark, root).entries(root)
        if e.is_folder and e.name.startswith(prefix)
    ]


def read_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Read the ``*.parquet`` files directly under ``<root>/<folder>/data``, merging their schemas."""
    data_dir = join(root, folder, "data")
    entries = Store(spark, data_dir).entries(data_dir)
    files = [
        entry.name
        for entry in entries
        if not entry.is_folder and entry.name.endswith(".parquet")
    ]
    if not files:
        raise SourceError(f"there are no Parquet files in {data_dir}")
    # Passing the folder takes one listing instead of a request per file, but Spark would also read any subfolders.
    paths = (
        [join(data_dir, file) for file in files]
        if any(entry.is_folder for entry in entries)
        else [data_dir]
    )
    reader = spark.read.options(
        pathGlobFilter="*.parquet", mergeSchema=True, ignoreCorruptFiles=False
    )
    return reader.parquet(*map(without_globs, paths))


def scan_folders(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> list[FolderScan]:
    """Open the folders and count their rows in one job that reads only footers. Failures are isolated per folder."""

    def open_folder(folder: str) -> FolderScan:
        try:
            return FolderScan(
                folder, ScanOutcome.LOADED, rows=read_folder(spark, root, folder)
            )
        except JOB_FAILURES as error:
            return FolderScan(folder, ScanOutcome.ERROR, detail=describe_failure(error))

    scans = parallel_map(spark, open_folder, folders)
    readable = [scan for scan in scans if scan.rows is not None]
    counted_scans = (
        {scan.folder: scan for scan in _add_row_counts(spark, readable)}
        if readable
        else {}
    )
    return [counted_scans.get(scan.folder, scan) for scan in scans]


def get_loaded_dataframes(
    scans: Sequence[FolderScan], *, strict: bool = False
) -> list[DataFrame]:
    """Log each folder's outcome and return the loaded DataFrames. With ``strict``, raise if any folder failed."""
    for scan in scans:
        if scan.outcome is not ScanOutcome.ERROR:
            log.info(
                "folder %s: %s, %s rows", scan.folder, scan.outcome, scan.row_count
            )
        elif strict:
            raise SourceError(f"the folder {scan.folder} is unusable: {scan.detail}")
        else:
            log.warning("folder %s is skipped: %s", scan.folder, scan.detail)
    return [scan.rows for scan in scans if scan.rows is not None]


def build_folder_report(spark: SparkSession, scans: Sequence[FolderScan]) -> DataFrame:
    """Build a report with one row per scanned folder, in input order."""
    records = [
        (position, scan.folder, scan.outcome.value, scan.row_count, scan.detail)
        for position, scan in enumerate(scans, 1)
    ]
    return create_metadata_df(
        spark,
        records,
        "position int, folder string, outcome string, row_count bigint, detail string",
    )


def _add_row_counts(
    spark: SparkSession, scans: Sequence[FolderScan]
) -> list[FolderScan]:
    """Add row counts to the scans. If the combined count fails, retry each folder separately."""
    tagged_dfs = (
        scan.rows.select(F.lit(index).alias("position"))
        for index, scan in enumerate(scans)
    )
    try:
        counts = dict(
            reduce(DataFrame.union, tagged_dfs).groupBy("position").count().collect()
        )
    except JOB_FAILURES as error:
        if len(scans) > 1:
            return parallel_map(
                spark, lambda scan: _add_row_counts(spark, [scan])[0], scans
            )
        return [
            FolderScan(
                scans[0].folder, ScanOutcome.ERROR, detail=describe_failure(error)
            )
        ]
    return [
        (
            replace(scan, row_count=counts[index])
            if index in counts
            else FolderScan(scan.folder, ScanOutcome.EMPTY, 0)
        )
        for index, scan in enumerate(scans)
    ]
