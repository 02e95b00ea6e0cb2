"""Resumable full refresh of the lake's tables from their source folders."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.datasets import DATASETS, Dataset
from gridtarn.errors import CountMismatchError, SourceError
from gridtarn.lake import Lake
from gridtarn.plans.migration import migrate, summarize_scans
from gridtarn.sources.folders import find_folders
from gridtarn.sources.frames import create_metadata_df

log = logging.getLogger(__name__)

_REPORT_COLUMNS = """
    dataset string, target string, folders_loaded bigint, source_rows bigint, table_rows bigint,
    partition_count bigint
"""


class RefreshResult(NamedTuple):
    dataset: str
    target: str
    folders_loaded: int
    source_rows: int
    table_rows: int
    partition_count: int


def refresh_lake(
    lake: Lake,
    source_root: str,
    run_id: str,
    folders: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Migrate and register every dataset, reconcile row counts, and return one report row per dataset.

    ``folders`` maps dataset names to source folders; by default a dataset uses all folders prefixed with its
    name. Rerunning with the same ``run_id`` skips the tables that the run has already written.
    """
    return create_metadata_df(
        lake.spark,
        refresh_datasets(lake, source_root, run_id, folders),
        _REPORT_COLUMNS,
    )


def refresh_datasets(
    lake: Lake,
    source_root: str,
    run_id: str,
    folders: Mapping[str, Sequence[str]] | None = None,
) -> Iterator[RefreshResult]:
    """Refresh one dataset at a time and yield each result. See ``refresh_lake``."""
    if not lake.schema:
        raise ValueError("the lake needs a schema in which to register its tables")
    for dataset in DATASETS:
        source_folders = (folders or {}).get(dataset.name) or find_folders(
            lake.spark, source_root, dataset.name
        )
        yield _refresh_dataset(
            lake, dataset, source_root, source_folders, f"refresh-{run_id}"
        )


def _refresh_dataset(
    lake: Lake,
    dataset: Dataset,
    source_root: str,
    folders: Sequence[str],
    change_id: str,
) -> RefreshResult:
    table = lake.table_of(dataset)
    load_stats = table.folder.notes_of(change_id)
    if load_stats is None:
        migration = migrate(
            lake.spark, source_root, folders, table, dataset.months, change_id=change_id
        )
        if not migration.written:
            raise SourceError(
                f"{dataset.name} has no usable folder under {source_root}"
            )
        load_stats = summarize_scans(migration.scans)
    else:
        log.info("%s was written by an earlier start of this run", dataset.name)
        table.register()

    rows_per_partition = (
        lake.spark.table(table.name.sql).groupBy(*dataset.partition_by).count()
    )
    table_rows, partition_count = rows_per_partition.agg(
        F.sum("count"), F.count("*")
    ).first()
    if table_rows != load_stats["source_rows"]:
        raise CountMismatchError(
            f"{dataset.name} has {table_rows} rows, but its folders had {load_stats['source_rows']}"
        )
    return RefreshResult(
        dataset.name,
        dataset.target,
        table_rows=table_rows,
        partition_count=partition_count if dataset.partition_by else 0,
        **load_stats,
    )
