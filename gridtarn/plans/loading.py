"""Incrementally load source folders into an existing table without rerunning the full migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.operators.compare import bag_difference
from gridtarn.operators.row_changes import insert_if_absent, replace_where
from gridtarn.operators.statistics import enable_statistics
from gridtarn.operators.union import union_by_name
from gridtarn.parallel import parallel_map
from gridtarn.sources.folders import read_folder
from gridtarn.sources.tables import Table


def append_folders(
    table: Table, source_root: str, folders: Sequence[str], *, statistics: bool = False
) -> Table:
    """Append all rows from the folders without deduplicating. ``statistics`` enables statistics on the table."""
    source_df = _read_conformed_folders(table, source_root, folders)
    if statistics and not table.keeps_statistics():
        enable_statistics(table)
    return table.append(source_df)


def merge_folders(
    table: Table, source_root: str, folders: Sequence[str], id_column: str
) -> Table:
    """Insert rows whose ID is not already in the table. The folders may overlap, and the load is idempotent."""
    return insert_if_absent(
        table, _read_conformed_folders(table, source_root, folders), [id_column]
    )


def reload_month(
    table: Table, source_root: str, folders: Sequence[str], year: int, month: int
) -> Table:
    """Overwrite one month's partition with its source rows, even if there are none. Other months are unchanged."""
    source_df = _read_conformed_folders(table, source_root, folders)
    if partitioning := table.layout().months:
        source_df = partitioning.near_month(source_df, year, month)
    return replace_where(
        table, (F.col("year") == year) & (F.col("month") == month), source_df
    )


def reconcile(table: Table, source_root: str, folders: Sequence[str]) -> DataFrame:
    """Return the distinct rows whose ``source_count`` in the folders differs from their ``table_count``."""
    layout = table.layout()
    derived_columns = layout.partition_by if layout.months else ()
    source_df = _read_conformed_folders(table, source_root, folders)
    return bag_difference(
        source_df.drop(*derived_columns),
        table.read().drop(*derived_columns),
        ("source_count", "table_count"),
    )


def _read_conformed_folders(
    table: Table, source_root: str, folders: Sequence[str]
) -> DataFrame:
    """Read the folders and conform them to the table's layout. No folder is skipped, to avoid silent data loss."""
    source_dfs = parallel_map(
        table.spark,
        lambda folder: read_folder(table.spark, source_root, folder),
        dict.fromkeys(folders),
    )
    return (
        union_by_name(map(table.layout().fit, source_dfs))
        if source_dfs
        else table.read_files([])
    )
