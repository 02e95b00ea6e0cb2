"""Compact a table's small files into fewer, larger files."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gridtarn.errors import UnsafeTargetError
from gridtarn.functions.columns import column
from gridtarn.functions.paths import parent_directory, last_segments
from gridtarn.operators.joins import lookup_join
from gridtarn.operators.statistics import enable_statistics
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.scratch import Snapshot, snapshot
from gridtarn.sources.storage import paths_overlap
from gridtarn.sources.tables import Table

TARGET_FILE_BYTES = 512 * 1024 * 1024

# Input bytes sampled from each large partition to estimate its compacted size.
_SAMPLE_BYTES = 32 * 1024 * 1024


def compact(
    table: Table, target_path: str | None = None, file_bytes: int = TARGET_FILE_BYTES
) -> Table:
    """Compact a table into Snappy files of up to roughly ``file_bytes``, at ``target_path`` or in place.

    Small files are mostly overhead, so their size is a poor predictor of the output size. A sample of each large
    partition is written to measure its bytes per row, and the partition is then split into equal row ranges, one
    per file. All partitions share one scan and one shuffle. Row order is preserved to keep compression and data
    skipping effective. In-place compaction skips partitions that are already compact.
    """
    if file_bytes <= 0:
        raise ValueError("file_bytes must be positive")
    if target_path and paths_overlap(table.spark, table.path, target_path):
        raise UnsafeTargetError(
            f"the target {target_path} overlaps the table {table.path}"
        )
    table.prepare_change()
    layout = table.layout()
    partitions = [
        p
        for p in _partition_sizes(table)
        if target_path or _needs_compaction(p, file_bytes)
    ]
    if not (target_path or partitions):
        return table
    df = (
        _repartition_by_file_size(table, partitions, file_bytes)
        if partitions
        else table.read_files([])
    )
    if target_path:
        options = {"gather": False, "statistics": table.keeps_statistics()}
        return Table(table.spark, target_path).replace_fitted(df, layout, **options)
    table.rewrite([p.folder for p in partitions], df)
    # Many small writes also fragment the statistics, so rebuild them.
    return enable_statistics(table) if table.keeps_statistics() else table


def _partition_sizes(table: Table) -> list[Row]:
    aggs = (
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("size_bytes").alias("largest"),
    )
    return (
        table.files()
        .groupBy(parent_directory("file").alias("folder"))
        .agg(*aggs)
        .collect()
    )


def _needs_compaction(partition: Row, file_bytes: int) -> bool:
    """Return whether compaction would at least halve the file count, or a file is well over the target size."""
    return (
        partition.files // 2 * file_bytes >= partition.bytes
        or partition.largest > 1.25 * file_bytes
    )


def _repartition_by_file_size(
    table: Table, partitions: Sequence[Row], file_bytes: int
) -> DataFrame:
    """Read the given partitions and repartition them into one task per output file."""
    folders = [p.folder for p in partitions]
    large_folders = [p.folder for p in partitions if p.bytes > file_bytes]
    if not large_folders:
        return _repartition_to_single_files(table, folders)
    offsets = _compute_file_offsets(table, folders)
    estimated_bytes = _estimate_partition_bytes(table, offsets, large_folders)
    file_counts = [
        math.ceil(estimated_bytes.get(folder, 1) / file_bytes) for folder in folders
    ]
    task_ranges = zip(folders, file_counts, accumulate(file_counts, initial=0))
    plan_df = create_metadata_df(
        table.spark, task_ranges, "_folder string, _files int, _first_task int"
    )
    df = _read_with_row_numbers(
        table,
        folders,
        offsets.viewed_as(offsets.frame.join(plan_df, "_folder").drop("_bytes_before")),
    )
    task_id = F.col("_first_task") + F.call_function(
        "div", F.col("_row") * F.col("_files"), F.col("_folder_rows")
    )
    repartitioned_df = _repartition_by_task(
        table, df.withColumn("_task", task_id.cast("int")), sum(file_counts)
    )
    return repartitioned_df.select(*map(column, table.layout().schema.names))


def _repartition_to_single_files(table: Table, folders: Sequence[str]) -> DataFrame:
    """Repartition for one file per table partition. No partition is split, so no row counts are needed."""
    layout = table.layout()
    partition_cols = list(map(column, layout.partition_by))
    sort_cols = {
        "_name": F.col("_metadata.file_name"),
        "_index": F.col("_metadata.row_index"),
    }
    df = (
        table.read_files(folders)
        .withColumns(sort_cols)
        .repartition(len(folders), *partition_cols)
    )
    return df.sortWithinPartitions(*partition_cols, *sort_cols).select(
        *map(column, layout.schema.names)
    )


def _compute_file_offsets(table: Table, folders: Sequence[str]) -> Snapshot:
    """Read footers to compute each file's row and byte offsets in its partition, and the partition's row count."""
    relative_path = last_segments("_uri", len(table.layout().partition_by) + 1)
    files_df = _read_with_file_metadata(table, folders).groupBy("_uri", "_size").count()
    files_df = files_df.withColumns(
        {"_file": relative_path, "_folder": parent_directory(relative_path)}
    )
    file_window = Window.partitionBy("_folder").orderBy("_file")
    return snapshot(
        files_df.select(
            "_uri",
            "_file",
            "_folder",
            F.sum("count").over(Window.partitionBy("_folder")).alias("_folder_rows"),
            (F.sum("count").over(file_window) - F.col("count")).alias("_rows_before"),
            (F.sum("_size").over(file_window) - F.col("_size")).alias("_bytes_before"),
            (F.col("_size") / F.col("count")).alias("_row_bytes"),
        )
    )


def _estimate_partition_bytes(
    table: Table, offsets: Snapshot, folders: Sequence[str]
) -> Mapping[str, float]:
    """Estimate each given partition's compacted size by writing its first rows as a single file."""
    first_files_df = offsets.frame.filter(
        F.col("_folder").isin(folders) & (F.col("_bytes_before") < _SAMPLE_BYTES)
    )
    files = (
        [file for (file,) in first_files_df.select("_file").collect()]
        if folders
        else []
    )
    if not files:
        return {}
    byte_offset = F.col("_bytes_before") + F.col("_index") * F.col("_row_bytes")
    df = _read_with_row_numbers(table, files, offsets).filter(
        byte_offset < _SAMPLE_BYTES
    )
    task_id = F.array_position(F.lit(list(folders)), F.col("_folder")).cast("int") - 1
    sample_df = _repartition_by_task(
        table, df.withColumn("_task", task_id), len(folders)
    )
    with snapshot(
        sample_df.select(
            *map(column, table.layout().schema.names), "_folder", "_folder_rows"
        )
    ) as sample:
        sizes_df = sample.frame.groupBy("_folder", "_folder_rows").agg(
            F.max("_metadata.file_size") / F.count("*")
        )
        return {
            folder: row_count * bytes_per_row
            for folder, row_count, bytes_per_row in sizes_df.collect()
        }


def _read_with_file_metadata(table: Table, paths: Sequence[str]) -> DataFrame:
    fields = {"_uri": "file_path", "_size": "file_size", "_index": "row_index"}
    return table.read_files(paths).withColumns(
        {name: F.col("_metadata")[field] for name, field in fields.items()}
    )


def _read_with_row_numbers(
    table: Table, paths: Sequence[str], offsets: Snapshot
) -> DataFrame:
    """Read ``paths`` and add ``_row``, the zero-based row number within each table partition."""
    df = lookup_join(_read_with_file_metadata(table, paths), offsets, ["_uri"])
    return df.withColumn("_row", F.col("_rows_before") + F.col("_index"))


def _repartition_by_task(table: Table, df: DataFrame, num_tasks: int) -> DataFrame:
    return df.repartitionById(num_tasks, "_task").sortWithinPartitions(
        *map(column, table.layout().partition_by), "_row"
    )
