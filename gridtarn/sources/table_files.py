"""List a table's files in storage and identify those it currently references or previously referenced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.functions.epochs import epoch_time
from gridtarn.operators.union import union_by_name
from gridtarn.parallel import parallel_map
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.listing import list_objects, list_input_paths
from gridtarn.sources.publishing import POINTER_SUFFIX, VERSIONS_FOLDER
from gridtarn.sources.storage import join, without_scheme
from gridtarn.sources.tables import Table

# Magic bytes at the end of a complete Parquet file.
_PARQUET_MAGIC = b"PAR1"


def table_listing(table: Table) -> DataFrame:
    """List all objects in a table's folder, including its versions and history."""
    versions_root = join(table.path, VERSIONS_FOLDER)
    version_dirs = [
        join(versions_root, name) for name in table.folder.store.names(versions_root)
    ]
    return list_objects(table.spark, table.path, table.folder.history, *version_dirs)


def file_record(table: Table, listing: DataFrame) -> DataFrame:
    """Return the active and retired files in a ``table_listing``, with the removal time of the retired ones.

    All files of an unfinished change count as active, because the next run needs them to roll it back.
    """
    path = F.col("object_path")
    table_root = without_scheme(table.path)
    run_id, subfolder = (
        F.regexp_extract(path, r"/(\d{8}T\d{6}-\w+)/(staged/|retired/)?", group)
        for group in (1, 2)
    )
    version = F.when(
        path.startswith(table_root + "/"),
        F.regexp_extract(path, f"/({VERSIONS_FOLDER}/[^/]+)/", 1),
    )
    files_df = listing.withColumns({"run": run_id, "superseded": version})
    swaps_df = table.folder.finished_swaps().withColumnRenamed(
        "swapped_at", "removed_at"
    )
    pending_swap = table.folder.unfinished_swap()
    tracked_dfs = [
        _data_files(table, files_df),
        files_df.filter(
            path.endswith(POINTER_SUFFIX)
            | (run_id == (pending_swap.run if pending_swap else None))
        ),
        files_df.filter(subfolder == "retired/").join(
            swaps_df.drop("superseded"), "run", "left"
        ),
        files_df.join(swaps_df.drop("run"), "superseded"),
        *(
            [_get_delta_removed_files(table, files_df)]
            if table.format == "delta"
            else []
        ),
    ]
    scheme = table.path.partition(":")[0]
    return union_by_name(tracked_dfs).select(
        F.concat(F.lit(f"{scheme}://"), F.regexp_replace(path, "%", "%25")).alias(
            "file_uri"
        ),
        F.lit(table.folder.name).alias("table_name"),
        "size_bytes",
        "removed_at",
    )


def _data_files(table: Table, files_df: DataFrame) -> DataFrame:
    """Return the table's non-empty input files that have a ``.parquet`` extension or the Parquet magic bytes."""
    scheme = table.path.removesuffix(without_scheme(table.path))

    def lacks_magic_bytes(file: tuple[str, int]) -> bool:
        offset = max(file[1] - len(_PARQUET_MAGIC), 0)
        return (
            table.folder.store.read_bytes(scheme + file[0], offset, len(_PARQUET_MAGIC))
            != _PARQUET_MAGIC
        )

    scanned_df = files_df.filter(F.col("size_bytes") > 0).join(
        list_input_paths(table.read()), "object_path"
    )
    unverified = (
        scanned_df.filter(~F.col("object_path").endswith(".parquet"))
        .select("object_path", "size_bytes")
        .collect()
    )
    invalid_paths = [
        file[:1]
        for file, is_invalid in zip(
            unverified, parallel_map(table.spark, lacks_magic_bytes, unverified)
        )
        if is_invalid
    ]
    return scanned_df.join(
        create_metadata_df(table.spark, invalid_paths, "object_path string"),
        "object_path",
        "left_anti",
    )


def _get_delta_removed_files(table: Table, files_df: DataFrame) -> DataFrame:
    """Treat every Parquet file as active until the last commit, since only the Delta log records removal times."""
    log_dir = join(table.path, "_delta_log")
    last_commit = max(
        name for name in table.folder.store.names(log_dir) if name.endswith(".json")
    )
    mtime = F.lit(table.folder.store.modified_seconds(join(log_dir, last_commit)))
    return files_df.filter(F.col("object_path").endswith(".parquet")).withColumn(
        "removed_at", epoch_time(mtime, "s")
    )
