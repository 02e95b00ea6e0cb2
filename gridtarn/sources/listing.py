"""List folder contents in storage inventory format, without opening any files."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.functions.epochs import epoch_time
from gridtarn.parallel import parallel_map
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.storage import (
    SCHEME_PATTERN,
    Store,
    input_files,
    without_globs,
    without_scheme,
)


def list_files(spark: SparkSession, *roots: str) -> DataFrame:
    """List the files under ``roots``, all on the same store, as ``(object_path, size_bytes, modified_at)``.

    Paths have no URI scheme and timestamps are in UTC. Spark lists large folders in parallel. It skips empty
    files, as well as hidden files and folders whose names start with ``_`` or ``.``.
    """
    existing = list(filter(Store(spark, roots[0]).exists, roots))
    if not existing:
        return _build_listing_df(spark, [])
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(without_globs, existing)))
    )
    return df.select(
        F.regexp_replace("path", SCHEME_PATTERN, "").alias("object_path"),
        F.col("length").alias("size_bytes"),
        epoch_time(F.unix_seconds("modificationTime"), "s").alias("modified_at"),
    )


def list_objects(spark: SparkSession, *roots: str) -> DataFrame:
    """Like ``list_files``, but include empty files, which appear in Spark's file index but not in its scan output."""
    df = list_files(spark, *roots)
    store = Store(spark, roots[0])
    scheme = store.absolute(roots[0]).removesuffix(
        without_scheme(store.absolute(roots[0]))
    )
    empty_paths = [
        row.object_path
        for row in list_input_paths(df).join(df, "object_path", "left_anti").collect()
    ]
    return df.union(
        _build_listing_df(
            spark,
            parallel_map(
                spark, lambda p: (p, 0, store.modified_seconds(scheme + p)), empty_paths
            ),
        )
    )


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the ``object_path`` of each of a DataFrame's input files."""
    return create_metadata_df(
        df.sparkSession,
        ((unquote(file),) for file in input_files(df)),
        "object_path string",
    )


def _build_listing_df(
    spark: SparkSession, files: Iterable[tuple[str, int, int]]
) -> DataFrame:
    listing_df = create_metadata_df(
        spark, files, "object_path string, size_bytes bigint, modified_at bigint"
    )
    return listing_df.withColumn("modified_at", epoch_time("modified_at", "s"))
