"""Per-file column statistics that can be merged across any set of files.

Data files are immutable, so their statistics never go stale. A table's statistics are those of its current files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from gridtarn.functions.columns import column, row_digest
from gridtarn.functions.paths import last_segments

SKETCH_SCHEMA = """
    file string, size_bytes bigint, column_name string, row_count bigint, null_count bigint,
    min_number double, max_number double, sketch binary
"""

# An HLL sketch with 2^14 buckets uses up to 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_sketch(col: str | Column) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog (HLL) sketch.

    Values are hashed first to support any type and to count empty strings, which the sketch would otherwise skip.
    """
    col = column(col)
    return F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), _SKETCH_BITS)


def sketch_merge_salt() -> Column:
    """Return a salt key for a two-stage sketch merge, so no single task has to merge the sketches from all tasks."""
    return (F.spark_partition_id() % 1_000).alias("_sketch_group")


def digest_unless_null(field: StructField) -> Column:
    return F.when(column(field.name).isNotNull(), row_digest([field]))


def compute_file_sketches(df: DataFrame, partition_depth: int) -> DataFrame:
    """Compute statistics for each file and column in a table scan, with schema ``SKETCH_SCHEMA``."""

    def build_column_stats(field: StructField) -> Column:
        col = column(field.name)
        is_hashable = "map<" not in field.dataType.simpleString()
        bounds = (
            (F.min(col), F.max(col))
            if isinstance(field.dataType, NumericType)
            else (F.lit(None),) * 2
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(col)).alias("null_count"),
            *(
                bound.cast("double").alias(name)
                for bound, name in zip(bounds, ("min_number", "max_number"))
            ),
            distinct_sketch(col if is_hashable else digest_unless_null(field)).alias(
                "sketch"
            ),
        )

    grouped_by_file = df.groupBy(
        "_metadata.file_path", F.col("_metadata.file_size").alias("size_bytes")
    )
    stats_df = grouped_by_file.agg(
        F.array(*map(build_column_stats, df.schema)).alias("columns")
    )
    relative_path = last_segments("file_path", partition_depth + 1)
    return stats_df.select(
        relative_path.alias("file"), "size_bytes", F.inline("columns")
    )
