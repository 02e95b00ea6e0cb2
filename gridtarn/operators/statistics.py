"""Column-level and file-level table statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from gridtarn.functions.columns import column
from gridtarn.functions.epochs import utc_micros
from gridtarn.operators.union import union_by_name
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.sketches import (
    SKETCH_SCHEMA,
    digest_unless_null,
    compute_file_sketches,
    sketch_merge_salt,
)
from gridtarn.sources.storage import join, without_globs
from gridtarn.sources.tables import FILE_STATISTICS_PATH, Table

_VALUE_FIELD_TYPES = {
    "whole": "bigint",
    "fraction": "double",
    "text": "string",
    "digest": "binary",
}


def compute_exact_column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts and the numeric or string min/max for each column.

    Timestamps are measured in microseconds and dates in days since the Unix epoch. All columns share one scan
    and one shuffle, with equal values aggregated map-side. Nested values are compared by digest.
    """
    unpivoted_df = df.select(
        F.inline(
            F.array(
                *(
                    _encode_column_value(position, field)
                    for position, field in enumerate(df.schema)
                )
            )
        )
    )
    value_counts_df = unpivoted_df.groupBy("position", *_VALUE_FIELD_TYPES).count()
    is_null = F.coalesce(
        *(F.when(F.col(name).isNotNull(), False) for name in _VALUE_FIELD_TYPES),
        F.lit(True),
    )
    numeric_value = F.coalesce("fraction", F.col("whole").cast("double"))
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
    column_names_df = create_metadata_df(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        column_names_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )


def enable_statistics(table: Table) -> Table:
    """Persist statistics for only the table's current files. Subsequent writes add statistics for their own files."""
    table.prepare_change()
    sketches_df = union_by_name(_get_table_sketches(table)).hint("rebalance")
    table.folder.publish(
        lambda staging_dir: sketches_df.write.parquet(
            join(staging_dir, FILE_STATISTICS_PATH)
        ),
        replacing=[FILE_STATISTICS_PATH],
    )
    return table


def estimate_column_statistics(table: Table) -> DataFrame:
    """Return row and null counts, the numeric min/max and an approximate distinct count for each column.

    Merges the stored statistics of the table's current files. Only files without statistics are scanned.
    """
    merge_exprs = (
        *(F.sum(name).alias(name) for name in ("row_count", "null_count")),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    partial_df = (
        union_by_name(_get_table_sketches(table))
        .groupBy("column_name", sketch_merge_salt())
        .agg(*merge_exprs)
    )
    merged_df = partial_df.groupBy("column_name").agg(*merge_exprs)
    stats_df = merged_df.withColumn(
        "distinct_estimate", F.hll_sketch_estimate("sketch")
    )
    column_names_df = create_metadata_df(
        table.spark, zip(table.layout().schema.names), "column_name string"
    )
    count_columns = ["row_count", "null_count", "distinct_estimate"]
    return column_names_df.join(stats_df.drop("sketch"), "column_name", "left").fillna(
        0, count_columns
    )


def compute_file_statistics(table: Table, columns: Sequence[str] = ()) -> DataFrame:
    """Return the partition values, size and row count of each non-empty data file.

    Also includes ``nulls_``, ``min_`` and ``max_`` statistics for each of ``columns``.
    """
    agg_exprs = [F.count("*").alias("row_count")]
    for name in columns:
        value = column(name)
        agg_exprs.append(F.count_if(value.isNull()).alias(f"nulls_{name}"))
        agg_exprs += [
            F.min(value).alias(f"min_{name}"),
            F.max(value).alias(f"max_{name}"),
        ]
    partition_columns = map(column, table.layout().partition_by)
    file_columns = (
        F.col("_metadata.file_path").alias("file_path"),
        *partition_columns,
        F.col("_metadata.file_size").alias("size_bytes"),
    )
    return table.read().groupBy(*file_columns).agg(*agg_exprs)


def _encode_column_value(position: int, field: StructField) -> Column:
    """Encode a value as a struct with a schema common to all columns, keeping distinct values distinct."""
    value = column(field.name)
    match field.dataType:
        case IntegralType() | BooleanType():
            encoded_values = {"whole": value}
        case DateType():
            encoded_values = {"whole": F.unix_date(value)}
        case TimestampType():
            encoded_values = {"whole": F.unix_micros(value)}
        case TimestampNTZType():
            encoded_values = {"whole": utc_micros(value)}
        case DecimalType():
            encoded_values = {"fraction": value, "digest": value.cast("string")}
        case FractionalType():
            encoded_values = {"fraction": value}
        case StringType():
            encoded_values = {"text": value}
        case _:
            encoded_values = {"digest": digest_unless_null(field)}
    value_fields = (
        encoded_values.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _VALUE_FIELD_TYPES.items()
    )
    return F.struct(F.lit(position).alias("position"), *value_fields)


def _get_table_sketches(table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the stored file sketches and newly computed ones for files that have none, e.g. from external writers."""
    partition_depth = len(table.layout().partition_by)
    if table.half_swap():
        raise table.unfinished_error()
    if not table.keeps_statistics():
        return create_metadata_df(
            table.spark, [], SKETCH_SCHEMA
        ), compute_file_sketches(table.read(), partition_depth)
    stats_path = join(table.folder.location(), FILE_STATISTICS_PATH)
    stored_df = table.spark.read.schema(SKETCH_SCHEMA).parquet(
        without_globs(stats_path)
    )
    files_df = table.files()
    files_without_stats = [
        row.file
        for row in files_df.join(stored_df, files_df.columns, "left_anti").collect()
    ]
    computed_df = (
        compute_file_sketches(table.read_files(files_without_stats), partition_depth)
        if files_without_stats
        else stored_df.limit(0)
    )
    return stored_df.join(files_df, files_df.columns, "left_semi"), computed_df
