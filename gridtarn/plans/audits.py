"""Pre-migration data quality audits of the source dumps. Migration itself keeps every row and infers no fixes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtarn.datasets import DATASETS, Dataset
from gridtarn.errors import SourceError
from gridtarn.functions.attempts import has_valid_end
from gridtarn.functions.columns import (
    column,
    floor_div,
    matching_condition_names,
    row_digest,
    truncating_div,
)
from gridtarn.functions.epochs import epoch_date, epoch_micros, is_plausible, utc_micros
from gridtarn.operators.ordered import exact_percentiles
from gridtarn.operators.union import union_by_name
from gridtarn.parallel import parallel_map
from gridtarn.sources.folders import read_folder
from gridtarn.sources.inputs import (
    read_dataset,
    read_descriptions,
    read_jobs,
    read_traces,
)

_UNIT_NAMES = {"s": "seconds", "ms": "milliseconds", "us": "microseconds"}


def detect_schema_drift(
    spark: SparkSession,
    source_root: str,
    folders: Sequence[str],
    base_schema: StructType | None = None,
) -> DataFrame:
    """Report schema drift and the non-null count for each folder and column.

    Schemas are compared with ``base_schema``, which defaults to the first folder's schema. ``drift`` is the first
    matching category of missing, added, retyped, moved and same. Moved columns are the most dangerous, because
    a positional migration would silently swap their values.
    """
    source_dfs = parallel_map(
        spark, lambda folder: read_folder(spark, source_root, folder), folders
    )
    expected = _get_column_positions_and_types(base_schema or source_dfs[0].schema)
    return union_by_name(
        _detect_folder_drift(folder, df, expected)
        for folder, df in zip(folders, source_dfs, strict=True)
    )


def epoch_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partitioning epochs by inferred unit (seconds, milliseconds or microseconds) per dataset and folder."""
    partitioned_datasets = [dataset for dataset in DATASETS if dataset.months]
    return union_by_name(
        _audit_epoch_units(read_dataset(spark, data_dir, dataset), dataset)
        for dataset in partitioned_datasets
    )


def folder_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct IDs and distinct rows shared by each pair of folders in each dataset.

    To avoid a join, each ID and row digest is aggregated into a bitmask of the folders that contain it. Identical
    bitmasks are counted, and only this small result is exploded into folder pairs.
    """
    return union_by_name(
        parallel_map(
            spark,
            lambda dataset: _compute_folder_overlap(
                read_dataset(spark, data_dir, dataset), dataset
            ),
            DATASETS,
        )
    )


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs in each combination of the three datasets to reveal missing records."""
    readers = {
        "in_trace": read_traces,
        "in_info": read_jobs,
        "in_descriptions": read_descriptions,
    }
    job_ids_df = union_by_name(
        reader(spark, data_dir).select("job_id", F.lit(True).alias(flag))
        for flag, reader in readers.items()
    )
    presence_flags = [
        F.bool_or(F.col(flag).isNotNull()).alias(flag) for flag in readers
    ]
    coverage_df = (
        job_ids_df.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(*presence_flags)
    )
    return coverage_df.groupBy(*readers).agg(F.count("*").alias("jobs"))


def trace_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of the delay from attempt end to report arrival, in whole seconds.

    These show how long to wait for late-arriving data before running a month's export or accounting.
    """
    delay_seconds = floor_div(
        utc_micros("received_at") - epoch_micros("finaltimestamp", "ms"), 1_000_000
    )
    month = F.trunc(epoch_date("finaltimestamp", "ms"), "month")
    delays_df = (
        read_traces(spark, data_dir)
        .filter(has_valid_end())
        .select(month.alias("month_start"), delay_seconds.alias("delay"))
    )
    percentiles_df = exact_percentiles(
        delays_df, "month_start", "delay", [50, 95, 99, 100]
    )
    return percentiles_df.toDF(
        "month_start",
        "row_count",
        "p50_seconds",
        "p95_seconds",
        "p99_seconds",
        "max_seconds",
    )


def trace_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traces that were resent with different values, grouped by the columns that changed.

    Deduplicating on ``trace_id`` at load time would drop these corrections. Arrival time and folder are ignored.
    """
    traces_df = read_traces(spark, data_dir).drop("received_at", "folder")
    change_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in traces_df.drop("trace_id").columns
    }
    # Only equality matters, so hash the string columns to reduce shuffle size.
    hashed_columns = {
        name: F.xxhash64(name)
        for name, data_type in traces_df.dtypes
        if data_type == "string"
    }
    return (
        traces_df.withColumns(hashed_columns)
        .groupBy("trace_id")
        .agg(
            matching_condition_names(change_conditions).alias("changed_columns"),
            F.count("*").alias("row_count"),
        )
        .dropna()
        .groupBy("changed_columns")
        .agg(F.count("*").alias("traces"), F.sum("row_count").alias("row_count"))
    )


def _get_column_positions_and_types(schema: StructType) -> dict[str, tuple[int, str]]:
    return {
        field.name: (position, field.dataType.simpleString())
        for position, field in enumerate(schema, 1)
    }


def _detect_folder_drift(
    folder: str, df: DataFrame, expected: dict[str, tuple[int, str]]
) -> DataFrame:
    actual = _get_column_positions_and_types(df.schema)

    def describe_column(name: str) -> Column:
        position, data_type = actual.get(name, (None, None))
        return F.struct(
            F.lit(folder).alias("folder"),
            F.lit(name).alias("column_name"),
            F.lit(position).cast("int").alias("position"),
            F.lit(data_type).cast("string").alias("data_type"),
            (
                F.count(column(name)) if name in actual else F.lit(None).cast("bigint")
            ).alias("filled_rows"),
            F.lit(_classify_drift(actual.get(name), expected.get(name))).alias("drift"),
        )

    return df.agg(
        F.array(*map(describe_column, expected | actual)).alias("columns")
    ).select(F.inline("columns"))


def _classify_drift(
    actual: tuple[int, str] | None, expected: tuple[int, str] | None
) -> str:
    if actual is None:
        return "missing"
    if expected is None:
        return "added"
    if actual[1] != expected[1]:
        return "retyped"
    return "same" if actual == expected else "moved"


def _audit_epoch_units(df: DataFrame, dataset: Dataset) -> DataFrame:
    epoch = column(dataset.months.column)
    inferred_unit = F.when(epoch.isNull(), "missing")
    for unit, name in _UNIT_NAMES.items():
        inferred_unit = inferred_unit.when(is_plausible(epoch, unit), name)
    labelled_df = df.withColumns(
        {
            "dataset": F.lit(dataset.name),
            "apparent_unit": inferred_unit.otherwise("other"),
        }
    )
    return labelled_df.groupBy("dataset", "folder", "apparent_unit").agg(
        (F.col("apparent_unit") == _UNIT_NAMES[dataset.months.unit]).alias(
            "as_expected"
        ),
        F.count("*").alias("row_count"),
        F.min(epoch).alias("min_epoch"),
        F.max(epoch).alias("max_epoch"),
    )


def _compute_folder_overlap(df: DataFrame, dataset: Dataset) -> DataFrame:
    folder_names = [row.folder for row in df.select("folder").distinct().collect()]
    if None in folder_names:
        raise SourceError(
            f"the rows of {dataset.name} do not tell their folders; give the source folders, not a lake"
        )
    all_folders = F.lit(sorted(folder_names)).cast("array<string>")
    folder_index = F.array_position(all_folders, F.col("folder")).cast("int") - 1
    bitmask_columns = [f"folders_{i}" for i in range(len(folder_names) // 64 + 1)]
    folder_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place"))
    bitmask_exprs = [
        F.bit_or(F.when(truncating_div("place", 64) == i, folder_bit)).alias(name)
        for i, name in enumerate(bitmask_columns)
    ]

    # Emit each row twice: with its digest to count shared rows, and with a null digest to count shared IDs.
    digest = row_digest(field for field in df.schema if field.name != "folder")
    exploded_df = df.select(
        dataset.id_column,
        folder_index.alias("place"),
        F.explode(F.array(digest, F.lit(None))).alias("row"),
    )
    counts_df = (
        exploded_df.groupBy(dataset.id_column, "row")
        .agg(*bitmask_exprs)
        .groupBy(*bitmask_columns)
        .agg(
            F.count_if(F.col("row").isNull()).alias("ids"), F.count("row").alias("rows")
        )
    )
    member_folders = F.filter(
        all_folders,
        lambda _, index: F.bit_get(
            F.array(*bitmask_columns)[truncating_div(index, 64)], index % 64
        )
        == 1,
    )
    # Add a zero-count row covering all folders so that pairs with no overlap still appear in the result.
    zero_counts_df = df.sparkSession.range(1).select(all_folders, F.lit(0), F.lit(0))
    return (
        counts_df.select(member_folders.alias("members"), "ids", "rows")
        .union(zero_counts_df)
        .withColumn("folder_a", F.explode("members"))
        .withColumn(
            "folder_b",
            F.explode(F.filter("members", lambda name: name > F.col("folder_a"))),
        )
        .groupBy(F.lit(dataset.name).alias("dataset"), "folder_a", "folder_b")
        .agg(F.sum("ids").alias("shared_ids"), F.sum("rows").alias("shared_rows"))
    )
