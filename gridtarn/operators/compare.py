"""Compare two DataFrames, or a table before and after a change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtarn.functions.columns import column
from gridtarn.operators.union import union_by_name
from gridtarn.sources.scratch import Snapshot, snapshot
from gridtarn.sources.tables import Table


def bag_difference(
    left: DataFrame, right: DataFrame, count_cols: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames, with both counts in ``count_cols``.

    Aggregating instead of joining is null-safe, needs one shuffle, and combines duplicates map-side.
    """
    cols = [column(name) for name in left.columns]
    union_df = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    left_count_col, right_count_col = count_cols
    counts_df = union_df.groupBy(*cols).agg(
        F.count_if("_is_left").alias(left_count_col),
        F.count_if(~F.col("_is_left")).alias(right_count_col),
    )
    return counts_df.filter(F.col(left_count_col) != F.col(right_count_col))


def count_and_compare(df: DataFrame, baseline: Snapshot) -> tuple[int, bool]:
    """Return the row count of ``df`` and whether it has the same rows as ``baseline``, including duplicates.

    One pass is enough because the row count is the baseline count plus the net difference.
    """
    diff_df = bag_difference(baseline.frame, df, ("_rows_before", "_rows_after"))
    row_delta, diff_count = diff_df.agg(
        F.sum(F.col("_rows_after") - F.col("_rows_before")), F.count("*")
    ).first()
    return baseline.rows + (row_delta or 0), diff_count == 0


def partition_counts(table: Table) -> DataFrame:
    """Return the current row count per partition, materialized so that later table changes do not affect it."""
    return snapshot(
        table.read()
        .groupBy(*table.layout().partition_by)
        .agg(F.count("*").alias("row_count"))
    ).frame


def count_changes(
    before_df: DataFrame, table: Table, **extra_counts: Column
) -> DataFrame:
    """Return ``rows_before`` (from earlier ``partition_counts``), ``rows_after`` and ``extra_counts`` per partition."""
    partition_cols = table.layout().partition_by
    aggs = {"rows_after": F.count("*"), **extra_counts}
    after_df = (
        table.read()
        .groupBy(*partition_cols)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    count_cols = ["rows_before", *aggs]
    union_df = union_by_name(
        [before_df.withColumnRenamed("row_count", "rows_before"), after_df]
    ).fillna(0, count_cols)
    return union_df.groupBy(*partition_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
