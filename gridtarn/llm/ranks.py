"""Per-key prefix sums that scale to heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtarn.functions.columns import truncating_div
from gridtarn.operators.joins import find_hot_key_hashes
from gridtarn.sources.scratch import materialize

HASH_RANGE = 2**62

_SOURCE_PARTITION_COLUMN = "_origin"


def shuffle_hash(*cols: str | Column) -> Column:
    """Hash the columns into ``[0, HASH_RANGE)``. Sorting by the hash gives a deterministic pseudorandom order."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 2)


def materialize_with_partition_id(df: DataFrame) -> DataFrame:
    """Materialize rows with their source partition id, which ``with_exclusive_prefix_sum`` uses to salt duplicates."""
    return materialize(df.withColumn(_SOURCE_PARTITION_COLUMN, F.spark_partition_id()))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    key: str,
    order_by: Sequence[str],
    upper_bound: int = HASH_RANGE,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same non-null ``key``; summing 1 gives 0-based ranks.

    The first ``order_by`` column must be uniformly distributed from 0 up to ``upper_bound``. Its range is split into
    one bucket per shuffle partition, without sampling. The window runs per key and bucket, and the totals of the
    preceding buckets are joined on, so the rows are shuffled once. The input is read twice and should be materialized.

    If the input comes from ``materialize_with_partition_id``, each hot sort value gets a bucket per source partition.
    """
    bucketed = df.withColumn("_lane", range_bucket(df, order_by[0], upper_bound)).drop(
        _SOURCE_PARTITION_COLUMN
    )
    bucket_offset = F.sum("_total").over(
        Window.partitionBy(key).orderBy("_lane")
    ) - F.col("_total")
    bucket_totals = bucketed.groupBy(key, "_lane").agg(F.sum(value).alias("_total"))
    offsets = bucket_totals.select(key, "_lane", bucket_offset.alias("_lane_start"))
    window = (
        Window.partitionBy(key, "_lane")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = bucketed.withColumn(output_col, F.sum(value).over(window) - value).join(
        offsets, [key, "_lane"]
    )
    return joined.withColumn(output_col, F.col(output_col) + F.col("_lane_start")).drop(
        "_lane", "_lane_start"
    )


def range_bucket(df: DataFrame, order_by: str, upper_bound: int = HASH_RANGE) -> Column:
    """Return a bucket id that splits rows into similarly sized ranges and preserves the ``order_by`` sort order."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.col(order_by)
    base_bucket = truncating_div(sort_key, upper_bound // num_buckets + 1)
    hot_keys = (
        find_hot_key_hashes(df, sort_key)
        if _SOURCE_PARTITION_COLUMN in df.columns
        else []
    )
    if not hot_keys:
        return base_bucket
    num_hot_keys_below = F.size(
        F.filter(F.lit(hot_keys), lambda hot_key: hot_key < sort_key)
    )
    # Nulls sort first, so the rows just below a hot key precede all of its salted buckets.
    salt = F.when(sort_key.isin(hot_keys), F.col(_SOURCE_PARTITION_COLUMN))
    return F.struct(
        (base_bucket + num_hot_keys_below).alias("stretch"), salt.alias("origin")
    )
