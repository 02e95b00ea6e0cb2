"""Joins that handle skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.functions.columns import column, floor_div
from gridtarn.sources.scratch import Snapshot, snapshot

BROADCAST_LIMIT_SETTING = "spark.gridtarn.broadcastBytes"
# Spark's broadcast hash table can take up to four times the measured size.
DEFAULT_BROADCAST_LIMIT = 24 * 1024 * 1024

# Hot keys are detected by sampling. A key that the sample misses, or that is outside the 1,000 most frequent,
# has too few rows to skew the join. It is still joined correctly, just without salting.
_SAMPLE_FRACTION = 0.01
_MAX_SALTED_KEYS = 1_000


def lookup_join(
    df: DataFrame,
    lookup: Snapshot,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that has few rows per key.

    The lookup is broadcast if its measured size is within the broadcast limit. Otherwise a shuffle join is
    used, salting hot keys and replicating the lookup rows for those keys only. Detecting hot keys takes an
    extra scan of the key columns, so ``df`` should be cheap to read twice.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Each join key column appears once in the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    key_aliases = {key: f"_sought_{i}" for i, key in enumerate(join_keys)}
    lookup_df = lookup.frame.withColumnsRenamed(key_aliases)
    equals = (
        (lambda left, right: left.eqNullSafe(right)) if nulls_match else operator.eq
    )
    predicates = [
        equals(column(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    if can_broadcast(df.sparkSession, lookup):
        lookup_df = F.broadcast(lookup_df)
    else:
        df, lookup_df = _add_join_salt(df, lookup_df, key_aliases)
        predicates.append(F.col("_salt") == F.col("_sought_salt"))
    return df.join(lookup_df, reduce(operator.and_, predicates), how).drop(
        "_salt", "_sought_salt", *key_aliases.values()
    )


def can_broadcast(spark: SparkSession, lookup: Snapshot) -> bool:
    """Return whether ``lookup_join`` would broadcast ``lookup`` and avoid shuffling the other side."""
    return lookup.size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return up to 1,000 values of ``key_hash`` estimated by sampling to have about 1,000 rows or more."""
    counts_df = (
        df.select(key_hash.alias("hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .count()
    )
    return [
        row.hash
        for row in counts_df.filter(F.col("count") >= 10)
        .orderBy(F.desc("count"))
        .take(_MAX_SALTED_KEYS)
    ]


def overlap_join(
    df: DataFrame,
    periods_df: DataFrame,
    join_key: str,
    row_bounds: tuple[Column, Column],
    period_bounds: tuple[str, str],
    bucket: int,
) -> DataFrame:
    """Join each row to every overlapping period with the same ``join_key``.

    Bounds are half-open integer intervals; an empty or null interval overlaps nothing. Both sides are exploded
    into buckets of width ``bucket`` and joined on key and bucket, so a row is only compared with periods close
    in time. A pair that shares several buckets is kept only in the first, to avoid duplicates.
    """
    row_start, row_end = row_bounds
    period_start, period_end = map(column, period_bounds)
    overlap_start = F.greatest(row_start, period_start)
    overlaps = overlap_start < F.least(row_end, period_end)
    joined_df = lookup_join(
        explode_into_buckets(df, row_start, row_end, bucket),
        snapshot(explode_into_buckets(periods_df, period_start, period_end, bucket)),
        [join_key, "_bucket"],
        condition=overlaps & (floor_div(overlap_start, bucket) == F.col("_bucket")),
    )
    return joined_df.drop("_bucket")


def as_of_join(
    df: DataFrame,
    periods_df: DataFrame,
    join_key: str,
    as_of_time: Column,
    period_bounds: tuple[str, str],
    bucket: int,
) -> DataFrame:
    """Left join each row to the period with the same ``join_key`` that is valid at ``as_of_time``.

    A key's periods must not overlap. As in ``overlap_join``, a row is only compared with periods in its bucket.
    """
    period_start, period_end = map(column, period_bounds)
    joined_df = lookup_join(
        df.withColumn("_bucket", floor_div(as_of_time, bucket)),
        snapshot(explode_into_buckets(periods_df, period_start, period_end, bucket)),
        [join_key, "_bucket"],
        "left",
        condition=(period_start <= as_of_time) & (as_of_time < period_end),
    )
    return joined_df.drop("_bucket")


def explode_into_buckets(
    df: DataFrame, start: Column, end: Column, width: int
) -> DataFrame:
    """Explode each interval into one row per ``_bucket`` that it overlaps."""
    buckets = F.sequence(floor_div(start, width), floor_div(end - 1, width))
    return df.filter(start < end).withColumn("_bucket", F.explode(buckets))


def _add_join_salt(
    df: DataFrame, lookup_df: DataFrame, key_aliases: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    key_hash = F.xxhash64(*map(column, key_aliases))
    lookup_hash = F.xxhash64(
        *(
            F.col(alias).try_cast(df.schema[key].dataType)
            for key, alias in key_aliases.items()
        )
    )
    hot_hashes = find_hot_key_hashes(df, key_hash)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by partition ID distributes even identical rows and, unlike a random salt, is stable across retries.
    salt = F.when(
        key_hash.isin(hot_hashes), F.spark_partition_id() % num_salts
    ).otherwise(0)
    max_salt = F.when(lookup_hash.isin(hot_hashes), num_salts - 1).otherwise(0)
    return df.withColumn("_salt", salt), lookup_df.withColumn(
        "_sought_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
