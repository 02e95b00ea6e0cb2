"""Byte-balanced range sharding with sampled splitters, using only DataFrame operations.

Keys are sampled with probability proportional to record size, and the sample quantiles split the key space into
many more ranges than there are shards. Exact range sizes are then computed, and oversized ranges are split again
from a denser sample. Each shard consists of consecutive ranges. No task ever holds more than one range.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gridtarn.functions.columns import column
from gridtarn.llm.columns import PassthroughColumns
from gridtarn.llm.ranks import HASH_RANGE, shuffle_hash, with_exclusive_prefix_sum
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.scratch import materialize, snapshot

_RANGES_PER_SHARD = 128
_SAMPLES_PER_RANGE = 8
_SAMPLING_PASSES = 4

# Equal keys stay in one shard if that shifts a boundary by at most this fraction of a shard.
_BOUNDARY_TOLERANCE = 0.02


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str | Column,
    size: str | Column,
    identity: str | Column = "doc_id",
    range_bytes: int = 2**30,
) -> DataFrame:
    """Add a 0-based ``shard`` id and ``slot``, the gapless row index in the shard ordered by ``key``, nulls first.

    Shards are key ranges with near-equal total ``size``. Equal keys stay together unless that would skew the
    shards, in which case ties are broken by a hash of ``identity``, and then by numbering the duplicates. Each
    duplicate row gets its own slot, and a size that is null or below 1 counts as 1. Small inputs may leave shards
    empty. The result is independent of input order, unless distinct rows share both key and identity. Splitters
    are planned centrally: one per ``range_bytes``, and at least 128 per shard.
    """
    if num_shards < 1 or range_bytes < 1:
        raise ValueError("shards and range_bytes must be at least 1")
    passthrough = PassthroughColumns(df)
    keyed = passthrough.beside(
        point=F.struct(
            column(key).alias("key"), F.xxhash64(column(identity)).alias("tie")
        ),
        size=F.greatest(column(size).cast("bigint"), F.lit(1)),
    )
    with snapshot(keyed.select("point", "size"), total=F.sum("size")) as points:
        total_bytes = points.metrics["total"] or 0
        target_bytes = max(
            1, min(range_bytes, total_bytes // (num_shards * _RANGES_PER_SHARD))
        )
        splitters, ranges = _compute_ranges(points.frame, total_bytes, target_bytes)
    skewed_range_ids = [
        stats.range
        for stats in ranges
        if stats.bytes - stats.largest > 2 * target_bytes
    ]
    if skewed_range_ids:
        keyed = _add_duplicate_tie_breakers(
            _with_range_id(keyed, splitters), skewed_range_ids
        )
        splitters, ranges = _compute_ranges(
            materialize(keyed.select("point", "size")), total_bytes, target_bytes
        )

    plan = create_metadata_df(
        df.sparkSession,
        _assign_ranges_to_shards(ranges, num_shards),
        "range int, shard int, first_slot bigint",
    )
    row_index = (
        F.row_number().over(Window.partitionBy("range").orderBy("point", "size")) - 1
    )
    assigned = (
        _with_range_id(keyed, splitters)
        .withColumn("place", row_index)
        .join(F.broadcast(plan), "range", "left")
    )
    return passthrough.restore(
        assigned, shard=F.col("shard"), slot=F.col("first_slot") + F.col("place")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new ``shard=N`` directory per shard, in parallel. Its files, sorted by name, are in slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_ranges(
    points: DataFrame, total_bytes: int, target_bytes: int
) -> tuple[DataFrame, list[Row]]:
    """Split ``points(point, size)`` into ranges of about ``target_bytes``.

    Return a single-row DataFrame with the ``splitters`` array, and the statistics of each range.
    """
    splitters_agg = F.array_sort(F.collect_set("point")).alias("splitters")
    splitters, ranges, oversized_ids = (
        points.limit(0).agg(splitters_agg),
        [],
        [0] if total_bytes else [],
    )
    for attempt in range(_SAMPLING_PASSES):
        if not oversized_ids:
            break
        stride = max(1, target_bytes // (_SAMPLES_PER_RANGE << attempt))
        sampled_points = points.filter(
            shuffle_hash("point", F.lit(attempt)) / HASH_RANGE * stride < F.col("size")
        )
        candidates = _with_range_id(sampled_points, splitters).filter(
            F.col("range").isin(oversized_ids)
        )
        sample = candidates.groupBy("range", "point").agg(
            F.sum(F.greatest("size", F.lit(stride))).alias("weight")
        )
        split_points = _weighted_quantiles(sample, target_bytes).union(
            splitters.select(F.explode("splitters"))
        )
        splitters = materialize(split_points.agg(splitters_agg))
        ranges = _collect_range_sizes(_with_range_id(points, splitters))
        oversized_ids = [
            stats.range
            for stats in ranges
            if stats.bytes > 2 * target_bytes and stats.divisible
        ]
    return splitters, ranges


def _add_duplicate_tie_breakers(
    df: DataFrame, skewed_range_ids: Sequence[int]
) -> DataFrame:
    """Within the skewed ranges, number the rows that share a point and give each a distinct tie-breaker."""
    is_skewed = F.col("range").isin(skewed_range_ids)
    # The ``lot`` hashes depend on the partitioning. Materialize them to keep numbering stable across reads and retries.
    skewed = materialize(
        df.filter(is_skewed).withColumn(
            "lot", shuffle_hash(F.monotonically_increasing_id())
        )
    )
    numbered = with_exclusive_prefix_sum(skewed, "copy", F.lit(1), "point", ["lot"])
    salted = numbered.withColumn(
        "point", F.col("point").withField("tie", F.xxhash64("point.tie", "copy"))
    )
    return (
        df.filter(~is_skewed)
        .union(materialize(salted.select(*df.columns)))
        .drop("range")
    )


def _weighted_quantiles(sample: DataFrame, target_weight: int) -> DataFrame:
    """Return split points at each multiple of ``target_weight``. Only keys above that weight use the tie-breaker."""
    window = Window.partitionBy("range").orderBy("point")
    bucket = F.floor(
        (F.sum("weight").over(window) - F.col("weight") / 2) / target_weight
    )
    key_weight = F.sum("weight").over(Window.partitionBy("range", "point.key"))
    bucketed = sample.withColumns({"part": bucket, "key_weight": key_weight})
    boundaries = bucketed.withColumn(
        "starts", F.col("part") > F.lag("part").over(window)
    ).filter("starts")
    split_before_key = F.col("point").withField("tie", F.lit(None).cast("bigint"))
    split_within_key = F.when(F.col("key_weight") > target_weight, F.col("point"))
    return boundaries.select(
        F.explode(F.array_compact(F.array(split_before_key, split_within_key))).alias(
            "point"
        )
    )


def _collect_range_sizes(points: DataFrame) -> list[Row]:
    range_stats = points.groupBy("range").agg(
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.count("*").alias("rows"),
        (F.min("point") < F.max("point")).alias("divisible"),
        F.xxhash64(F.min("point")["key"]).alias("first_key"),
        F.xxhash64(F.max("point")["key"]).alias("last_key"),
    )
    return sorted(range_stats.collect())


def _with_range_id(df: DataFrame, splitters: DataFrame) -> DataFrame:
    """Add ``range``, the number of splitters at or below ``point``, using binary search."""
    bounds = F.col("bounds")
    steps = F.transform(
        F.sequence(F.ceil(F.log2(F.size(bounds) + 1)), F.lit(0)),
        lambda n: F.pow(2, n).cast("int"),
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("point"), index + step
        ).otherwise(index)

    result = df.withColumn("bounds", splitters.scalar()).withColumn(
        "range", F.aggregate(steps, F.lit(0), advance)
    )
    return result.drop("bounds")


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_shards: int
) -> list[tuple[int, int, int]]:
    """Return ``(range, shard, first_slot)`` tuples, using the range boundaries closest to an even split."""
    offsets = [0, *accumulate(stats.bytes for stats in ranges)]
    mid_key_offsets = {
        offsets[i]
        for i in range(1, len(ranges))
        if ranges[i].first_key == ranges[i - 1].last_key
    }
    key_boundaries = [offset for offset in offsets if offset not in mid_key_offsets]
    bytes_per_shard = offsets[-1] / num_shards
    shard_boundaries = []
    for shard in range(1, num_shards):
        key_boundary = _nearest_position(key_boundaries, shard * bytes_per_shard)
        is_close = math.isclose(
            key_boundary,
            shard * bytes_per_shard,
            abs_tol=_BOUNDARY_TOLERANCE * bytes_per_shard,
        )
        shard_boundaries.append(
            key_boundary
            if is_close
            else _nearest_position(offsets, shard * bytes_per_shard)
        )

    plan, row_counts = [], [0] * num_shards
    for stats, offset in zip(ranges, offsets):
        shard = bisect_right(shard_boundaries, offset)
        plan.append((stats.range, shard, row_counts[shard]))
        row_counts[shard] += stats.rows
    return plan


def _nearest_position(positions: Sequence[int], target: float) -> int:
    index = bisect_left(positions, target)
    return min(
        positions[max(index - 1, 0) : index + 1],
        key=lambda position: abs(position - target),
    )
