import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridtarn.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join, overlap_join
from gridtarn.operators.ordered import OrderedRows, exact_percentiles
from gridtarn.operators.ranking import top_per_group
from gridtarn.sources.scratch import snapshot
from tests.support import to_multiset, frame, get_query_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share a hot key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(0, 6_000, numPartitions=8).select(
        "id", key.alias("key"), (F.col("id") % 11 - 4).alias("value")
    )


def largest_share(df, group_expr):
    sizes = [
        row["count"]
        for row in df.withColumn("group", group_expr).groupBy("group").count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, how, nulls_match):
    lookup_rows = [
        (7, "hot"),
        (7, "twice"),
        (None, "null"),
        (1, "cold"),
        (-1, "unused"),
    ]
    lookup = frame(spark, "key int, name string", lookup_rows)
    join_condition = (
        skewed["key"].eqNullSafe(lookup["key"])
        if nulls_match
        else skewed["key"] == lookup["key"]
    )
    expected = skewed.join(lookup, join_condition, how).drop(lookup["key"])
    assert to_multiset(
        lookup_join(skewed, snapshot(lookup), ["key"], how, nulls_match=nulls_match)
    ) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_distributes_hot_keys_across_partitions(spark, skewed):
    lookup = snapshot(
        spark.range(500).select(F.col("id").alias("key"), F.lit("x").alias("name"))
    )
    assert (
        largest_share(
            lookup_join(skewed, lookup, ["key"], "left"), F.spark_partition_id()
        )
        < 0.25
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_LIMIT_SETTING, 10_000)
    lookup = snapshot(frame(spark, "key bigint, text string", [(1, "x" * 20_000)]))
    assert "Broadcast" not in get_query_plan(lookup_join(skewed, lookup, ["key"]))
    assert "Broadcast" in get_query_plan(
        lookup_join(skewed, lookup.select("key"), ["key"])
    )


@pytest.mark.usefixtures("any_size")
def test_overlap_join_finds_each_pair_once(spark):
    rng = random.Random(5)

    def generate_intervals():
        return [
            (start, rng.choice("ab"), start, start + rng.randint(-2, 25))
            for start in range(-30, 30)
        ]

    rows = generate_intervals()
    periods = generate_intervals()
    expected = [
        (r[0], p[0])
        for r in rows
        for p in periods
        if r[1] == p[1] and max(r[2], p[2]) < min(r[3], p[3])
    ]
    joined_df = overlap_join(
        frame(spark, "row int, key string, row_start int, row_end int", rows),
        frame(spark, "period int, key string, start int, end int", periods),
        "key",
        (F.col("row_start"), F.col("row_end")),
        ("start", "end"),
        bucket=7,
    )
    assert to_multiset(joined_df.select("row", "period")) == to_multiset(expected)


@pytest.mark.usefixtures("any_size")
def test_sliced_windows_match_native_windows(skewed):
    window_spec = Window.partitionBy("key").orderBy("id")
    expected = skewed.withColumns(
        {
            "next": F.lead(F.struct("id", "value")).over(window_spec),
            "so_far": F.sum("value").over(window_spec),
            "total": F.sum("value").over(Window.partitionBy("key")),
        }
    )
    ordered = OrderedRows.of(skewed, "key", ["id"]).with_next("next", "id", "value")
    actual = ordered.with_running_sum("so_far", F.col("value"), total="total").rows
    assert to_multiset(actual.collect()) == to_multiset(expected.collect())


@pytest.mark.usefixtures("as_if_large")
def test_lead_and_lag_cross_slice_boundaries(skewed):
    window_spec = Window.partitionBy("key").orderBy("id")
    value = F.struct("id", "value")
    expected = skewed.withColumns(
        {
            "next": F.lead(value).over(window_spec),
            "last": F.lag(value).over(window_spec),
        }
    )
    actual = (
        OrderedRows.of(skewed, "key", ["id"])
        .with_next("next", "id", "value", previous="last")
        .rows
    )
    assert to_multiset(actual.collect()) == to_multiset(expected.collect())


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_across_slices(skewed):
    assert (
        largest_share(OrderedRows.of(skewed, "key", ["id"]).sliced, F.col("_slice"))
        < 0.2
    )


@pytest.mark.usefixtures("any_size")
def test_exact_percentiles(spark):
    rows = [
        *(("a", n) for n in range(1, 101)),
        ("b", 5),
        ("b", 5),
        ("b", 9),
        ("b", None),
        (None, 3),
    ]
    actual = exact_percentiles(
        frame(spark, "key string, value int", rows), "key", "value", [1, 50, 67, 100]
    )
    assert to_multiset(actual) == to_multiset(
        [("a", 100, 1, 50, 67, 100), ("b", 3, 5, 5, 9, 9), (None, 1, 3, 3, 3, 3)]
    )


@pytest.mark.parametrize("count", [3, 1_500])
def test_top_per_group_applies_partial_limit_per_task(skewed, count):
    ranked_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    top_df = top_per_group(skewed, ["key"], [F.desc("id")], count)
    assert to_multiset(top_df) == to_multiset(
        ranked_df.filter(F.col("position") <= count)
    )
    assert ", Partial" in get_query_plan(top_df) or "_task" in get_query_plan(top_df)
