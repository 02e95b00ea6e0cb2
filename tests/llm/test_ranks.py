from itertools import accumulate

from pyspark.sql import functions as F

from gridtarn.llm.ranks import (
    range_bucket,
    shuffle_hash,
    materialize_with_partition_id,
    with_exclusive_prefix_sum,
)


def test_prefix_sums_are_exact_when_half_of_rows_are_duplicates(spark, any_size):
    skewed_id = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    columns = (
        (skewed_id % 3).alias("key"),
        shuffle_hash(skewed_id).alias("lot"),
        (skewed_id % 5 + 1).alias("size"),
    )
    df = materialize_with_partition_id(
        spark.range(0, 12_000, numPartitions=8).select(*columns)
    )
    assert (
        max(
            bucket["count"]
            for bucket in df.groupBy(range_bucket(df, "lot")).count().collect()
        )
        < 1_000
    )

    actual = (
        with_exclusive_prefix_sum(df, "before", F.col("size"), "key", ["lot"])
        .orderBy("key", "lot", "before")
        .collect()
    )
    assert len(actual) == 12_000 and list(actual[0].asDict()) == [
        "key",
        "lot",
        "size",
        "before",
    ]
    for key in range(3):
        key_rows = [row for row in actual if row.key == key]
        assert [row.before for row in key_rows] == list(
            accumulate((row.size for row in key_rows[:-1]), initial=0)
        )
