import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gridtarn.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import to_multiset, frame, get_query_plan

SCHEMA = "doc_id bigint, key string, size bigint"


def run_assign_shards(spark, rows, shards=8):
    return assign_shards(frame(spark, SCHEMA, rows), shards, key="key", size="size")


def assert_ordered_and_contiguous(rows):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for count in counts.values() for slot in range(count)
    ]
    assert [row.key or "" for row in rows] == sorted(row.key or "" for row in rows)


def get_shard_sizes(rows):
    return [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]


def test_shards_are_size_balanced_key_ranges_without_splitting_small_groups(spark):
    rng = random.Random(0)
    keys = [rng.randrange(4000) for _ in range(12_000)]
    rows = [
        (doc_id, f"{key:04}", 1 + key**2 // 10_000) for doc_id, key in enumerate(keys)
    ]
    sharded_df = run_assign_shards(spark, rows)
    actual = sharded_df.collect()
    assert_ordered_and_contiguous(actual)
    assert get_shard_sizes(actual) == pytest.approx(
        [sum(row[2] for row in rows) / 8] * 8, rel=0.02
    )
    assert len({(row.key, row.shard) for row in actual}) == len(set(keys))
    assert to_multiset(run_assign_shards(spark, rows[::-1])) == to_multiset(actual)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_query_plan(sharded_df)
    )


def test_hot_key_is_split_across_shards(spark, as_if_large):
    actual = run_assign_shards(
        spark,
        [(n, "hot" if n % 2 else f"{chr(97 + n % 26)}{n}", 10) for n in range(20_000)],
    ).collect()
    assert_ordered_and_contiguous(actual)
    assert get_shard_sizes(actual) == pytest.approx([25_000] * 8, rel=0.03)


def test_heavily_duplicated_row_is_split_across_shards(spark, as_if_large):
    rows = [
        (None, "hot", 10) if n % 2 else (n, f"{chr(97 + n % 26)}{n}", 10)
        for n in range(8_000)
    ]
    actual = run_assign_shards(spark, rows).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(rows)
    assert_ordered_and_contiguous(actual)
    assert get_shard_sizes(actual) == pytest.approx([10_000] * 8, rel=0.03)


def test_assign_shards_handles_edge_cases(spark):
    rows = [
        (1, None, None),
        (None, "a", 0),
        (2, "b", 10**12),
        (3, "c", 5),
        (3, "c", 5),
        (4, "", -1),
    ]
    input_df = add_conflicting_columns(
        frame(spark, SCHEMA, rows), "point", "range", "shard"
    )
    actual = assign_shards(input_df, 8, key="key", size="size").collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(rows) and all(
        0 <= row.shard < 8 for row in actual
    )
    assert_ordered_and_contiguous(actual)
    assert_conflicting_columns_preserved(actual[0].asDict(), "point", "range")
    assert run_assign_shards(spark, []).collect() == []
    assert to_multiset(run_assign_shards(spark, rows[:1], shards=1)) == {
        (1, None, None, 0, 0): 1
    }


def test_written_shards_are_sorted_by_slot(spark, tmp_path, as_if_large):
    write_shards(
        run_assign_shards(spark, [(n, str(n), 1) for n in range(500)], shards=2),
        str(tmp_path / "shards"),
    )
    files = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for shard in (0, 1)
    ]
    slots = [
        [
            slot
            for file in shard_files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for shard_files in files
    ]
    assert slots == [list(range(250))] * 2 and len(files[0]) > 1
