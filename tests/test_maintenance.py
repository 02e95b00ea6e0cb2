import os
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridtarn.datasets import TRACE
from gridtarn.errors import LakeError, UnsafeTargetError
from gridtarn.functions.epochs import MonthPartitioning
from gridtarn.lake import Lake
from gridtarn.operators.compaction import compact
from gridtarn.operators.row_changes import delete_where
from gridtarn.operators.statistics import (
    estimate_column_statistics,
    compute_exact_column_statistics,
    enable_statistics,
)
from gridtarn.plans.maintenance import (
    build_compaction_report,
    data_file_stats,
    find_stale_table_files,
    stale_files,
)
from gridtarn.plans.validation import validate_trace_quarantine
from gridtarn.sources.inputs import read_traces
from gridtarn.sources.tables import Table
from tests.support import (
    FEB,
    JAN,
    to_multiset,
    list_data_files,
    frame,
    write_parquet_file,
)

MONTH_RULE = MonthPartitioning("at", "s")


@pytest.fixture
def fragmented(spark, tmp_path):
    """Create a 36-file table with a large January partition and small February and null partitions."""
    epoch_col = F.when(F.col("id") % 100 == 0, FEB).when(F.col("id") % 100 > 1, JAN)
    text_col = F.sha2(F.col("id").cast("string"), 512)
    df = spark.range(0, 12_000, numPartitions=12).withColumns(
        {"text": text_col, "at": epoch_col}
    )
    table = Table(spark, str(tmp_path / "jobs")).create_if_missing(df, MONTH_RULE)
    return table.rewrite([], table.layout().fit(df))


def test_compaction_preserves_rows_and_source_table(fragmented, tmp_path):
    files_before = list_data_files(tmp_path / "jobs")
    compacted = compact(fragmented, str(tmp_path / "compacted"))
    assert to_multiset(compacted.read()) == to_multiset(fragmented.read())
    assert compacted.layout() == fragmented.layout()
    assert list_data_files(tmp_path / "jobs") == files_before
    expected = [
        (2024, 1, 11_760, 11_760, 12, 1),
        (2024, 2, 120, 120, 12, 1),
        (None, None, 120, 120, 12, 1),
    ]
    assert to_multiset(
        build_compaction_report(fragmented, compacted, "id").drop("bytes_after")
    ) == to_multiset(expected)
    file = next((tmp_path / "compacted").rglob("*.parquet"))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


@pytest.mark.parametrize("start_with_one_file", [False, True])
def test_compaction_respects_target_file_size(
    fragmented, tmp_path, start_with_one_file
):
    rows_before = to_multiset(fragmented.read())
    target_bytes = 450_000
    if start_with_one_file:
        compact(fragmented)
    compact(fragmented, file_bytes=target_bytes)
    sizes = [
        file.stat().st_size
        for file in (tmp_path / "jobs/year=2024/month=1").glob("*.parquet")
    ]
    assert max(sizes) < target_bytes * 1.05
    assert len(sizes) <= 2 * sum(sizes) / target_bytes
    assert to_multiset(fragmented.read()) == rows_before


def test_in_place_compaction_skips_already_compacted_partitions(fragmented, tmp_path):
    compact(fragmented)
    files_before = list_data_files(tmp_path / "jobs")
    compact(fragmented.append(fragmented.read().filter("month = 2")))
    files_after = list_data_files(tmp_path / "jobs")
    assert len(files_after) == 3
    assert [Path(file).parent.name for file in files_after - files_before] == [
        "month=2"
    ]


@pytest.mark.parametrize("count", [0, 1_000])
def test_compaction_handles_unpartitioned_table(spark, tmp_path, count):
    table = Table(spark, str(tmp_path / "plain")).replace(
        spark.range(0, count, numPartitions=6)
    )
    compact(enable_statistics(table).append(spark.range(0)))
    assert table.read().count() == count
    assert len(list_data_files(tmp_path / "plain")) == 1


def test_compaction_preserves_row_order_within_files(spark, tmp_path):
    df = frame(spark, "id bigint, at bigint", [(n * 37 % 200, JAN) for n in range(200)])
    table = Table(spark, str(tmp_path / "jobs")).create_if_missing(df, MONTH_RULE)
    table.append(df.filter("id < 100")).append(df.filter("id >= 100"))

    def read_ids_per_file():
        files = sorted(list_data_files(tmp_path / "jobs"))
        return [
            pq.ParquetFile(tmp_path / "jobs" / file).read()["id"].to_pylist()
            for file in files
        ]

    first_ids, second_ids = read_ids_per_file()
    compact(table)
    assert read_ids_per_file() == [first_ids + second_ids]


def test_compaction_handles_table_without_data_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "jobs")).create_if_missing(
        frame(spark, "id bigint, at bigint", []), MONTH_RULE
    )
    assert compact(table, str(tmp_path / "compacted")).read().columns == [
        "id",
        "at",
        "year",
        "month",
    ]


def test_compaction_rejects_target_inside_source_table(fragmented):
    with pytest.raises(UnsafeTargetError):
        compact(fragmented, f"{fragmented.path}/compacted")


def test_exact_column_statistics_across_data_types(spark):
    df = frame(
        spark,
        "big bigint, x double, exact decimal(30,20), day date, text string, items array<int>, nothing int",
        [
            (2**62, 0.0, Decimal(1), date(1970, 1, 2), "", [], None),
            (
                2**62 + 1,
                -0.0,
                Decimal("1.00000000000000000001"),
                None,
                "\U0001f600",
                [None],
                None,
            ),
            (None, float("nan"), None, None, "～", None, None),
        ],
    )
    assert to_multiset(compute_exact_column_statistics(df)) == to_multiset(
        [
            ("big", 3, 1, 2, 2.0**62, 2.0**62, None, None),
            ("x", 3, 0, 2, 0.0, float("nan"), None, None),
            ("exact", 3, 1, 2, 1.0, 1.0, None, None),
            ("day", 3, 2, 1, 1.0, 1.0, None, None),
            ("text", 3, 0, 3, None, None, "", "\U0001f600"),
            ("items", 3, 1, 2, None, None, None, None),
            ("nothing", 3, 3, 0, None, None, None, None),
        ]
    )
    assert to_multiset(compute_exact_column_statistics(spark.range(0))) == to_multiset(
        [("id", 0, 0, 0, None, None, None, None)]
    )


def corrupt_data_files(table_dir):
    """Overwrite a table's data files with zeros so that any later read fails."""
    for file in list_data_files(table_dir):
        (table_dir / file).write_bytes(bytes((table_dir / file).stat().st_size))


def test_append_updates_statistics_without_rescanning_existing_rows(spark, tmp_path):
    def make_batch(start):
        text_col = F.when(F.col("id") % 2 == 0, "")
        return spark.range(start, start + 50_000).withColumns(
            {"text": text_col, "nothing": F.lit(None).cast("int")}
        )

    table = Table(spark, str(tmp_path / "jobs")).replace(make_batch(0))
    enable_statistics(table).append(make_batch(25_000))
    corrupt_data_files(tmp_path / "jobs")
    table.append(make_batch(50_000))
    corrupt_data_files(tmp_path / "jobs")

    stats_by_column = {
        row.column_name: tuple(row)[1:]
        for row in estimate_column_statistics(table).collect()
    }
    assert stats_by_column == {
        "id": (150_000, 0, 0, 99_999, pytest.approx(100_000, rel=0.05)),
        "text": (150_000, 75_000, None, None, 1),
        "nothing": (150_000, 150_000, None, None, 0),
    }


def test_statistics_stay_current_after_delete_external_write_and_replace(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "jobs")).create_if_missing(spark.range(0))
    delete_where(enable_statistics(table).append(spark.range(10)), "id < 4")
    assert to_multiset(estimate_column_statistics(table)) == to_multiset(
        [("id", 6, 0, 4, 9, 6)]
    )
    table.append(spark.range(1)).append(spark.range(2))
    assert to_multiset(estimate_column_statistics(table)) == to_multiset(
        [("id", 9, 0, 0, 9, 8)]
    )
    write_parquet_file(
        spark.range(20, 21), tmp_path / "jobs" / "of another tool.parquet"
    )
    assert to_multiset(estimate_column_statistics(table)) == to_multiset(
        [("id", 10, 0, 0, 20, 9)]
    )
    table.replace(spark.range(1, numPartitions=1))
    corrupt_data_files(tmp_path / "jobs")
    assert to_multiset(estimate_column_statistics(table)) == to_multiset(
        [("id", 1, 0, 0, 0, 1)]
    )


def test_file_statistics_reconcile_with_source(spark, odd_extract):
    end_time = F.col("finaltimestamp")
    source_by_month = TRACE.months.apply(read_traces(spark, odd_extract)).groupBy(
        "year", "month"
    )
    file_stats_df = data_file_stats(spark, odd_extract)
    actual_df = file_stats_df.groupBy("year", "month").agg(
        F.sum("row_count"), F.sum("null_finals"), F.min("min_final"), F.max("max_final")
    )
    assert to_multiset(actual_df) == to_multiset(
        source_by_month.agg(
            F.count("*"),
            F.count_if(end_time.isNull()),
            F.min(end_time),
            F.max(end_time),
        )
    )
    for row in file_stats_df.collect():
        assert (
            Path(row.file_path.removeprefix("file:")).stat().st_size == row.size_bytes
        )


def test_retired_files_become_stale_one_week_after_removal(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "50%25 réseau+lake"), schema=None)
    raw_dir = Path(lake.root) / "raw"
    table = lake.table("raw", "jobs").replace(
        frame(spark, "id bigint, at bigint", [(1, JAN), (2, FEB)]), MONTH_RULE
    )
    orphan_file = raw_dir / "_history/jobs/20240101T000000-killed/staged/part.parquet"
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_text("made up: what a killed run left behind")
    for file in raw_dir.rglob("*.parquet"):
        os.utime(file, (JAN, JAN))
    delete_where(table, "id = 2")
    retired_file = next(raw_dir.glob("_history/jobs/*/retired/**/*.parquet"))

    def find_stale_files_after(days):
        report_df = find_stale_table_files(
            lake.tables(), datetime.now(UTC) + timedelta(days=days)
        )
        return to_multiset(report_df.select("object_path", "reason"))

    assert find_stale_files_after(6) == to_multiset([(str(orphan_file), "never_used")])
    assert find_stale_files_after(8) == to_multiset(
        [(str(orphan_file), "never_used"), (str(retired_file), "removed")]
    )
    assert orphan_file.exists()
    assert retired_file.exists()


def test_stale_files_rejects_retention_below_minimum(spark, odd_extract):
    with pytest.raises(ValueError, match="7 days"):
        stale_files(spark, odd_extract, retention=timedelta(days=6, hours=23))


def test_valid_and_quarantined_rows_reconcile_with_source(spark, odd_extract):
    lake = Lake.scratch(spark)
    quarantine_df = validate_trace_quarantine(spark, odd_extract, lake).drop(
        "folder", "reasons"
    )
    valid_table = lake.table_of(TRACE)
    assert valid_table.layout().partition_by == ("year", "month")
    source_df = read_traces(spark, odd_extract).drop("folder")
    assert to_multiset(quarantine_df) + to_multiset(
        valid_table.read().drop("year", "month")
    ) == to_multiset(source_df)


def test_validation_rejects_source_overwrite_and_delta_target_before_writing(
    spark, odd_extract, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"), schema=None)
    rows_before = to_multiset(lake.load(TRACE, odd_extract).read())
    write_parquet_file(
        frame(spark, "site string", [("ALFA",)]),
        tmp_path / "lake" / "grid_sites.parquet",
    )
    with pytest.raises(UnsafeTargetError):
        validate_trace_quarantine(spark, lake.root, lake)
    assert to_multiset(lake.table_of(TRACE).read()) == rows_before
    with pytest.raises(LakeError, match="Delta"):
        validate_trace_quarantine(
            spark, odd_extract, Lake(spark, str(tmp_path / "delta"), None, "delta")
        )
    assert not (tmp_path / "delta").exists()


def test_compaction_bin_packs_small_files_by_estimated_output_size(spark, tmp_path):
    for file_index in range(200):
        columns = {
            f"column_{column_index}": [file_index, column_index]
            for column_index in range(12)
        }
        (tmp_path / "jobs").mkdir(exist_ok=True)
        pq.write_table(
            pa.table(columns), tmp_path / "jobs" / f"{file_index:03}.parquet"
        )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "jobs").iterdir()) > 2 * 2**18
    )
    compacted = compact(Table(spark, str(tmp_path / "jobs")), file_bytes=2**18)
    assert len(list_data_files(tmp_path / "jobs")) == 1
    assert [row.column_3 for row in compacted.read().collect()][::2] == list(range(200))


def test_empty_orphaned_and_superseded_files_become_stale(spark, tmp_path, request):
    table = Table(spark, str(tmp_path / "jobs")).replace(
        spark.range(1, numPartitions=1)
    )
    request.getfixturevalue("renames_copy")
    table.replace(spark.range(2, numPartitions=1))
    superseded = [(str(file), "removed") for file in tmp_path.rglob("*.parquet")]
    active_dir = Path(
        table.replace(spark.range(3)).folder.location().removeprefix("file:")
    )
    write_parquet_file(spark.range(1), active_dir / "000000_0")
    (active_dir / "empty.parquet").touch()
    (active_dir / "orphan.tmp").write_text("made up: not Parquet")
    for file in tmp_path.rglob("*"):
        os.utime(file, (JAN, JAN))
    orphans = [
        (str(active_dir / name), "never_used")
        for name in ("empty.parquet", "orphan.tmp")
    ]
    for days, expected in ((6, orphans), (8, orphans + superseded)):
        report_df = find_stale_table_files(
            [table], datetime.now(UTC) + timedelta(days=days)
        )
        assert to_multiset(report_df.select("object_path", "reason")) == to_multiset(
            expected
        )
