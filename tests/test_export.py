import csv
import json
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtarn.datasets import TRACE
from gridtarn.errors import JOB_FAILURES, UnsafeTargetError
from gridtarn.lake import Lake
from gridtarn.operators.ranking import limit_rows, sample_per_group
from gridtarn.plans.export import (
    export_rows,
    export_schema,
    export_schema_csv,
    export_site_sample,
)
from gridtarn.sources.inputs import read_traces
from gridtarn.sources.scratch import materialize
from tests.support import to_multiset, frame, write_parquet_file, write_folder

# Synthetic strings that CSV dialects often fail to round-trip.
SPECIAL_TOKENS = st.lists(
    st.sampled_from(
        [*'",\\\n\r\t #a\u00e9\U0001f600\ufeff\x00', "\r\n", "NULL", "\\N"]
    ),
    max_size=5,
)
TEXTS = st.none() | SPECIAL_TOKENS.map("".join)


def read_csv_records(path):
    """Read exported records with Python's CSV reader, independently of Spark."""
    records = []
    for file in Path(str(path).removeprefix("file:")).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=100, max_size=100))
def test_export_round_trips_special_characters(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("texts") / "out.csv"
    assert to_multiset(
        export_rows(frame(spark, "a string, b string", rows), str(path), 0)
    ) == to_multiset(rows)
    assert to_multiset(
        record.values() for record in read_csv_records(path)
    ) == to_multiset((a or "", b or "") for a, b in rows)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [2**63 - 1, -(2**63)]),
        (
            "double",
            [
                0.1 + 0.2,
                5e-324,
                1.7976931348623157e308,
                float("nan"),
                float("inf"),
                float("-inf"),
            ],
        ),
        ("decimal(38,18)", [Decimal("0.000000000000000001")]),
        ("boolean", [True, False]),
        ("binary", [b"", bytes(range(256))]),
        ("date", [date(1, 1, 1), date(9999, 12, 31)]),
        ("timestamp_ntz", [datetime(2024, 3, 10, 2, 30, 0, 123456), datetime(1, 1, 1)]),
        (
            "timestamp",
            [
                datetime(2024, 11, 3, 4, 0, 0, 1, UTC),
                datetime(2024, 11, 3, 5, 0, 0, 1, UTC),
            ],
        ),
        ("array<string>", [[], [None], ["b", "a", "b", '"\r\n', ""]]),
        ("array<float>", [[0.5, float("nan")]]),
        (
            "struct<n:int,at:timestamp_ntz>",
            [{"n": None, "at": None}, {"n": 1, "at": datetime(2024, 1, 1, 0, 0, 0, 1)}],
        ),
        ("map<int,string>", [[], [(1, None), (2, "x")]]),
    ],
)
def test_export_round_trips_each_data_type(spark, tmp_path, kind, values):
    source_df = frame(spark, f"id int, `the.value` {kind}", enumerate([*values, None]))
    exported_df = export_rows(source_df, str(tmp_path / "out.csv"), 0)
    assert exported_df.dtypes == source_df.dtypes
    assert to_multiset(exported_df) == to_multiset(source_df)


def test_export_writes_header_plain_integers_and_json_arrays(spark, tmp_path):
    export_rows(
        frame(spark, "n bigint, items array<string>", [(1, ['"']), (None, None)]),
        str(tmp_path / "out.csv"),
    )
    records = sorted(
        read_csv_records(tmp_path / "out.csv"), key=lambda record: record["n"]
    )
    assert records == [{"n": "", "items": ""}, {"n": "1", "items": json.dumps(['"'])}]


def test_single_column_export_preserves_null_rows(spark, tmp_path):
    rows = [(1,), (None,), (None,)]
    assert to_multiset(
        export_rows(frame(spark, "n int", rows), str(tmp_path / "out.csv"), 0)
    ) == to_multiset(rows)
    assert sorted(record["n"] for record in read_csv_records(tmp_path / "out.csv")) == [
        "",
        "",
        "1",
    ]


def test_export_applies_limit_and_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "out.csv")
    assert export_rows(spark.range(30), path).count() == 10
    assert export_rows(spark.range(30), path, 0).count() == 30
    assert to_multiset(
        export_rows(spark.range(30, 0, -1), path, 2, ["id"])
    ) == to_multiset([(1,), (2,)])
    assert export_rows(spark.range(0), path).count() == 0


def test_small_export_scans_only_required_files(spark, tmp_path):
    lake = Lake.scratch(spark, registered=True)
    table = lake.table("raw", "numbers").replace(spark.range(0, 8_000, numPartitions=8))
    for file in sorted(table.read().inputFiles())[1:]:
        Path(file.removeprefix("file://")).write_text(
            "spoiled on purpose, so that opening it would fail"
        )
    assert (
        export_rows(spark.table(table.name.sql), str(tmp_path / "out.csv")).count()
        == 10
    )


def test_export_rejects_target_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(UnsafeTargetError):
        export_rows(spark.range(1), str(tmp_path))


def test_export_schema_continues_after_table_failure(spark, tmp_path):
    lake = Lake.scratch(spark, registered=True)
    assert export_schema(spark, str(tmp_path / "out"), lake.schema).isEmpty()
    assert not (tmp_path / "out").exists()

    spark.sql(
        f"CREATE VIEW {lake.schema}.broken AS SELECT CAST(raise_error('stop') AS INT) AS id FROM range(1)"
    )
    lake.save_processed("sound", spark.range(3))
    report_df = export_schema(spark, str(tmp_path / "out"), lake.schema)
    assert to_multiset(report_df.drop("path")) == to_multiset(
        [("broken", "error", None, None), ("sound", "exported", 3, "id")]
    )


def test_export_schema_csv_exports_all_datasets(spark, odd_extract):
    report = {
        row.table_name: row for row in export_schema_csv(spark, odd_extract).collect()
    }
    assert set(report) == {"trace", "job_info", "mon_jdls_parsed"}
    assert report["job_info"].header.endswith(",last_update_timestamp,year,month")
    for row in report.values():
        assert (row.outcome, row.rows_written, len(read_csv_records(row.path))) == (
            "exported",
            10,
            10,
        )
        assert ",".join(read_csv_records(row.path)[0]) == row.header


def test_site_sample_covers_every_site_and_is_deterministic_per_seed(spark, extract):
    source = pq.read_table(f"{extract}/job_trace.parquet").drop_columns("folder")
    sample = export_site_sample(spark, extract).toArrow()
    assert to_multiset(sample) <= to_multiset(source)
    expected = {
        site: min(row_count, 10)
        for site, row_count in Counter(source["site"].to_pylist()).items()
    }
    assert Counter(sample["site"].to_pylist()) == expected
    assert to_multiset(export_site_sample(spark, extract)) == to_multiset(sample)
    assert to_multiset(export_site_sample(spark, extract, seed=1)) != to_multiset(
        sample
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    source_df = spark.range(10_000).selectExpr(
        "id div 10 AS group", "id % 10 < 7 AS common"
    )
    write_parquet_file(source_df, tmp_path / "rows.parquet")
    sample_df = sample_per_group(
        spark.read.parquet(str(tmp_path / "rows.parquet")), ["group"], 1, seed=3
    )
    assert sample_df.count() == 1_000
    assert 640 < sample_df.filter("common").count() < 760


def test_site_sample_matches_across_extract_lakes_and_source_folders(
    spark, odd_extract, tmp_path
):
    traces_df = read_traces(spark, odd_extract).drop("folder")
    for index in (0, 1):
        Lake(spark, str(tmp_path / f"lake{index}"), schema=None).load(
            TRACE, odd_extract
        )
        write_folder(
            traces_df.filter(f"pmod(trace_id, 2) = {index}"),
            tmp_path / "dumps",
            f"trace_{index}",
        )
    expected = to_multiset(export_site_sample(spark, odd_extract, size=3))
    assert all(
        to_multiset(export_site_sample(spark, str(folder), size=3)) == expected
        for folder in tmp_path.iterdir()
    )


def test_large_export_applies_exact_limit_and_writes_in_parallel(spark, tmp_path):
    source_df = materialize(spark.range(0, 400_000, numPartitions=20))
    exported_df = export_rows(source_df, str(tmp_path / "out.csv"), 150_000)
    assert exported_df.count() == exported_df.distinct().count() == 150_000
    assert (
        max(
            row["count"]
            for row in exported_df.groupBy("_metadata.file_name").count().collect()
        )
        <= 60_000
    )
    assert limit_rows(source_df.filter("id % 1000 = 7"), 30).count() == 30
    assert limit_rows(source_df, 10**7).count() == 400_000


def test_null_marker_distinguishes_null_from_empty_string_in_single_column(
    spark, tmp_path
):
    path = str(tmp_path / "out.csv")
    rows = [(None,), ("",), ("a",)]
    assert to_multiset(
        export_rows(frame(spark, "text string", rows), path, 0, null_marker="<null>")
    ) == to_multiset(rows)
    with pytest.raises(JOB_FAILURES, match="equals the null marker"):
        export_rows(frame(spark, "text string", rows), path, 0, null_marker="a")
