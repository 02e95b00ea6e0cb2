import json
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtarn.errors import SchemaMismatchError
from gridtarn.functions.columns import row_digest
from gridtarn.functions.epochs import (
    MAX_SECONDS,
    MonthPartitioning,
    epoch_time,
    utc_literal,
    utc_micros,
)
from gridtarn.functions.paths import uri_to_path
from gridtarn.functions.props import is_json_object
from gridtarn.plans.processed import flatten_trace_props
from tests.support import FEB, to_multiset, frame, write_parquet_file

NULL_MONTH = (None, None)


def derive_months(spark, data_type, epochs, unit, zone="UTC"):
    df = MonthPartitioning("epoch", unit, zone).apply(
        frame(spark, f"epoch {data_type}", [(epoch,) for epoch in epochs])
    )
    return [(row.year, row.month) for row in df.collect()]


def evaluate(spark, data_type, values, column_fn):
    return [
        row[0]
        for row in frame(spark, f"value {data_type}", [(v,) for v in values])
        .select(column_fn("value"))
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "unit", "expected"),
    [
        (
            "bigint",
            "ms",
            {
                FEB * 1000 - 1: (2024, 1),
                FEB * 1000: (2024, 2),
                -1: (1970, 1),
                -1000: (1969, 12),
            },
        ),
        (
            "bigint",
            "ms",
            {2**63 - 1: NULL_MONTH, -(2**63): NULL_MONTH, None: NULL_MONTH},
        ),
        (
            "bigint",
            "s",
            {
                1_700_000_000_000: (55840, 11),
                1_700_000_000_000_000: NULL_MONTH,
                -1: (1969, 12),
            },
        ),
        (
            "bigint",
            "s",
            {
                MAX_SECONDS: (294247, 1),
                MAX_SECONDS + 1: NULL_MONTH,
                -MAX_SECONDS: (-290308, 12),
            },
        ),
        (
            "double",
            "s",
            {
                FEB - 0.5: (2024, 1),
                -0.5: (1970, 1),
                float("nan"): NULL_MONTH,
                float("inf"): NULL_MONTH,
            },
        ),
        (
            "decimal(30,2)",
            "s",
            {Decimal("1706745599.99"): (2024, 1), Decimal(10**25): NULL_MONTH},
        ),
        (
            "string",
            "s",
            {
                "1700000000.5": (2023, 11),
                " +1.7E9 ": (2023, 11),
                "1706745599.999999999": (2024, 1),
            },
        ),
        (
            "string",
            "s",
            {
                "-0.5": (1970, 1),
                "-1.": (1969, 12),
                ".5": (1970, 1),
                "1e-999999999": (1970, 1),
            },
        ),
        (
            "string",
            "s",
            dict.fromkeys(
                ["", "x", "NaN", "Infinity", "1e400", "17d", "0x1p4", "2024-01-05"],
                NULL_MONTH,
            ),
        ),
    ],
)
def test_derives_year_and_month_from_epoch(
    spark, configure, ansi, kind, unit, expected
):
    configure("spark.sql.ansi.enabled", ansi)
    assert derive_months(spark, kind, expected, unit) == list(expected.values())


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Warsaw", "America/Los_Angeles", "Asia/Kathmandu"]
)
def test_derived_months_match_datetime_at_month_boundaries(spark, zone):
    month_starts = [
        datetime(year, month, 1, tzinfo=ZoneInfo(zone))
        for year in (1969, 2024)
        for month in range(1, 13)
    ]
    epochs = [
        int(start.timestamp()) + offset for start in month_starts for offset in (-1, 0)
    ]
    expected = [
        datetime.fromtimestamp(epoch, ZoneInfo(zone)).timetuple()[:2]
        for epoch in epochs
    ]
    assert derive_months(spark, "bigint", epochs, "s", zone) == expected


def test_timezone_offset_does_not_overflow_max_timestamp(spark):
    assert derive_months(
        spark, "bigint", [MAX_SECONDS, None], "s", "Europe/Warsaw"
    ) == [(294247, 1), NULL_MONTH]


def test_month_partitioning_overwrites_year_and_month_without_temp_columns(spark):
    df = frame(spark, "year string, `at.ms` bigint", [("old", FEB * 1000)])
    assert MonthPartitioning("at.ms", "ms").apply(df).first().asDict() == {
        "year": 2024,
        "at.ms": FEB * 1000,
        "month": 2,
    }


def test_month_partitioning_requires_unit_and_epoch_column(spark):
    with pytest.raises(ValueError, match="unit"):
        MonthPartitioning("epoch", None)
    with pytest.raises(SchemaMismatchError, match="not an epoch"):
        MonthPartitioning("epoch", "s").apply(frame(spark, "epoch boolean", []))


def test_timestamp_ntz_is_unaffected_by_session_timezone_dst_gap(spark):
    gap_time = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    offset_time = gap_time.astimezone(timezone(timedelta(hours=9)))
    seconds = int(gap_time.timestamp())
    row = (
        spark.range(1)
        .select(utc_micros(utc_literal(offset_time)), epoch_time(F.lit(seconds), "s"))
        .first()
    )
    assert tuple(row) == (seconds * 10**6, gap_time.replace(tzinfo=None))


def test_row_digest_is_unique_per_distinct_row(spark):
    base_time = datetime(2024, 1, 1)
    df = frame(
        spark,
        "a string, b string, items array<string>, x double, at timestamp_ntz",
        [
            *[
                (a, b, None, None, None)
                for a in ("", "a", "ab", None)
                for b in ("", "a", "b", None)
            ],
            *[
                (None, None, items, None, None)
                for items in ([], [None], ["a", None], [None, "a"])
            ],
            *[
                (None, None, None, x, None)
                for x in (0.0, -0.0, float("nan"), float("nan"), 1e-320)
            ],
            *[
                (None, None, None, None, base_time + timedelta(microseconds=offset))
                for offset in (0, 1)
            ],
        ],
    )
    assert (
        df.select(row_digest(df.schema)).distinct().count()
        == df.distinct().count()
        == 25
    )


def test_uri_to_path(spark):
    paths = {
        "s3a://b/a%20b+c": "b/a b+c",
        "s3://b/%2520": "b/%20",
        "s3://b/r%c3%A9seau": "b/r\u00e9seau",
        "s3://b/x://y": "b/x://y",
        "no scheme%21": "no scheme!",
        "s3://b/%EF%BF%BD": "b/\ufffd",
    }
    paths |= {
        f"s3://{path}": path
        for path in ("b/%20%", "b/%20%2", "b/%20%zz", "b/%20%-1", "b/%20%C3")
    }
    assert evaluate(spark, "string", paths, uri_to_path) == list(paths.values())


def python_sees_an_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


# Fragments used to generate both valid and deliberately malformed JSON.
JSON_FRAGMENTS = st.sampled_from(
    [
        *'{}[],: \n"',
        '{"a":',
        '{"a":1}',
        "{}",
        '"a"',
        "'a'",
        "null",
        "NaN",
        "01",
        "1e3",
        '"\t"',
        '"\\x"',
        "\x00",
        "//",
    ]
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(JSON_FRAGMENTS, max_size=5).map("".join), min_size=100, max_size=100
    )
)
def test_is_json_object_matches_python_parser(spark, fragments):
    texts = [
        template % fragment
        for fragment in fragments
        for template in ("%s", "{}%s", '{"a":%s}', '{"a":[%s]}')
    ]
    assert evaluate(spark, "string", texts, is_json_object) == list(
        map(python_sees_an_object, texts)
    )


def test_flatten_trace_props_handles_duplicate_json_keys_at_any_depth(spark, tmp_path):
    props = '{"queue":[{"a":1,"a":2}],"exit_code":3,"exit_code":3,"io":{"read_mb":4,"read_mb":4},"error":"kept"}'
    write_parquet_file(
        frame(spark, "trace_id bigint, props string", [(1, props)]),
        tmp_path / "job_trace.parquet",
    )
    assert to_multiset(flatten_trace_props(spark, str(tmp_path))) == to_multiset(
        [(1, "parsed", 3, None, 4, None, "kept")]
    )
