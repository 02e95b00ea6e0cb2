"""Test cache sizing against a simulated cache and check the number of intermediate rows."""

import random

import pytest

from gridtarn.operators.ordered import OrderedRows
from gridtarn.reports.sites import site_cache_sizing
from tests.support import JAN, to_multiset, frame, write_parquet_file

START, DAY = JAN * 1000, 86_400_000


@pytest.fixture
def sizes(spark, tmp_path):
    def run(traces, descriptions, **options):
        schema = "trace_id bigint, job_id bigint, site string, startedtimestamp bigint"
        write_parquet_file(frame(spark, schema, traces), tmp_path / "job_trace.parquet")
        schema = "job_id bigint, input_files array<string>"
        write_parquet_file(
            frame(spark, schema, descriptions), tmp_path / "mon_jdls_parsed.parquet"
        )
        return to_multiset(site_cache_sizing(spark, str(tmp_path), **options))

    return run


def simulate_cache(reads, retention_days):
    """Replay ``(timestamp, file)`` reads and return the read count, hit count, hit rate and peak cache size."""
    last_read, hits, peak_size = {}, 0, 0
    for read_at, file in sorted(reads):
        hits += file in last_read and (
            read_at == last_read[file]
            or read_at < last_read[file] + retention_days * DAY
        )
        last_read[file] = read_at
        peak_size = max(
            peak_size,
            sum(
                read_at < last_read_at + retention_days * DAY
                for last_read_at in last_read.values()
            ),
        )
    return len(reads), hits, hits / len(reads), peak_size


@pytest.mark.usefixtures("any_size")
def test_cache_sizes_match_simulation_with_ties_nulls_and_duplicates(sizes):
    rng = random.Random(0)
    job_ids = [None, *range(30)]
    files = [None, "", *"abcdefghijklmnopqrstuvwxyz"]
    timestamps = [
        None,
        0,
        *(
            START + day * DAY + offset
            for day in (0, 1, 2, 7, 8, 9, 30, 39, 80)
            for offset in (-1, 0, 5)
        ),
    ]
    traces = [
        (rng.randrange(3), rng.choice(job_ids), rng.choice([None, "", "A"]), ts)
        for ts in timestamps * 6
    ] * 2
    descriptions = [
        (rng.choice(job_ids), rng.choices(files, k=rng.randrange(4))) for _ in range(40)
    ] + [(1, None)]
    job_files = {
        (job_id, file)
        for job_id, input_files in descriptions
        for file in input_files or ()
        if None not in (job_id, file)
    }

    def get_reads(site):
        attempts = [
            (job_id, ts)
            for _, job_id, trace_site, ts in set(traces)
            if trace_site == site and ts
        ]
        return [
            (ts, file)
            for job_id, ts in attempts
            for file_job_id, file in job_files
            if file_job_id == job_id
        ]

    expected = [
        (site, days, *simulate_cache(get_reads(site), days))
        for site in ("", "A")
        for days in (0, 1, 7, 30)
    ]
    assert sizes(traces, descriptions, keep_days=(30, 0, 7, 1, 7)) == to_multiset(
        expected
    )
    assert sizes(traces, descriptions) == to_multiset(row for row in expected if row[1])


def test_returns_no_rows_without_reads(sizes):
    assert not sizes([(1, 1, "A", START)], [])


def test_reads_are_partitioned_and_materialized_once_for_all_retention_periods(
    sizes, monkeypatch
):
    row_counts, original_of = [], OrderedRows.of

    def record_row_count(df, key, order):
        row_counts.append(df.count())
        return original_of(df, key, order)

    monkeypatch.setattr(OrderedRows, "of", record_row_count)
    actual = sizes(
        [(n, n, "A", START + n) for n in range(100)],
        [(n, [str(n)]) for n in range(100)],
    )
    assert actual == to_multiset(("A", days, 100, 0, 0, 100) for days in (1, 7, 30))
    assert row_counts == [100, 6]
