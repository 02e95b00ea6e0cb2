"""Tests that streaming results are independent of arrival order, batching and mid-batch failures."""

import os
import random
import re
from datetime import datetime, timedelta
from itertools import count, groupby

import pytest
from pyspark.errors import StreamingQueryException

from gridtarn.datasets import JOB_CHANGE_COLUMNS, JOB_INFO, TRACE
from gridtarn.sources.publishing import LiveFolder
from gridtarn.sources.tables import Table
from gridtarn.streaming.arrivals import StreamRun
from gridtarn.streaming.jobs import (
    apply_job_changes,
    read_overlapping_bursts,
    owner_bursts,
    track_owner_bursts,
)
from gridtarn.streaming.traces import (
    count_site_hours,
    deduplicate_traces,
    distinct_reports,
    ingest_traces,
    site_hours,
)
from gridtarn.streaming.turnaround import track_turnaround, read_turnarounds
from tests.support import (
    FEB,
    JAN,
    MAR,
    to_multiset,
    list_data_files,
    get_query_plan,
    make_sparse_df,
    write_parquet_file,
)

DAY = 86_400


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture(params=["in order", "reversed and stopped"])
def deliver(request, spark, tmp_path, monkeypatch):
    """Provide a helper that runs a stream over batches, each mapping an inbox schema to the rows of one file.

    In the second mode, batches arrive in reverse order and each fails once after a table write
    but before Spark commits the micro-batch, so it is replayed on restart.
    """
    inject_faults = request.param != "in order"
    publish, file_ids = LiveFolder.publish, count()

    def publish_then_crash(folder, *args, **kwargs):
        publish(folder, *args, **kwargs)
        raise RuntimeError("stopped by the test")

    def run_stream(start_query, batches):
        inboxes = {
            schema: tmp_path / f"inbox-{index}"
            for index, schema in enumerate(batches[0])
        }
        for inbox in inboxes.values():
            inbox.mkdir()

        def process_available_files():
            config = StreamRun(str(tmp_path / "progress"), files_per_batch=1)
            start_query(*map(str, inboxes.values()), config).awaitTermination()

        process_available_files()
        for batch in reversed(batches) if inject_faults else batches:
            for schema, rows in batch.items():
                write_parquet_file(
                    make_sparse_df(spark, schema, rows),
                    inboxes[schema] / f"dump/{next(file_ids)}.parquet",
                )
            if inject_faults:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped by"
                ):
                    patch.setattr(LiveFolder, "publish", publish_then_crash)
                    process_available_files()
                process_available_files()
        process_available_files()

    return run_stream


def test_ingest_appends_each_row_exactly_once(table, deliver):
    jan_trace = {"trace_id": 1, "finaltimestamp": JAN * 1000}
    files = [
        [jan_trace, jan_trace],
        [{"trace_id": 2, "finaltimestamp": MAR * 1000}],
        [jan_trace, {"trace_id": 3}],
    ]
    deliver(
        lambda inbox, config: ingest_traces(inbox, table, config),
        [{TRACE.columns: rows} for rows in files],
    )
    assert to_multiset(table.read().select("trace_id", "month")) == to_multiset(
        [(1, 1), (1, 1), (1, 1), (2, 3), (3, None)]
    )


def test_running_stream_ingests_late_file_with_old_mtime(spark, table, tmp_path):
    traces_df = make_sparse_df(spark, TRACE.columns, [{"trace_id": 1}])
    write_parquet_file(traces_df, tmp_path / "inbox" / "fresh.parquet")
    write_parquet_file(traces_df, tmp_path / "late.parquet")
    os.utime(tmp_path / "late.parquet", (JAN, JAN))
    query = ingest_traces(
        str(tmp_path / "inbox"),
        table,
        StreamRun(str(tmp_path / "progress"), interval="1 second"),
    )
    try:
        query.processAllAvailable()
        (tmp_path / "late.parquet").rename(tmp_path / "inbox" / "late.parquet")
        # Wait twice: the first call may return after an inbox listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert table.read().count() == 2


def test_deduplication_drops_duplicates_and_keeps_corrections(table, deliver):
    report = {
        "trace_id": 1,
        "status": "DONE",
        "cpu_time": float("nan"),
        "finaltimestamp": JAN * 1000,
    }
    null_ts_report = {"trace_id": 2}
    invalid_ts_report = {"trace_id": 3, "finaltimestamp": 2**63 - 1}
    files = [
        [report, report, null_ts_report, invalid_ts_report],
        [report | {"status": "done"}, report | {"finaltimestamp": MAR * 1000}],
        [
            report | {"received_at": datetime(2025, 3, 1)},
            null_ts_report,
            invalid_ts_report,
        ],
    ]
    deliver(
        lambda inbox, config: deduplicate_traces(inbox, table, config),
        [{TRACE.columns: rows} for rows in files],
    )
    assert len(distinct_reports(table).columns) == 12
    versions = [
        (1, "DONE", JAN * 1000),
        (1, "done", JAN * 1000),
        (1, "DONE", MAR * 1000),
    ]
    expected = [*versions, (2, None, None), (3, None, 2**63 - 1)]
    assert to_multiset(
        distinct_reports(table).select("trace_id", "status", "finaltimestamp")
    ) == to_multiset(expected)


def test_hourly_counts_track_late_reports_separately(table, deliver):
    late_cutoff = datetime(2024, 1, 2)
    failure = {"trace_id": 1, "status": "KILLED", "finaltimestamp": JAN * 1000}
    files = [
        [
            failure,
            failure | {"received_at": late_cutoff},
            failure | {"finaltimestamp": 0},
        ],
        [
            failure | {"site": "ALFA", "finaltimestamp": FEB * 1000 - 1},
            failure | {"status": None},
        ],
        [failure | {"received_at": late_cutoff + timedelta(microseconds=1)}],
    ]
    deliver(
        lambda inbox, config: count_site_hours(inbox, table, config),
        [{TRACE.columns: rows} for rows in files],
    )
    expected = [
        (None, datetime(2024, 1, 1), 3, 2, 1),
        ("ALFA", datetime(2024, 1, 31, 23), 1, 1, 0),
    ]
    assert to_multiset(site_hours(table)) == to_multiset(expected)


def test_cdc_applies_latest_change_per_job(spark, table, deliver):
    def make_change(change_id, op, job_id, submit_ts=None):
        return {
            "change_id": change_id,
            "op": op,
            "job_id": job_id,
            "job_submit_timestamp": submit_ts,
        }

    initial_rows = [
        {"job_id": job_id, "status": "OLD", "job_submit_timestamp": JAN}
        for job_id in (1, 1, 2, 3, 4, 4)
    ]
    table.replace(
        make_sparse_df(spark, JOB_INFO.columns, initial_rows), JOB_INFO.months
    )
    files = [
        [
            make_change(1, "update", 1, FEB),
            make_change(2, "update", 2, FEB),
            make_change(3, "delete", 3),
        ],
        [
            make_change(4, "delete", 2),
            make_change(5, "update", 1, MAR),
            make_change(6, "delete", 8),
        ],
        [
            make_change(7, "insert", 3),
            make_change(8, "update", 9, FEB),
            make_change(2, "update", 2, FEB),
        ],
    ]
    deliver(
        lambda inbox, config: apply_job_changes(inbox, table, config),
        [{JOB_CHANGE_COLUMNS: rows} for rows in files],
    )
    expected = [
        (1, None, 3),
        (3, None, None),
        (4, "OLD", 1),
        (4, "OLD", 1),
        (9, None, 2),
    ]
    assert to_multiset(table.read().select("job_id", "status", "month")) == to_multiset(
        expected
    )


def test_bursts_match_reference_sessionization(table, deliver):
    rng = random.Random(3)
    submissions = [
        (rng.randrange(3), FEB + 900 * rng.randint(-30, 30) + rng.randint(0, 1))
        for _ in range(90)
    ]
    expected = []
    for owner_id, owner_submissions in groupby(
        sorted(submissions), key=lambda submission: submission[0]
    ):
        bursts = []
        for _, submit_ts in owner_submissions:
            if not bursts or submit_ts - bursts[-1][-1] > 1_800:
                bursts.append([])
            bursts[-1].append(submit_ts)
        expected += [(owner_id, burst[0], burst[-1], len(burst)) for burst in bursts]

    rows = [
        {"job_id": 1, "owner_id": o, "job_submit_timestamp": t}
        for o, t in [*submissions, (None, FEB), (1, 0)]
    ]
    batches = [{JOB_INFO.columns: rows[n::3]} for n in range(3)]
    deliver(lambda inbox, config: track_owner_bursts(inbox, table, config), batches)
    assert to_multiset(owner_bursts(table)) == to_multiset(expected)


def test_turnarounds_match_brute_force_reference(spark, table, tmp_path, deliver):
    rng = random.Random(4)

    def make_event_near_month_boundary():
        return rng.randrange(12), FEB + rng.randint(-4, 4) * DAY // 2 + rng.choice(
            [0, 0, -1]
        )

    submissions = [make_event_near_month_boundary() for _ in range(60)]
    end_events = [
        (job_id, ts * 1000 + rng.randint(-1, 1), rng.choice(["DONE", "DONE", "done"]))
        for job_id, ts in submissions[:15]
        + [make_event_near_month_boundary() for _ in range(60)]
    ]
    for job_id, duration in enumerate([-1, 0, DAY * 1000, DAY * 1000 + 1], start=100):
        submissions.append((job_id, FEB - 1))
        end_events.append((job_id, (FEB - 1) * 1000 + duration, "DONE"))
    expected = []
    for job_id, ts in set(submissions):
        durations = [
            end - ts * 1000
            for other_id, end, status in end_events
            if (other_id, status) == (job_id, "DONE")
        ]
        min_duration = min(
            (duration for duration in durations if 0 <= duration <= DAY * 1000),
            default=None,
        )
        expected.append((job_id, ts, min_duration, min_duration is None))
    assert {None, 0, DAY * 1000} <= {row[2] for row in expected}

    jobs = [
        {"job_id": job_id, "job_submit_timestamp": ts}
        for job_id, ts in [*submissions, (1, None)]
    ]
    traces = [
        {"trace_id": 1, "job_id": job_id, "finaltimestamp": end, "status": status}
        for job_id, end, status in end_events
    ]
    events_table = Table(spark, str(tmp_path / "moments"))
    deliver(
        lambda job_inbox, trace_inbox, config: track_turnaround(
            job_inbox, trace_inbox, table, events_table, config
        ),
        [
            {JOB_INFO.columns: jobs[n::3], TRACE.columns: traces[2 - n :: 3]}
            for n in range(3)
        ],
    )
    assert to_multiset(read_turnarounds(table)) == to_multiset(expected)


@pytest.fixture
def searches(monkeypatch):
    """Capture the query plans used to find the files to rewrite."""
    plans, files_holding = [], Table.files_holding

    def files_holding_spy(table, df):
        plans.append(get_query_plan(df))
        return files_holding(table, df)

    monkeypatch.setattr(Table, "files_holding", files_holding_spy)
    return plans


@pytest.mark.parametrize(("state_stores", "expected"), [(None, 11), (2, 2)])
def test_merge_is_limited_to_batch_key_range(
    spark, table, tmp_path, configure, searches, state_stores, expected
):
    configure("spark.sql.shuffle.partitions", 11)
    jobs = [
        {"job_id": job_id, "job_submit_timestamp": JAN if job_id < 50 else FEB}
        for job_id in range(100, 0, -1)
    ]
    table.replace(make_sparse_df(spark, JOB_INFO.columns, jobs), JOB_INFO.months)
    january_files = {
        file for file in list_data_files(tmp_path / "table") if "month=1" in file
    }
    changes = [
        {
            "change_id": job_id,
            "op": "update",
            "job_id": job_id,
            "job_submit_timestamp": FEB,
        }
        for job_id in (60, 70)
    ]
    write_parquet_file(
        make_sparse_df(spark, JOB_CHANGE_COLUMNS, changes),
        tmp_path / "inbox" / "changes.parquet",
    )
    config = StreamRun(str(tmp_path / "progress"), state_stores=state_stores)
    query = apply_job_changes(str(tmp_path / "inbox"), table, config)
    query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numShufflePartitions == expected
    assert "GreaterThanOrEqual(job_id,60),LessThanOrEqual(job_id,70)" in searches[0]
    assert january_files < list_data_files(tmp_path / "table")
    assert [row.job_id for row in table.read().filter("month = 2").collect()] == list(
        range(50, 101)
    )


def test_burst_merge_prunes_partitions_by_batch_time_range(
    spark, table, tmp_path, searches
):
    for batch_index, timestamps in enumerate([[JAN, MAR], [MAR + 60]]):
        january_files = {
            file for file in list_data_files(tmp_path / "table") if "month=1" in file
        }
        jobs = [
            {"job_id": 1, "owner_id": 1, "job_submit_timestamp": ts}
            for ts in timestamps
        ]
        write_parquet_file(
            make_sparse_df(spark, JOB_INFO.columns, jobs),
            tmp_path / "inbox" / f"{batch_index}.parquet",
        )
        track_owner_bursts(
            str(tmp_path / "inbox"), table, StreamRun(str(tmp_path / "progress"))
        ).awaitTermination()
    assert to_multiset(owner_bursts(table)) == to_multiset(
        [(1, JAN, JAN, 1), (1, MAR, MAR + 60, 2)]
    )
    assert january_files and january_files < list_data_files(tmp_path / "table")
    assert re.search(r"PartitionFilters: .*202403", searches[-1])
    assert f"GreaterThanOrEqual(last_submit,{MAR})" in get_query_plan(
        read_overlapping_bursts(table, MAR, MAR + 1)
    )
