"""Check jobs against results hand-computed from their specs, covering ties, nulls, duplicates and boundary values."""

from datetime import date, datetime

import pytest

from gridtarn.datasets import DATASETS, JOB_CHANGE_COLUMNS
from gridtarn.errors import SourceError
from gridtarn.plans import (
    audits,
    change_feed,
    corrections,
    inspection,
    maintenance,
    processed,
)
from gridtarn.reports import estimates, reliability, sites, usage
from tests.support import FEB, JAN, to_multiset, make_sparse_df, write_parquet_file

START = JAN * 1000
HOUR = 3_600_000
DAY = 86_400_000
NAN = float("nan")

TABLE_SCHEMAS = {
    **{dataset.input_name: f"{dataset.columns}, folder string" for dataset in DATASETS},
    "job_changes": JOB_CHANGE_COLUMNS,
    "table_files": "file_uri string, table_name string, size_bytes bigint, removed_at timestamp_ntz",
    "store_listing": "object_path string, size_bytes bigint",
    "grid_sites": "site string, grid_region string",
    "site_downtimes": "site string, starts_at timestamp_ntz, ends_at timestamp_ntz",
}


def rows(column_names, *values, **defaults):
    """Build one record per tuple in ``values``, keyed by ``column_names``, with ``defaults`` for additional columns."""
    return [
        {"folder": "a"} | defaults | dict(zip(column_names.split(), row, strict=True))
        for row in values
    ]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects the selected columns as a multiset of rows."""

    def run_job(job, columns="*", **tables):
        for name, records in tables.items():
            write_parquet_file(
                make_sparse_df(spark, TABLE_SCHEMAS[name], records),
                tmp_path / f"{name}.parquet",
            )
        return to_multiset(job(spark, str(tmp_path)).select(*columns.split()))

    return run_job


def test_arrival_delays(result):
    arrivals = [datetime(2024, 1, 1, 0, 0, second, 999_999) for second in (1, 1, 5, 9)]
    traces = rows("received_at", *zip([*arrivals, None]), finaltimestamp=START)
    traces += rows(
        "finaltimestamp", (FEB * 1000 + 1,), (0,), received_at=datetime(2024, 2, 1)
    )
    expected = [
        (date(2024, 1, 1), 4, 1, 9, 9, 9),
        (date(2024, 2, 1), 1, -1, -1, -1, -1),
    ]
    assert result(audits.trace_arrival_delays, job_trace=traces) == to_multiset(
        expected
    )


def test_trace_corrections(result):
    traces = rows(
        "trace_id folder cpu_time",
        (1, "a", NAN),
        (1, "b", NAN),
        (2, "a", 1.0),
        (2, "a", None),
        (2, "b", 1.0),
    )
    traces += rows(
        "trace_id site status",
        (3, "A", "DONE"),
        (3, "a", None),
        (4, "", "DONE"),
        (4, None, "KILLED"),
    )
    assert result(audits.trace_corrections, job_trace=traces) == to_multiset(
        [("cpu_time", 1, 3), ("site,status", 2, 4)]
    )


def test_repair_trace_epochs(result):
    traces = rows(
        "finaltimestamp",
        (FEB,),
        (FEB,),
        (FEB * 10**6 - 1,),
        (START,),
        (946_684_799,),
        (None,),
    )
    expected = [(FEB * 1000, 2024, 2)] * 2 + [
        (FEB * 1000 - 1, 2024, 1),
        (START, 2024, 1),
        (946_684_799, 1970, 1),
    ]
    actual = result(
        corrections.repair_trace_epochs, "finaltimestamp year month", job_trace=traces
    )
    assert actual == to_multiset([*expected, (None, None, None)])


def test_lost_core_time(result):
    attempts = (
        (1, "KILLED", 2),
        (1, "KILLED", 2),
        (2, "DONE", 5),
        (3, None, 1),
        (4, "KILLED", 0),
    )
    traces = rows(
        "trace_id status cores",
        *attempts,
        site="A",
        wall_time=10,
        finaltimestamp=FEB * 1000 - 1,
    )
    traces += rows(
        "site",
        ("A",),
        (None,),
        trace_id=5,
        status="DONE",
        cores=1,
        wall_time=1,
        finaltimestamp=FEB * 1000,
    )
    assert result(usage.lost_core_time, job_trace=traces) == to_multiset(
        [("A", 2024, 1, 1, 20, 0.25), ("A", 2024, 2, 0, 0, 0)]
    )


def test_epoch_units(result):
    max_epoch_s = 4_102_444_799
    traces = rows(
        "finaltimestamp",
        (START,),
        (START,),
        (max_epoch_s * 1000 + 999,),
        (max_epoch_s * 1000 + 1000,),
        (0,),
        (None,),
    )
    jobs = rows("job_submit_timestamp folder", (max_epoch_s, "a"), (JAN * 10**6, "b"))
    assert result(
        audits.epoch_unit_audit, job_trace=traces, job_info=jobs
    ) == to_multiset(
        [
            ("trace", "a", "milliseconds", True, 3, START, max_epoch_s * 1000 + 999),
            ("trace", "a", "other", False, 2, 0, max_epoch_s * 1000 + 1000),
            ("trace", "a", "missing", False, 1, None, None),
            ("job_info", "a", "seconds", True, 1, max_epoch_s, max_epoch_s),
            ("job_info", "b", "microseconds", False, 1, JAN * 10**6, JAN * 10**6),
        ]
    )


def test_folder_overlap_counts_shared_records_and_rejects_null_folders(result):
    traces = rows(
        "folder trace_id site",
        ("a", 1, None),
        ("a", 1, None),
        ("b", 1, None),
        ("a", 2, "X"),
        ("b", 2, "x"),
    )
    traces += rows("folder trace_id", ("C", 3))
    expected = [
        ("trace", "a", "b", 2, 1),
        ("trace", "C", "a", 0, 0),
        ("trace", "C", "b", 0, 0),
    ]
    assert result(
        audits.folder_overlap, job_trace=traces, job_info=[], mon_jdls_parsed=[]
    ) == to_multiset(expected)
    with pytest.raises(SourceError, match="not a lake"):
        result(audits.folder_overlap, job_trace=rows("folder", (None,)))


def test_dataset_coverage(result):
    job_ids_by_table = {
        "job_trace": [1, 1, 2, 3, None],
        "job_info": [1, 4, 4],
        "mon_jdls_parsed": [1, 4],
    }
    actual = result(
        audits.dataset_coverage,
        **{name: rows("job_id", *zip(ids)) for name, ids in job_ids_by_table.items()},
    )
    assert actual == to_multiset(
        [(True, True, True, 1), (True, False, False, 2), (False, True, True, 1)]
    )


def test_latest_traces(result):
    traces = rows(
        "trace_id site",
        (2, None),
        (2, "B"),
        (2, "a"),
        (3, "A"),
        finaltimestamp=FEB * 1000 - 1,
    )
    traces += rows("finaltimestamp", *[(START,)] * 9, (2**63 - 1,), trace_id=1)
    latest_traces = [(3, "A"), (2, "a"), (2, "B"), (2, None)]
    expected = [(*row, "2024-01-31 23:59:59") for row in latest_traces] + [
        (1, None, "2024-01-01 00:00:00")
    ] * 6
    actual = result(
        inspection.latest_traces_preview,
        "position trace_id site final_time",
        job_trace=traces,
    )
    assert actual == to_multiset(
        (position, *row) for position, row in enumerate(expected, 1)
    )


def test_current_job_records(result):
    versions = (
        (1, 9, "a", 1.0),
        (1, 8, "b", 2.0),
        (1, None, "c", 3.0),
        (2, 5, "a", 9.0),
        (2, 5, "b", None),
    )
    jobs = rows(
        "job_id last_update_timestamp folder cost",
        *versions,
        *[(3, 1, "a", NAN)] * 2,
        (3, 1, "a", 1e300),
    )
    actual = result(processed.current_job_records, "job_id cost records", job_info=jobs)
    assert actual == to_multiset([(1, 1.0, 3), (2, None, 2), (3, NAN, 3)])


def test_job_overview(result):
    attempts = (
        (1, "A", "DONE", 5),
        (1, "A", "done", 7),
        (2, "a", None, None),
        (3, None, "DONE", -1),
    )
    actual = result(
        processed.job_overview_table,
        job_trace=rows("trace_id site status max_rss_mb", *attempts * 2, job_id=1)
        + rows("trace_id", (9,)),
        job_info=rows(
            "job_id owner_id job_submit_timestamp", (1, 8, 1), (1, 7, 2), (2, None, 3)
        ),
        mon_jdls_parsed=rows(
            "job_id executable requirements", (3, "a", {"memory_mb": 4}), (3, "B", None)
        ),
    )
    empty_trace_metrics = 0, 0, 0, None
    assert actual == to_multiset(
        [
            (1, 7, 1, None, None, 3, 1, 2, 7),
            (2, None, 3, None, None, *empty_trace_metrics),
            (3, None, None, "B", 4, *empty_trace_metrics),
        ]
    )


def test_description_attributes(result):
    jdl = ' Name = "a=b" ;\r\nNAME="a=b";\nempty=;\nquote = ";\n1st = x;\nopen = x\n# c = d;\nA_1\t= " É; ";'
    actual = result(
        processed.description_attributes,
        mon_jdls_parsed=rows("job_id jdl", (1, jdl), (1, jdl), (2, None)),
    )
    assert actual == to_multiset(
        [(1, "name", "a=b"), (1, "empty", ""), (1, "quote", '"'), (1, "a_1", " É; ")]
    )


def test_compaction_backlog_and_missing_files(result):
    active_files = (
        ("s3://b/d/a%20+", "t", 1),
        ("s3a://b/d/a +", "t", 2**29),
        ("s3://b/d/5%", "t", 1),
        ("s3://b/d/z", "t", 0),
    )
    files = rows(
        "file_uri table_name size_bytes",
        *active_files,
        ("s3://top", "t", 0),
        ("s3://b/d/5%", "u", 2**31),
    )
    files += rows(
        "file_uri",
        ("s3://b/d/gone",),
        table_name="t",
        size_bytes=1,
        removed_at=datetime(2024, 1, 1),
    )
    expected_backlog = [
        ("t", "b/d", 3, 2**29 + 1, 2, 1),
        ("t", "", 1, 0, 1, 0),
        ("u", "b/d", 1, 2**31, 4, 0),
    ]
    assert result(maintenance.compaction_backlog, table_files=files) == to_multiset(
        expected_backlog
    )
    listing = rows(
        "object_path size_bytes",
        ("b/d/a +", 2**29),
        ("b/d/5%", 1),
        ("b/d/z", 0),
        ("Top", 0),
    )
    expected_missing = [
        ("t", "top", "absent", 0, None),
        ("u", "b/d/5%", "wrong_size", 2**31, 1),
    ]
    assert result(
        maintenance.missing_table_files, store_listing=listing
    ) == to_multiset(expected_missing)


def test_job_version_diff(result):
    before_cutoff = datetime(2024, 9, 1)
    cutoff = datetime(2024, 10, 1)
    after_cutoff = datetime(2025, 1, 1)
    history = [
        *[(1, "insert", cutoff, "NEW", 1.0), (1, "delete", after_cutoff, None, None)],
        *[(2, "insert", before_cutoff, "OLD", 1.0), (2, "delete", cutoff, None, None)],
        *[(3, "insert", before_cutoff, "OLD", NAN), (3, "update", cutoff, "OLD", NAN)],
        *[(4, "insert", before_cutoff, "OLD", None), (4, "update", cutoff, "old", 1.0)],
        *[(5, "update", cutoff, "NEW", 1.0), (5, "update", before_cutoff, "OLD", 1.0)],
    ]
    changes = rows(
        "change_id job_id op changed_at status cost",
        *((n, *change) for n, change in enumerate(history)),
    )
    expected = [
        (1, "added", None, None, "NEW"),
        (2, "removed", None, "OLD", None),
        (4, "changed", "status,cost", "OLD", "old"),
    ]
    assert result(change_feed.job_version_diff, job_changes=changes * 2) == to_multiset(
        expected
    )


def test_cpu_efficiency(result):
    cpu_times = (
        ("A", 5.0),
        ("A", 5.0),
        ("A", NAN),
        ("A", -1.0),
        ("a", 30.0),
        (None, 0.0),
    )
    traces = rows("site cpu_time", *cpu_times, cores=2, wall_time=5)
    site_regions = rows("site grid_region", ("A", "north"))
    assert result(
        usage.cpu_efficiency_rollup, job_trace=traces, grid_sites=site_regions
    ) == to_multiset(
        [
            ("site", "north", "A", 2, 10, 20, 0.5),
            ("site", None, "a", 1, 30, 10, 3),
            ("site", None, None, 1, 0, 10, 0),
            ("region", "north", None, 2, 10, 20, 0.5),
            ("region", None, None, 2, 30, 20, 1.5),
            ("total", None, None, 4, 40, 40, 1),
        ]
    )


def test_returns_grand_totals_for_empty_input(result):
    actual = result(
        usage.cpu_efficiency_rollup,
        "grain row_count efficiency",
        job_trace=[],
        grid_sites=[],
    )
    assert actual == to_multiset([("total", 0, None)])
    assert result(estimates.approx_distinct_jobs) == to_multiset(
        [(None, None, 0, 0, 0)]
    )


def test_top_owners(result):
    # Eleven owners tie, and the twelfth has two jobs. Job 99 has no owner.
    jobs = rows(
        "job_id owner_id",
        *((n, n) for n in range(1, 13)),
        (13, 12),
        (13, 50),
        (99, None),
    )
    traces = rows(
        "trace_id job_id",
        *((n, n) for n in (*range(1, 14), 1, 99)),
        cores=2,
        wall_time=3,
        finaltimestamp=START,
    )
    expected = [(2024, 1, 1, 12, 2, 12, 2 / 13)] + [
        (2024, 1, n + 1, n, 1, 6, 1 / 13) for n in range(1, 10)
    ]
    assert result(
        usage.top_owners_by_month, job_trace=traces, job_info=jobs
    ) == to_multiset(expected)


def test_resource_request_fit(result):
    resource_requests = (
        (1, "b", 50, 10),
        (1, "a", 100, 5),
        (2, "a", 100, 10),
        (3, None, 10, 10),
        (4, "a", 0, 10),
    )
    job_descriptions = rows(
        "job_id executable requirements",
        *((j, e, {"memory_mb": m, "ttl_s": t}) for j, e, m, t in resource_requests),
    )
    traces = rows(
        "job_id max_rss_mb wall_time",
        (1, 100, 1),
        (1, 1, 20),
        (2, 200, 10),
        (3, 5, 5),
        (4, 1, 1),
    )
    actual = result(
        usage.resource_request_fit,
        job_trace=traces * 2,
        mon_jdls_parsed=job_descriptions,
    )
    assert actual == to_multiset([("a", 2, 1, 1, 1.5, 1.5), (None, 1, 0, 0, 0.5, 0.5)])


def test_queue_waits(result):
    jobs = rows("job_id", *zip(range(13)), job_submit_timestamp=JAN)
    jobs += rows("job_id job_submit_timestamp", (1, 0), (2, FEB))
    starts = [(job_id, "A", START + job_id) for job_id in range(10)]
    starts += [
        (1, None, START + 1),
        (2, "a", START + 2),
        (3, "B", START + 9),
        (10, "A", START - 1),
        (11, None, START + 7),
    ]
    actual = result(
        reliability.queue_wait_percentiles,
        job_info=jobs,
        job_trace=rows("job_id site startedtimestamp", *starts),
    )
    assert actual == to_multiset([("A", 10, 4, 8, 9, 9), (None, 1, 7, 7, 7, 7)])


def test_retry_transitions(result):
    attempts = [
        (1, 2, "KILLED", "A", 0),
        (1, 1, "KILLED", "A", 0),
        (1, 3, "DONE", "A", 1),
        (1, 3, "KILLED", "A", 5),
    ]
    attempts += [(1, 4, None, "A", 6), (1, 5, "DONE", "a", 9), (2, 6, "DONE", "A", 0)]
    traces = rows(
        "job_id trace_id status site finaltimestamp",
        *((*row[:4], START + row[4]) for row in attempts),
    )
    expected = [
        ("KILLED", "KILLED", True, 2, 1, 2.5),
        ("KILLED", "DONE", False, 1, 1, 4),
    ]
    assert result(reliability.retry_transitions, job_trace=traces) == to_multiset(
        expected
    )


def test_error_signatures_and_non_string_json_fields(result):
    props_json = [
        r'{"error":"disk 12 of 3\nmore"}',
        r'{"\u0065rror":"disk 7 of 99"}',
        '{"error":"Disk"}',
        '{"error":"cut"',
    ]
    props_json += ['{"error":1e400,"queue":1e400}', '{"error":["x"],"queue":"1"}']
    traces = rows(
        "trace_id site props",
        *zip(range(6), ["b", "B", None, "A", "A", "A"], props_json),
        job_id=1,
    )
    expected = [("disk # of #", 2, 1, 2, "B"), ("Disk", 1, 1, 0, None)]
    assert result(reliability.error_signatures, job_trace=traces * 2) == to_multiset(
        expected
    )
    assert result(processed.flatten_trace_props, "queue_name") == {
        (None,): 10,
        ("1",): 2,
    }


def test_package_failure_rates(result):
    job_descriptions = rows(
        "job_id packages",
        (1, ["a::1::x", "a::1::x", None]),
        (1, ["a::1::x", "a::"]),
        (2, ["a::1::x", "a"]),
    )
    traces = rows(
        "trace_id status",
        (1, "DONE"),
        (1, "KILLED"),
        (2, None),
        (3, "DONE"),
        (4, "DONE"),
        job_id=1,
    )
    expected = [
        ("a", "1::x", 2, 4, 1, 0.25),
        ("a", "", 1, 4, 1, 0.25),
        ("a", None, 1, 0, 0, None),
    ]
    assert result(
        reliability.package_failure_rates,
        job_trace=traces,
        mon_jdls_parsed=job_descriptions,
    ) == to_multiset(expected)


def test_site_availability(result):
    probes = (
        (hours * HOUR + FEB * 1000, status)
        for hours, status in [(-6, "DONE"), (-4, "DONE"), (-4, "KILLED")]
    )
    outages = (datetime(2024, 1, 31, 22), None), (
        datetime(2024, 1, 31, 21),
        datetime(2024, 1, 31, 23),
    )
    actual = result(
        sites.site_availability,
        job_trace=rows("finaltimestamp status", *probes, site="A", job_id=1),
        mon_jdls_parsed=rows("job_id executable", (1, sites.PROBE_EXECUTABLE)),
        site_downtimes=rows("starts_at ends_at", *outages, site="A"),
    )
    assert actual == to_multiset(
        [
            ("A", 2024, 1, 2 * HOUR, 4 * HOUR, 3 * HOUR, 1 / 3, 2 / 3),
            ("A", 2024, 2, 0, 20 * HOUR, 20 * HOUR, 0, None),
        ]
    )


def test_cache_sizing(result):
    starts = (
        (1, 1, START),
        (1, 1, START),
        (2, 1, START),
        (3, 1, START + DAY),
        (4, 2, START + 2 * DAY),
    )
    traces = rows("trace_id job_id startedtimestamp", *starts, site="A")
    job_descriptions = rows("job_id input_files", (1, ["x", "x", None]), (2, ["y"]))
    actual = result(
        sites.site_cache_sizing, job_trace=traces, mon_jdls_parsed=job_descriptions
    )
    assert actual == to_multiset(
        [("A", 1, 4, 1, 0.25, 1), ("A", 7, 4, 2, 0.5, 2), ("A", 30, 4, 2, 0.5, 2)]
    )


def test_slow_hosts(result):
    runs = [("", 100)] * 21 + [("slow", 125)] * 20 + [("rare", 400)]
    traces = rows(
        "trace_id host wall_time",
        *((n, *run) for n, run in enumerate(runs)),
        job_id=1,
        site="A",
        status="DONE",
    )
    actual = result(
        sites.slow_hosts,
        job_trace=traces + traces[-5:],
        mon_jdls_parsed=rows("job_id executable", (1, "a")),
    )
    assert actual == to_multiset(
        [
            ("A", "", 21, 1, False),
            ("A", "slow", 20, 1.25, True),
            ("A", "rare", 1, 4, False),
        ]
    )
