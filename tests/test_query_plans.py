"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from gridtarn.plans import audits, change_feed, maintenance, processed
from gridtarn.reports import estimates, reliability, usage
from tests.support import get_query_plan

# Jobs that build a single lazy plan, mapped to their maximum shuffle count with broadcast joins disabled.
EXPECTED_SHUFFLES = {
    audits.dataset_coverage: 2,
    audits.epoch_unit_audit: 2,
    change_feed.job_version_diff: 1,
    estimates.approx_wall_time_quantiles: 1,
    maintenance.compaction_backlog: 2,
    maintenance.stale_files: 2,
    processed.description_attributes: 1,
    reliability.package_failure_rates: 5,
    reliability.site_failure_trend: 2,
    usage.cpu_efficiency_rollup: 3,
    usage.resource_request_fit: 3,
    usage.site_daily_core_time: 3,
    usage.site_peak_cores: 4,
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", EXPECTED_SHUFFLES, ids=lambda job: job.__name__)
def test_job_runs_in_jvm_within_shuffle_limit(spark, sample_extract, job):
    plan = get_query_plan(job(spark, sample_extract))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= EXPECTED_SHUFFLES[job]
    assert "props" not in plan


def test_time_filters_are_pushed_down_to_scan(spark, sample_extract):
    plan = get_query_plan(reliability.site_failure_trend(spark, sample_extract))
    assert "GreaterThanOrEqual(finaltimestamp,946684800000)" in plan


def test_unused_struct_fields_are_pruned(spark, sample_extract):
    assert "requirements:struct<memory_mb:int,ttl_s:int>" in get_query_plan(
        usage.resource_request_fit(spark, sample_extract)
    )


@pytest.mark.usefixtures("as_if_large")
def test_status_periods_uses_single_scan(spark, sample_extract):
    plan = get_query_plan(change_feed.status_periods(spark, sample_extract))
    assert [
        len(re.findall(rf"\(\d+\) {node}", plan))
        for node in ("Scan", "Exchange", r"\w*Join")
    ] == [1, 3, 0]
