"""Evaluate the models on held-out jobs and days."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtarn.errors import LakeError
from gridtarn.lake import Lake
from gridtarn.models.forecast import daily_attempts, forecast_site_load
from gridtarn.models.outages import detect_site_outages
from gridtarn.models.predictions import predict_job_failure, predict_wall_time
from gridtarn.models.profiles import cluster_resource_profiles
from gridtarn.sources.inputs import read_descriptions, read_jobs, read_traces
from tests.support import (
    JAN,
    assert_tables_equal,
    to_multiset,
    frame,
    run_duckdb,
    write_parquet_file,
)

JOB_OUTCOMES_SQL = """
    SELECT job_id, submitted >= epoch(TIMESTAMP '2024-12-01') AS is_later, had_failure, actual_seconds
    FROM (
        SELECT job_id, min(job_submit_timestamp) AS submitted
        FROM job_info
        WHERE job_submit_timestamp BETWEEN 946684800 AND 4102444799 AND job_id IN (SELECT job_id FROM mon_jdls_parsed)
        GROUP BY job_id
    )
    LEFT JOIN (
        SELECT job_id, bool_or(status <> 'DONE') AS had_failure,
               max(wall_time) FILTER (status = 'DONE' AND wall_time > 0) AS actual_seconds
        FROM job_trace
        GROUP BY job_id
    ) USING (job_id)
"""

RESOURCE_USE_SQL = """
    SELECT trace_id, ln(max(wall_time)) AS log_wall, ln(max(max_rss_mb)) AS log_memory,
           least(max(cpu_time) / max(cores) / max(wall_time), 1) AS efficiency
    FROM job_trace
    WHERE status = 'DONE' AND cores > 0 AND wall_time > 0 AND max_rss_mb > 0 AND isfinite(cpu_time) AND cpu_time >= 0
    GROUP BY trace_id
"""


def query_holdout_outcomes(extract, label_col):
    return run_duckdb(
        extract, f"SELECT job_id, {label_col} FROM ({JOB_OUTCOMES_SQL}) WHERE is_later"
    )


def quality(lake, model_name):
    return dict(lake.table("models", f"{model_name}_quality").read().collect())


def test_failure_risk_ranks_holdout_failures_higher(spark, sample_extract):
    lake = Lake.scratch(spark)
    scored = predict_job_failure(spark, sample_extract, lake).toArrow()
    assert_tables_equal(
        scored.drop_columns("risk"),
        query_holdout_outcomes(sample_extract, "had_failure"),
    )

    labeled = scored.drop_null().to_pandas()
    n_pos = labeled.had_failure.sum()
    n_neg = (~labeled.had_failure).sum()
    auc = (labeled.risk.rank()[labeled.had_failure].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.6
    metrics = quality(lake, "job_failure")
    assert metrics.pop("iterations") > 2
    assert metrics == {"area_under_roc": pytest.approx(auc, abs=0.005), "converged": 1}
    predict_job_failure(spark, sample_extract, lake, max_iterations=2)
    assert (
        quality(lake, "job_failure").items()
        >= {"iterations": 2, "converged": 0}.items()
    )


def test_wall_time_model_beats_median_baseline(spark, sample_extract):
    lake = Lake.scratch(spark)
    scored = predict_wall_time(spark, sample_extract, lake).toArrow()
    assert_tables_equal(
        scored.drop_columns("predicted_seconds"),
        query_holdout_outcomes(sample_extract, "actual_seconds"),
    )

    labeled = scored.drop_null().to_pandas()
    median = run_duckdb(
        sample_extract,
        f"SELECT median(actual_seconds) FROM ({JOB_OUTCOMES_SQL}) WHERE NOT is_later",
    )
    mean_log_error = (
        np.log(labeled.predicted_seconds / labeled.actual_seconds).abs().mean()
    )
    assert (
        mean_log_error
        <= 0.5 * np.log(median[0][0].as_py() / labeled.actual_seconds).abs().mean()
    )
    assert quality(lake, "wall_time")["mean_log_error"] == pytest.approx(mean_log_error)


@pytest.mark.parametrize(
    ("predict", "outcome", "lowest", "highest"),
    [
        (predict_job_failure, "had_failure", 0, 1),
        (predict_wall_time, "actual_seconds", 1, 2**31),
    ],
)
def test_edge_case_jobs_are_scored_without_label_leakage(
    spark, odd_extract, tmp_path, predict, outcome, lowest, highest
):
    scored = predict(spark, odd_extract).toArrow()
    assert_tables_equal(
        scored.select(["job_id", outcome]), query_holdout_outcomes(odd_extract, outcome)
    )
    assert all(lowest <= score <= highest for score in scored[2].to_pylist())

    is_scored = F.col("job_id").isin(scored["job_id"].to_pylist())
    write_parquet_file(
        read_traces(spark, odd_extract).where(~is_scored),
        tmp_path / "job_trace.parquet",
    )
    at_submission_df = read_jobs(spark, odd_extract).drop(
        "status", "cost", "last_update_timestamp"
    )
    write_parquet_file(at_submission_df, tmp_path / "job_info.parquet")
    write_parquet_file(
        read_descriptions(spark, odd_extract), tmp_path / "mon_jdls_parsed.parquet"
    )
    unlabeled_scores = {
        job_id: score for job_id, _, score in to_multiset(predict(spark, str(tmp_path)))
    }
    assert unlabeled_scores == pytest.approx(
        {job_id: score for job_id, _, score in to_multiset(scored)}
    )


def test_rejects_empty_training_set(spark, odd_extract):
    with pytest.raises(LakeError, match="to learn from"):
        predict_job_failure(spark, odd_extract, cutoff=datetime(2001, 1, 1, tzinfo=UTC))


def test_resource_profiles_have_low_within_cluster_variance(spark, sample_extract):
    attempts = cluster_resource_profiles(spark, sample_extract).toArrow().to_pandas()
    features = attempts[["log_wall", "log_memory", "efficiency"]]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(attempts.profile).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.3 * (scaled**2).to_numpy().sum()
    assert set(attempts.profile) == set(range(6))


def test_resource_profiles_cover_successful_attempts(spark, odd_extract):
    df = cluster_resource_profiles(spark, odd_extract)
    assert_tables_equal(
        df.drop("profile").toArrow(), run_duckdb(odd_extract, RESOURCE_USE_SQL)
    )
    assert (
        df.drop("trace_id").distinct().count()
        == df.drop("trace_id", "profile").distinct().count()
    )


@pytest.mark.parametrize(
    "last_day", [date(2024, 5, 31), date(2024, 11, 30), date(2025, 1, 15)]
)
def test_forecast_beats_seasonal_naive_baseline(spark, sample_extract, last_day):
    actuals = {
        (row.site, row.day): row.attempts
        for row in daily_attempts(read_traces(spark, sample_extract)).collect()
    }
    forecast = forecast_site_load(spark, sample_extract, last_day=last_day).collect()
    errors, naive_errors, in_interval = [], [], []
    for row in forecast:
        actual = actuals.get((row.site, row.day), 0)
        same_weekday = last_day - timedelta(days=(last_day - row.day).days % 7)
        errors.append(row.expected_attempts - actual)
        naive_errors.append(actuals.get((row.site, same_weekday), 0) - actual)
        in_interval.append(row.low_attempts <= actual <= row.high_attempts)
    assert np.square(errors).mean() < np.square(naive_errors).mean()
    assert np.mean(in_interval) >= 0.75


def test_forecast_reproduces_weekly_seasonality(spark, tmp_path):
    received_at = datetime(2024, 6, 1)
    weekly_pattern = [700] * 5 + [70] * 2
    end_times_ms = [
        (JAN + day * 86_400) * 1000
        for day in range(28)
        for _ in range(weekly_pattern[day % 7])
    ]
    traces = [
        (trace_id, " alfa", end_ms, received_at)
        for trace_id, end_ms in enumerate(end_times_ms)
    ]
    traces += [
        (-1, "ALFA", 4_000_000_000_000, received_at),
        (-2, "ALFA", 1_780_000_000_000, datetime(2026, 7, 1)),
    ]
    traces.append((-3, "ALFA", (JAN + 29 * 86_400) * 1000, received_at))
    schema = (
        "trace_id bigint, site string, finaltimestamp bigint, received_at timestamp_ntz"
    )
    write_parquet_file(frame(spark, schema, traces * 2), tmp_path / "job_trace.parquet")
    sites = [("ALFA", "north", 0), ("IDLE", "north", 1)]
    write_parquet_file(
        frame(spark, "site string, grid_region string, tier int", sites),
        tmp_path / "grid_sites.parquet",
    )

    forecast = forecast_site_load(spark, str(tmp_path)).orderBy("site", "day").collect()
    assert [row.day for row in forecast] == [
        date(2024, 1, 29) + timedelta(days=day) for day in range(28)
    ] * 2
    assert [row.expected_attempts for row in forecast] == pytest.approx(
        weekly_pattern * 4 + [0] * 28, rel=0.01
    )


def test_forecast_uses_history_older_than_one_year(spark, tmp_path):
    # Seventy weeks of 20 attempts per day, with Monday spikes in the first ten weeks only.
    days = [
        day
        for day in range(490)
        for _ in range(400 if day < 70 and day % 7 == 0 else 20)
    ]
    traces = [
        (trace_id, "ALFA", (JAN + day * 86_400) * 1000, None)
        for trace_id, day in enumerate(days)
    ]
    schema = (
        "trace_id bigint, site string, finaltimestamp bigint, received_at timestamp_ntz"
    )
    write_parquet_file(frame(spark, schema, traces), tmp_path / "job_trace.parquet")
    write_parquet_file(
        frame(spark, "site string, grid_region string, tier int", []),
        tmp_path / "grid_sites.parquet",
    )
    forecast = {
        row.day.weekday(): row.expected_attempts
        for row in forecast_site_load(spark, str(tmp_path)).collect()
    }
    assert forecast[0] > 3 * forecast[1]


def test_outages_are_detected_without_label_leakage(spark, tmp_path):
    first_hour = datetime(2024, 1, 1)
    cutoff = datetime(2024, 1, 21)
    # A 10-hour run of failures starts every 100 hours. The last outage is open-ended.
    statuses = enumerate("KILLED" if hour % 100 < 10 else "DONE" for hour in range(905))
    traces = [
        (hour, site, status, (JAN + hour * 3_600) * 1000)
        for hour, status in statuses
        for site in "AX"
    ]
    starts = [first_hour + timedelta(hours=hour) for hour in range(0, 1000, 100)]
    outages = [("A", start, start + timedelta(hours=10)) for start in starts[:-1]] + [
        ("A", starts[-1], None)
    ]
    trace_schema = (
        "trace_id bigint, site string, status string, startedtimestamp bigint"
    )
    write_parquet_file(
        frame(spark, trace_schema, traces * 2), tmp_path / "job_trace.parquet"
    )
    write_parquet_file(
        frame(spark, "site string", [("A",)]), tmp_path / "grid_sites.parquet"
    )

    def run_detection(announced_outages, lake):
        downtime_schema = "site string, starts_at timestamp_ntz, ends_at timestamp_ntz"
        write_parquet_file(
            frame(spark, downtime_schema, announced_outages),
            tmp_path / "site_downtimes.parquet",
        )
        return (
            detect_site_outages(spark, str(tmp_path), lake, cutoff)
            .orderBy("hour_start")
            .collect()
        )

    lake = Lake.scratch(spark)
    scored = run_detection(outages, lake)
    expected = [
        ("A", first_hour + timedelta(hours=n), 1, None if n >= 900 else n % 100 < 10)
        for n in range(480, 905)
    ]
    assert [row[:4] for row in scored] == expected
    assert all(
        (row.outage_score > 0.5) == (row.announced is not False) for row in scored
    )
    assert quality(lake, "site_outages")["area_under_roc"] == pytest.approx(1)
    scored_unlabeled = run_detection(outages[:5], None)
    assert [row.outage_score for row in scored_unlabeled] == pytest.approx(
        [row.outage_score for row in scored]
    )
