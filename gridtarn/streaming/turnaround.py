"""Match submissions to successes to find which jobs finished within 24 hours and which are overdue.

A stream-stream join would need a watermark to evict state, and would pair every submission of a job with
every one of its successes in a single task. Instead, both streams are aggregated to one event per job and
second and stored in a state table. Each batch then recomputes only the affected ``(job_id, day)`` buckets. A
bucket holds one day of submissions and two days of successes: at most 172,800 events, even for the probe job.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtarn.datasets import JOB_INFO, TRACE
from gridtarn.functions.attempts import succeeded
from gridtarn.functions.columns import truncating_div
from gridtarn.functions.epochs import (
    DAY_MS,
    DAY_SECONDS,
    MONTH_KEYS,
    PLAUSIBLE_FROM,
    PLAUSIBLE_UNTIL,
    MonthPartitioning,
    is_plausible,
)
from gridtarn.operators.row_changes import upsert
from gridtarn.operators.union import union_by_name
from gridtarn.sources.scratch import snapshot
from gridtarn.sources.tables import Table
from gridtarn.streaming.arrivals import (
    StreamRun,
    month_partition_filter,
    collect_months,
)

_BUCKET_KEYS = ["job_id", "day"]


def track_turnaround(
    job_inbox: str, trace_inbox: str, table: Table, state_table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert into ``table`` the time from each submission to its first success within 24 hours.

    Submissions and successes may arrive in either order; ``state_table`` stores the events seen so far.
    A submission is marked overdue until a matching success arrives.
    """
    spark = table.spark
    jobs = run.read(spark, job_inbox, JOB_INFO.columns)
    traces = run.read(spark, trace_inbox, TRACE.columns)
    events = union_by_name(
        [_extract_submission_events(jobs), _extract_success_events(traces)]
    )
    state_table.create_if_missing(events, MonthPartitioning("second", "s"))
    table.create_if_missing(
        _compute_turnarounds(_assign_day_buckets(state_table.read())), JOB_INFO.months
    )

    def update_turnarounds(batch_df: DataFrame, change_id: str) -> None:
        month_aggs = {
            f"months_{n}": collect_months(F.col("second") + (n - 1) * DAY_SECONDS, "s")
            for n in range(3)
        }
        with snapshot(
            _aggregate_per_second(batch_df, "job_id"), spark, **month_aggs
        ) as incoming:
            state_table.append(incoming.frame, change_id=change_id)
            partition_filter = month_partition_filter(*incoming.metrics.values())
            buckets = _assign_day_buckets(
                state_table.read().filter(partition_filter)
            ).join(_assign_day_buckets(incoming.frame), _BUCKET_KEYS, "left_semi")
            upsert(
                table,
                _compute_turnarounds(buckets),
                ["job_submit_timestamp", "job_id"],
                within=partition_filter,
                check_keys=False,
            )

    return run.start(events, update_turnarounds)


def read_turnarounds(table: Table) -> DataFrame:
    """Read the per-submission results written so far by ``track_turnaround``."""
    return table.read().drop(*MONTH_KEYS)


def _extract_submission_events(jobs: DataFrame) -> DataFrame:
    valid_jobs = jobs.filter(is_plausible("job_submit_timestamp", "s"))
    return valid_jobs.select(
        "job_id",
        F.col("job_submit_timestamp").alias("second"),
        F.lit(True).alias("submitted"),
    )


def _extract_success_events(traces: DataFrame) -> DataFrame:
    end_ms = F.col("finaltimestamp")
    can_match = F.col("job_id").isNotNull() & end_ms.between(
        PLAUSIBLE_FROM * 1_000, PLAUSIBLE_UNTIL * 1_000 + DAY_MS
    )
    second = truncating_div(end_ms, 1_000).alias("second")
    return traces.filter(succeeded() & can_match).select(
        "job_id", second, end_ms.alias("success_ms")
    )


def _aggregate_per_second(events: DataFrame, *keys: str) -> DataFrame:
    """Aggregate events to one row per key and second.

    Submission times have second precision, so only the earliest success in each second can be a first match.
    """
    return events.groupBy(*keys, "second").agg(
        F.bool_or("submitted").alias("submitted"),
        F.min("success_ms").alias("success_ms"),
    )


def _assign_day_buckets(events: DataFrame) -> DataFrame:
    """Assign each event to its day's bucket, and replicate successes into the previous day's bucket."""
    day = truncating_div("second", DAY_SECONDS)
    return events.withColumn(
        "day",
        F.explode(F.sequence(day - F.col("success_ms").isNotNull().cast("int"), day)),
    )


def _compute_turnarounds(bucketed_events: DataFrame) -> DataFrame:
    descending_window = Window.partitionBy(_BUCKET_KEYS).orderBy(F.desc("second"))
    elapsed_ms = F.min("success_ms").over(descending_window) - F.col("second") * 1_000
    return (
        _aggregate_per_second(bucketed_events, *_BUCKET_KEYS)
        .withColumn("turnaround_ms", F.when(elapsed_ms <= DAY_MS, elapsed_ms))
        .filter(
            F.col("submitted") & (truncating_div("second", DAY_SECONDS) == F.col("day"))
        )
        .select(
            "job_id",
            F.col("second").alias("job_submit_timestamp"),
            "turnaround_ms",
            F.col("turnaround_ms").isNull().alias("overdue"),
        )
    )
