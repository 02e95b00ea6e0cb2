"""Streaming queries over job records. Results are independent of arrival order, batch size and restarts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtarn.datasets import JOB_CHANGE_COLUMNS, JOB_INFO
from gridtarn.functions.columns import truncating_div
from gridtarn.functions.epochs import MONTH_KEYS, MonthPartitioning, is_plausible
from gridtarn.operators.row_changes import key_range_aggregates, replace_by_keys
from gridtarn.plans.change_feed import get_latest_changes, extract_job_records
from gridtarn.sources.scratch import snapshot
from gridtarn.sources.tables import Table
from gridtarn.streaming.arrivals import (
    StreamRun,
    month_partition_filter,
    collect_months,
)

BURST_GAP_SECONDS = 1_800


def apply_job_changes(inbox: str, table: Table, run: StreamRun) -> StreamingQuery:
    """Apply out-of-order CDC inserts, updates and deletes to the job table.

    The state holds each job's latest change, including deletes, so stale or duplicate changes have no effect.
    Each batch replaces all rows of the affected jobs across all partitions, which makes it idempotent. Files
    are sorted by ``job_id``, so the lookup skips files outside the batch's key range.
    """
    changes = run.read(run.with_state_on_disk(table.spark), inbox, JOB_CHANGE_COLUMNS)
    table.create_if_missing(extract_job_records(changes), JOB_INFO.months)

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        with snapshot(
            batch_df, table.spark, **key_range_aggregates(batch_df, ["job_id"])
        ) as latest:
            replace_by_keys(
                table,
                latest.select("job_id"),
                extract_job_records(latest.frame),
                in_key_order=True,
            )

    return run.start(get_latest_changes(changes), merge_batch, "update")


def track_owner_bursts(
    inbox: str, table: Table, run: StreamRun, gap: int = BURST_GAP_SECONDS
) -> StreamingQuery:
    """Sessionize each owner's submissions into bursts, split by more than ``gap`` seconds of inactivity.

    Each batch is pre-aggregated into ``gap``-second buckets, which cannot contain a burst boundary. The buckets
    are then merged with stored bursts within ``gap`` of them, so late data may join two bursts. This limits a
    window partition to two rows per bucket in the batch's time range, however many jobs the owner submits.
    """
    submissions = (
        run.read(table.spark, inbox, JOB_INFO.columns)
        .filter(
            F.col("owner_id").isNotNull() & is_plausible("job_submit_timestamp", "s")
        )
        .select("owner_id", "job_submit_timestamp")
    )
    table.create_if_missing(
        _aggregate_by_time_bucket(submissions, gap),
        MonthPartitioning("first_submit", "s"),
    )

    def merge_batch(batch_df: DataFrame, change_id: str) -> None:
        bounds = {
            "since": F.min("first_submit") - gap,
            "until": F.max("last_submit") + gap,
        }
        with snapshot(
            _aggregate_by_time_bucket(batch_df, gap), table.spark, **bounds
        ) as buckets:
            if not buckets.rows:
                return
            owner_ranges = buckets.frame.groupBy("owner_id").agg(
                *(bound.alias(name) for name, bound in bounds.items())
            )
            candidates = read_overlapping_bursts(
                table, buckets.metrics["since"], buckets.metrics["until"]
            ).join(owner_ranges, "owner_id")
            existing = candidates.filter(
                _overlaps_time_range(F.col("since"), F.col("until"))
            ).drop(*bounds)
            segments = existing.withColumn("is_new", F.lit(False)).union(
                buckets.frame.withColumn("is_new", F.lit(True))
            )
            changed = snapshot(
                _get_changed_burst_segments(segments, gap),
                months=collect_months("first_submit", "s"),
            )
        with changed:
            replaced_keys = changed.viewed_as(
                changed.frame.filter(~F.col("is_new"))
            ).select("owner_id", "first_submit")
            bursts = changed.frame.groupBy("owner_id", "burst").agg(
                F.min("first_submit").alias("first_submit"),
                F.max("last_submit").alias("last_submit"),
                F.sum("records").alias("records"),
            )
            partition_filter = month_partition_filter(changed.metrics["months"])
            replace_by_keys(
                table,
                replaced_keys,
                bursts.drop("burst"),
                within=partition_filter,
                change_id=change_id,
            )

    return run.start(submissions, merge_batch)


def owner_bursts(table: Table) -> DataFrame:
    """Read the bursts written by ``track_owner_bursts``."""
    return table.read().drop(*MONTH_KEYS)


def read_overlapping_bursts(table: Table, since: int, until: int) -> DataFrame:
    """Read the bursts that overlap a time range in epoch seconds. The scan skips files outside the range."""
    return owner_bursts(table).filter(_overlaps_time_range(since, until))


def _overlaps_time_range(since: int | Column, until: int | Column) -> Column:
    return (F.col("last_submit") >= since) & (F.col("first_submit") <= until)


def _aggregate_by_time_bucket(submissions: DataFrame, gap: int) -> DataFrame:
    submit_ts = F.col("job_submit_timestamp")
    aggs = (
        F.min(submit_ts).alias("first_submit"),
        F.max(submit_ts).alias("last_submit"),
        F.count("*").alias("records"),
    )
    return (
        submissions.groupBy("owner_id", truncating_div(submit_ts, gap).alias("slot"))
        .agg(*aggs)
        .drop("slot")
    )


def _get_changed_burst_segments(segments: DataFrame, gap: int) -> DataFrame:
    """Assign each segment a ``burst`` number and return all segments of the bursts that contain a new one."""
    owner_window = Window.partitionBy("owner_id").orderBy("first_submit")
    previous_end = F.max("last_submit").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("starts_burst", F.col("first_submit") > previous_end + gap)
        .withColumn("burst", F.count_if("starts_burst").over(owner_window))
        .withColumn(
            "changed", F.bool_or("is_new").over(Window.partitionBy("owner_id", "burst"))
        )
        .filter("changed")
    )
