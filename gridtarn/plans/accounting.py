"""Daily per-site accounting, updated incrementally as trace folders arrive.

``processed/current_reports`` stores the latest report for each attempt, and ``processed/site_accounting`` stores
the daily aggregates. When a new report supersedes the current one, the aggregates for both reports' days are
updated. Each batch is applied to the summary first and the reports second. Both writes are idempotent, so the
next run completes a run that was interrupted between them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.datasets import TRACE
from gridtarn.functions.attempts import failed, has_cpu_time, has_valid_end
from gridtarn.functions.epochs import MONTH_KEYS, epoch_date
from gridtarn.lake import Lake
from gridtarn.operators.joins import lookup_join
from gridtarn.operators.row_changes import key_range_aggregates, replace_by_keys
from gridtarn.sources.folders import find_folders, read_folder
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.scratch import snapshot
from gridtarn.sources.tables import Table

# The report that sorts highest by these columns is the attempt's current report.
_RANKING_COLUMNS = ("received_at", "finaltimestamp", "site", "status", "cpu_time")
_SUMMARY_KEYS = ("site", "day")


def refresh_accounting(
    lake: Lake, source_root: str, prefix: str = TRACE.name
) -> DataFrame:
    """Ingest new folders under ``source_root`` whose names start with ``prefix`` and return the summary.

    The summary has the attempt count, failure count and CPU seconds of the current reports per site and day.
    Duplicate rows and folder order do not affect it. Each folder is ingested once and must be complete when
    it appears.
    """
    empty_reports_df = _add_date_columns(
        _get_latest_reports(create_metadata_df(lake.spark, [], TRACE.columns))
    )
    reports_table, summary_table = (
        lake.table("processed", name) for name in ("current_reports", "site_accounting")
    )
    for table, empty_df in (
        (reports_table, empty_reports_df),
        (summary_table, _aggregate_daily_summary(empty_reports_df)),
    ):
        table.prepare_change()
        if not table.exists():
            table.replace(empty_df, partition_by=MONTH_KEYS)

    pending_folders = [
        name
        for name in find_folders(lake.spark, source_root, prefix)
        if reports_table.folder.notes_of(_make_change_id(name)) is None
    ]
    # If an interrupted run applied a folder only to the summary, finish it before comparing others to the reports.
    for name in sorted(
        pending_folders,
        key=lambda name: summary_table.folder.notes_of(_make_change_id(name)) is None,
    ):
        _apply_trace_batch(
            read_folder(lake.spark, source_root, name),
            reports_table,
            summary_table,
            _make_change_id(name),
        )
    return summary_table.register().read().drop(*MONTH_KEYS)


def _apply_trace_batch(
    traces_df: DataFrame, reports_table: Table, summary_table: Table, change_id: str
) -> None:
    with snapshot(
        _get_latest_reports(traces_df), **key_range_aggregates(traces_df, ["trace_id"])
    ) as batch:
        in_key_range = F.col("trace_id").between(
            batch.metrics["least_key"], batch.metrics["greatest_key"]
        )
        existing_df = lookup_join(
            reports_table.read().filter(in_key_range),
            batch.select("trace_id"),
            ["trace_id"],
            "left_semi",
        )
        previous_df = existing_df.select("trace_id", F.col("report").alias("outranked"))
        joined_df = batch.frame.join(previous_df, "trace_id", "left")
        should_upsert = F.col("outranked").isNull() | (
            F.col("report") > F.col("outranked")
        )
        upserts = snapshot(
            joined_df.filter(should_upsert),
            **key_range_aggregates(traces_df, ["trace_id"]),
        )

    old_and_new_df = upserts.frame.select(
        F.explode(F.array_compact(F.array("report", "outranked"))).alias("report")
    )
    with upserts, snapshot(
        _add_date_columns(old_and_new_df).select(*_SUMMARY_KEYS, *MONTH_KEYS).distinct()
    ) as affected_groups:
        month_key = F.concat_ws("-", *MONTH_KEYS)
        partition_filter = month_key.isin(
            [
                value
                for (value,) in affected_groups.frame.select(month_key)
                .distinct()
                .collect()
            ]
        )
        new_reports_df = _add_date_columns(upserts.frame.drop("outranked"))
        trace_ids = upserts.select("trace_id")
        summary_keys = affected_groups.select(*_SUMMARY_KEYS)
        # Recompute the affected days, since subtracting a very large value would leave floating-point error.
        affected_df = lookup_join(
            reports_table.read().filter(partition_filter),
            summary_keys,
            _SUMMARY_KEYS,
            "left_semi",
            nulls_match=True,
        )
        summary_df = _aggregate_daily_summary(
            lookup_join(affected_df, trace_ids, ["trace_id"], "left_anti").unionByName(
                new_reports_df
            )
        )
        replace_by_keys(
            summary_table,
            summary_keys,
            summary_df,
            within=partition_filter,
            change_id=change_id,
        )
        replace_by_keys(
            reports_table,
            trace_ids,
            new_reports_df,
            within=partition_filter,
            in_key_order=True,
            change_id=change_id,
        )


def _make_change_id(folder: str) -> str:
    return f"accounting-{folder}"


def _get_latest_reports(traces_df: DataFrame) -> DataFrame:
    return traces_df.groupBy("trace_id").agg(
        F.max(F.struct(*_RANKING_COLUMNS)).alias("report")
    )


def _add_date_columns(reports_df: DataFrame) -> DataFrame:
    day = F.when(has_valid_end(), epoch_date("finaltimestamp", "ms"))
    dated_df = reports_df.select("*", "report.*").withColumns(
        {"day": day, "year": F.year(day), "month": F.month(day)}
    )
    return dated_df.select(*reports_df.columns, *_SUMMARY_KEYS, *MONTH_KEYS)


def _aggregate_daily_summary(reports_df: DataFrame) -> DataFrame:
    return (
        reports_df.select(
            *_SUMMARY_KEYS, *MONTH_KEYS, "report.status", "report.cpu_time"
        )
        .groupBy(*_SUMMARY_KEYS, *MONTH_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(failed()).alias("failed_attempts"),
            F.sum(F.when(has_cpu_time(), F.col("cpu_time")).otherwise(0.0)).alias(
                "cpu_seconds"
            ),
        )
    )
