"""Streaming queries over trace files. Results are independent of arrival order, batch size and restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtarn.datasets import TRACE
from gridtarn.functions.attempts import failed, has_valid_end
from gridtarn.functions.columns import row_digest, truncating_div
from gridtarn.functions.epochs import (
    DAY_MS,
    HOUR_MS,
    MONTH_KEYS,
    MonthPartitioning,
    epoch_time,
    utc_micros,
)
from gridtarn.operators.row_changes import insert_if_absent, upsert
from gridtarn.sources.scratch import snapshot
from gridtarn.sources.tables import Table
from gridtarn.streaming.arrivals import (
    StreamRun,
    month_partition_filter,
    collect_months,
)

LATENESS_THRESHOLD_MS = DAY_MS


def ingest_traces(inbox: str, table: Table, run: StreamRun) -> StreamingQuery:
    """Append each incoming row to its month partition exactly once. Also works on tables written by a migration."""
    traces = run.read(table.spark, inbox, TRACE.columns)
    table.create_if_missing(traces, TRACE.months)
    return run.start(
        traces, lambda batch_df, change_id: table.append(batch_df, change_id=change_id)
    )


def deduplicate_traces(inbox: str, table: Table, run: StreamRun) -> StreamingQuery:
    """Append each distinct report once, however late its duplicates arrive. A corrected report counts as new.

    Reports are duplicates if all columns except the arrival time match. The target table is the only state:
    duplicates share an end time, so the digest lookup only needs to scan that month's partition.
    """
    reports = run.read(table.spark, inbox, TRACE.columns).drop("received_at")
    hashed_reports = reports.withColumn("report_digest", row_digest(reports.schema))
    table.create_if_missing(hashed_reports, TRACE.months)

    def insert_new_reports(batch_df: DataFrame, _: str) -> None:
        with snapshot(
            batch_df.distinct(),
            table.spark,
            months=collect_months("finaltimestamp", "ms"),
        ) as incoming:
            partition_filter = month_partition_filter(incoming.metrics["months"])
            insert_if_absent(
                table,
                incoming.frame,
                ["trace_id", "report_digest"],
                within=partition_filter,
            )

    return run.start(hashed_reports, insert_new_reports)


def distinct_reports(table: Table) -> DataFrame:
    """Read the reports written by ``deduplicate_traces``."""
    return table.read().drop("report_digest", *MONTH_KEYS)


def count_site_hours(inbox: str, table: Table, run: StreamRun) -> StreamingQuery:
    """Maintain counts of on-time reports, on-time failures and late reports per site and hour.

    A report is late if it arrived more than 24 hours after the attempt ended. The state has one row per site
    and hour regardless of data volume, and each batch rewrites only the files for the hours it updated.
    """
    is_late = (
        utc_micros("received_at")
        > (F.col("finaltimestamp") + LATENESS_THRESHOLD_MS) * 1_000
    ).eqNullSafe(True)
    counts = (
        run.read(run.with_state_on_disk(table.spark), inbox, TRACE.columns)
        .filter(has_valid_end())
        .groupBy(
            (truncating_div("finaltimestamp", HOUR_MS) * HOUR_MS).alias("hour_ms"),
            "site",
        )
        .agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(~is_late & failed()).alias("failed_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    table.create_if_missing(counts, MonthPartitioning("hour_ms", "ms"))
    return run.start(
        counts,
        lambda batch_df, _: upsert(
            table, batch_df, ["hour_ms", "site"], check_keys=False
        ),
        "update",
    )


def site_hours(table: Table) -> DataFrame:
    """Read the counts written by ``count_site_hours``."""
    hour_start = epoch_time("hour_ms", "ms").alias("hour_start")
    return table.read().select(
        "site", hour_start, "on_time_rows", "failed_rows", "late_rows"
    )
