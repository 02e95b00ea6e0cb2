"""Reliability reports: attempt failures, their causes, and job queue wait times.

An attempt counts as failed if its status is non-null and not ``DONE``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtarn.functions.attempts import failed, has_valid_end, has_valid_interval
from gridtarn.functions.descriptions import package_parts
from gridtarn.functions.epochs import (
    DAY_MS,
    epoch_date,
    epoch_micros,
    is_plausible,
    clamp_to_plausible_range,
)
from gridtarn.functions.props import (
    JSON_SETTINGS,
    error_signature,
    is_json_object,
    parse_json_fields,
    json_string,
)
from gridtarn.operators.joins import overlap_join
from gridtarn.operators.ordered import OrderedRows, exact_percentiles
from gridtarn.plans.processed import count_attempts_per_job, get_submission_times
from gridtarn.session import fork_session
from gridtarn.sources.inputs import (
    read_descriptions,
    read_input,
    read_jobs,
    read_traces,
)
from gridtarn.sources.scratch import materialize

# Outages last from hours to days, so a one-week bucket contains about one outage per site.
_OUTAGE_BUCKET_MICROS = 7 * DAY_MS * 1_000


def queue_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-site percentiles of the time from job submission to first start, in milliseconds."""
    start_sort_key = F.struct(
        "startedtimestamp", F.col("site").isNull().alias("nowhere"), "site"
    )
    first_starts = (
        read_traces(spark, data_dir)
        .filter(is_plausible("startedtimestamp", "ms"))
        .groupBy("job_id")
        .agg(F.min(start_sort_key).alias("first"))
    )
    wait = F.col("first.startedtimestamp") - F.col("submitted") * 1_000
    waits = first_starts.join(
        get_submission_times(read_jobs(spark, data_dir)), "job_id"
    ).filter(wait >= 0)
    percentiles = exact_percentiles(
        waits.select("first.site", wait.alias("wait")),
        "site",
        "wait",
        [50, 90, 99, 100],
    )
    return percentiles.toDF("site", "jobs", "p50_ms", "p90_ms", "p99_ms", "max_ms")


def site_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily failure count and rolling failure rate over seven calendar days.

    The window runs over daily aggregates, so it has one row per calendar day regardless of the site's volume.
    """
    daily_counts = (
        read_traces(spark, data_dir)
        .filter(
            F.col("site").isNotNull() & F.col("status").isNotNull() & has_valid_end()
        )
        .groupBy("site", epoch_date("finaltimestamp", "ms").alias("day"))
        .agg(F.count("*").alias("row_count"), F.count_if(failed()).alias("failed_rows"))
    )
    week_window = (
        Window.partitionBy("site")
        .orderBy("day_number")
        .rangeBetween(-6, Window.currentRow)
    )
    week_rows = F.sum("row_count").over(week_window)
    trend_cols = {
        "week_rows": week_rows,
        "week_failure_rate": F.sum("failed_rows").over(week_window) / week_rows,
    }
    return (
        daily_counts.withColumn("day_number", F.unix_date("day"))
        .withColumns(trend_cols)
        .drop("day_number")
    )


def retry_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between a job's consecutive attempts, split by whether the site changed.

    The long-lived probe job skews the data with a large share of all attempts, so they are sorted in slices.
    """
    attempts = (
        read_traces(spark, data_dir)
        .filter(has_valid_end())
        .dropna(subset=["job_id", "status", "site"])
        .groupBy("job_id", "trace_id")
        .agg(
            F.max("finaltimestamp").alias("end"),
            F.max("status").alias("status"),
            F.max("site").alias("site"),
        )
    )
    paired = OrderedRows.of(attempts, "job_id", ["end", "trace_id"]).with_next(
        "next", "end", "status", "site"
    )
    return (
        paired.rows.filter(F.col("next").isNotNull())
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
            (F.col("site") == F.col("next.site")).alias("same_site"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("job_id").alias("jobs"),
            F.avg(F.col("next.end") - F.col("end")).alias("mean_gap_ms"),
        )
    )


def host_failure_streaks(
    spark: SparkSession, data_dir: str, min_failures: int = 5
) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed attempts on the same host.

    Uses gaps-and-islands grouping: failures in the same streak share the same running count of successes.
    """
    attempts = (
        read_traces(spark, data_dir)
        .filter(
            F.col("host").isNotNull() & F.col("status").isNotNull() & has_valid_end()
        )
        .groupBy("host", "trace_id")
        .agg(F.max("finaltimestamp").alias("end"), F.bool_or(failed()).alias("failed"))
    )
    ordered_attempts = OrderedRows.of(attempts, "host", ["end", "trace_id"])
    return (
        ordered_attempts.with_running_sum("successes", (~F.col("failed")).cast("int"))
        .rows.filter("failed")
        .groupBy("host", "successes")
        .agg(
            F.min(F.struct("end", "trace_id"))["trace_id"].alias("first_trace_id"),
            F.count("*").alias("failures"),
            F.min("end").alias("first_final"),
            F.max("end").alias("last_final"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("successes")
    )


def downtime_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts, failed attempts and jobs that overlapped each announced outage at its site."""
    outages = read_input(spark, data_dir, "site_downtimes")
    start, end = clamp_to_plausible_range("starts_at", "ends_at")
    periods = outages.select(
        "downtime_id", "site", start.alias("down_from"), end.alias("down_until")
    )
    run_interval = epoch_micros("startedtimestamp", "ms"), epoch_micros(
        "finaltimestamp", "ms"
    )
    attempts = read_traces(spark, data_dir).filter(has_valid_interval())
    overlaps = overlap_join(
        attempts,
        periods,
        "site",
        run_interval,
        ("down_from", "down_until"),
        _OUTAGE_BUCKET_MICROS,
    )
    impact = overlaps.groupBy("downtime_id").agg(
        F.count_distinct("trace_id").alias("attempts"),
        F.count_distinct(F.when(failed(), F.col("trace_id"))).alias("failed_attempts"),
        F.count_distinct("job_id").alias("jobs"),
    )
    return (
        outages.select("downtime_id", "site")
        .join(impact, "downtime_id", "left")
        .fillna(0)
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by signature (first line, numbers masked) and count the affected attempts, jobs and sites."""
    props = F.col("props")
    # Most traces have no error, so only parse JSON that could contain the key, either literally or Unicode-escaped.
    may_have_error = props.contains('"error"') | props.contains("\\u")
    json_fields = parse_json_fields(
        F.when(is_json_object(props), props), "error variant"
    )
    parsed = (
        read_traces(fork_session(spark, JSON_SETTINGS), data_dir)
        .filter(may_have_error)
        .withColumn("members", json_fields)
        .select(
            error_signature(json_string(F.col("members.error"))).alias("signature"),
            "trace_id",
            "job_id",
            "site",
        )
    )
    errors = materialize(parsed, spark).filter(F.col("signature").isNotNull())

    signature_counts = errors.groupBy("signature").agg(
        F.count_distinct("trace_id").alias("attempts"),
        F.count_distinct("job_id").alias("jobs"),
    )
    site_stats = (
        errors.filter(F.col("site").isNotNull())
        .groupBy("signature", "site")
        .agg(F.count_distinct("trace_id").alias("attempts"))
        .groupBy("signature")
        .agg(
            F.count("*").alias("sites"),
            F.min_by("site", F.struct(-F.col("attempts"), "site")).alias("top_site"),
        )
    )
    return signature_counts.join(site_stats, "signature", "left").fillna(0, ["sites"])


def package_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job count, attempt count and failure rate for each software package and version."""
    exploded_packages = read_descriptions(spark, data_dir).select(
        "job_id", F.explode("packages").alias("package")
    )
    job_packages = exploded_packages.dropna().distinct()
    totals = (
        job_packages.join(
            count_attempts_per_job(read_traces(spark, data_dir)), "job_id", "left"
        )
        .fillna(0, ["attempts", "failed_attempts"])
        .groupBy(*(expr.alias(name) for name, expr in package_parts("package").items()))
        .agg(
            F.count("*").alias("jobs"),
            F.sum("attempts").alias("attempts"),
            F.sum("failed_attempts").alias("failed_attempts"),
        )
    )
    return totals.withColumn(
        "failure_rate", F.try_divide("failed_attempts", "attempts")
    )
