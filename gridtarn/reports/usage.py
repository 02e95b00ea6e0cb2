"""Accounting reports: grid resource usage by owner, site and time period.

Traces are occasionally redelivered, so reports used for billing deduplicate attempts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtarn.functions.attempts import (
    core_seconds,
    failed,
    has_core_time,
    has_cpu_time,
    has_valid_end,
    has_valid_interval,
)
from gridtarn.functions.columns import truncating_div
from gridtarn.functions.epochs import (
    DAY_MS,
    HOUR_MS,
    MONTH_KEYS,
    epoch_micros,
    month_keys,
    clamp_to_plausible_range,
)
from gridtarn.operators.joins import as_of_join
from gridtarn.operators.ranking import top_per_group
from gridtarn.sources.inputs import (
    read_descriptions,
    read_input,
    read_jobs,
    read_traces,
)
from gridtarn.sources.scratch import materialize

# Sites are rated a few times a year, so a 90-day bucket contains about one rating.
_RATING_BUCKET_MICROS = 90 * DAY_MS * 1_000


def count_monthly_submissions(job_table: DataFrame) -> DataFrame:
    """Count records and distinct jobs per month in the migrated job table, including null and outlier months."""
    return job_table.groupBy(*MONTH_KEYS).agg(
        F.count("*").alias("records"), F.count_distinct("job_id").alias("jobs")
    )


def cpu_efficiency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up CPU efficiency (CPU time / core time) by site, region and grid total, as indicated by ``grain``.

    Traces are pre-aggregated by site before joining the site dimension table, keeping the join and rollup small.
    """
    measures = {
        "row_count": F.count("*"),
        "cpu_seconds": F.sum("cpu_time"),
        "core_seconds": F.sum(core_seconds()),
    }
    site_totals = (
        read_traces(spark, data_dir)
        .filter(has_core_time() & has_cpu_time())
        .groupBy("site")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    grain = (
        F.when(F.grouping("grid_region") == 1, "total")
        .when(F.grouping("site") == 1, "region")
        .otherwise("site")
    )
    return (
        site_totals.join(read_input(spark, data_dir, "grid_sites"), "site", "left")
        # Add a zero-count row so that empty input still yields a grand total. Its other rollup rows are filtered out.
        .unionByName(spark.range(1).toDF("row_count"), allowMissingColumns=True)
        .rollup("grid_region", "site")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .filter((F.col("row_count") > 0) | (F.col("grain") == "total"))
        .select("grain", "grid_region", "site", *measures)
        .withColumn("efficiency", F.col("cpu_seconds") / F.col("core_seconds"))
    )


def top_owners_by_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` owners by core time for each month, with their share of the monthly total."""
    owners = (
        read_jobs(spark, data_dir)
        .groupBy("job_id")
        .agg(F.min("owner_id").alias("owner_id"))
        .dropna()
    )
    job_usage = (
        _read_billable_attempts(spark, data_dir, "job_id")
        .groupBy("job_id", *MONTH_KEYS)
        .agg(F.sum(core_seconds()).alias("core_seconds"))
    )
    owner_usage = materialize(
        job_usage.join(owners, "job_id")
        .groupBy(*MONTH_KEYS, "owner_id")
        .agg(F.count("*").alias("jobs"), F.sum("core_seconds").alias("core_seconds"))
    )
    monthly_totals = owner_usage.groupBy(*MONTH_KEYS).agg(
        F.sum("core_seconds").alias("month_total")
    )
    top_owners = top_per_group(
        owner_usage, MONTH_KEYS, [F.desc("core_seconds"), F.asc("owner_id")], count
    )
    share = (F.col("core_seconds") / F.col("month_total")).alias("share")
    ranked = top_owners.join(monthly_totals, list(MONTH_KEYS))
    return ranked.select(
        *MONTH_KEYS, "position", "owner_id", "jobs", "core_seconds", share
    )


def site_peak_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's peak concurrent core count, when it was first reached, and total busy time.

    Start and end events are netted per millisecond and accumulated in time order, first within each hour and then
    across hours. Both windows are bounded by the time range, so a high-volume site is spread over many tasks.
    """
    cores = F.col("cores").cast("bigint")
    deltas = (
        _read_running_attempts(spark, data_dir)
        .select(
            "site",
            F.stack(
                F.lit(2), "startedtimestamp", cores, "finaltimestamp", -cores
            ).alias("instant", "step"),
        )
        .groupBy("site", "instant")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    site_window = Window.partitionBy("site").orderBy("hour")
    cores_at_start = F.sum("step").over(site_window) - F.col("step")
    # Core usage is never negative, so a site can only be idle while usage is at its minimum for the hour.
    idle_within = F.when(
        cores_at_start + F.col("lowest") == 0, F.col("ms_at_lowest")
    ).otherwise(0)
    idle_before = F.when(
        cores_at_start == 0, F.col("first_at") - F.lag("last_at").over(site_window)
    )
    hourly_stats = _aggregate_hourly_deltas(deltas).withColumns(
        {
            "peak": cores_at_start + F.col("highest"),
            "idle_ms": idle_within + F.coalesce(idle_before, F.lit(0)),
        }
    )
    return hourly_stats.groupBy("site").agg(
        F.max("peak").alias("peak_cores"),
        F.max_by("highest_at", F.struct("peak", -F.col("hour"))).alias("peak_at"),
        (F.max("last_at") - F.min("first_at") - F.sum("idle_ms")).alias("busy_ms"),
    )


def site_daily_core_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core time per site and UTC day, prorating attempts that span midnight.

    Attempts are not exploded by day, since a dirty record can span thousands of days. Instead, each emits a
    positive delta on its first day and a negative one after its last, and the unused parts of its first and last
    days are subtracted. The running-sum window has at most one row per calendar day regardless of the site's volume.
    """
    cores = F.col("cores").cast("bigint")
    first_day = truncating_div("startedtimestamp", DAY_MS)
    last_day = truncating_div(F.col("finaltimestamp") - 1, DAY_MS)
    zero = F.lit(0).cast("bigint")
    delta_events = F.stack(
        F.lit(3),
        *(
            first_day,
            F.lit(1),
            cores,
            cores * (F.col("startedtimestamp") - first_day * DAY_MS),
        ),
        *(
            last_day,
            F.lit(0),
            zero,
            cores * ((last_day + 1) * DAY_MS - F.col("finaltimestamp")),
        ),
        *(last_day + 1, F.lit(-1), -cores, zero),
    )
    daily_deltas = (
        _read_running_attempts(spark, data_dir)
        .select(
            "site", delta_events.alias("from_day", "attempts", "cores", "unused_ms")
        )
        .groupBy("site", "from_day")
        .agg(*(F.sum(name).alias(name) for name in ("attempts", "cores", "unused_ms")))
    )
    site_window = Window.partitionBy("site").orderBy("from_day")
    active_intervals = daily_deltas.withColumns(
        {
            "attempts": F.sum("attempts").over(site_window),
            "cores": F.sum("cores").over(site_window),
            "until_day": F.lead("from_day").over(site_window),
        }
    ).filter(F.col("attempts") > 0)
    core_ms = F.col("cores") * DAY_MS - F.when(
        F.col("day") == F.col("from_day"), F.col("unused_ms")
    ).otherwise(0)
    return active_intervals.withColumn(
        "day", F.explode(F.sequence("from_day", F.col("until_day") - 1))
    ).select(
        "site",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "attempts",
        core_ms.alias("core_ms"),
        (core_ms / DAY_MS).alias("mean_cores"),
    )


def rated_core_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work units per site and month: core time weighted by the site's rating as of each attempt's end."""
    rated_attempts = as_of_join(
        _read_billable_attempts(spark, data_dir, "site"),
        _build_rating_periods(read_input(spark, data_dir, "site_ratings")),
        "site",
        epoch_micros("finaltimestamp", "ms"),
        ("rated_from", "rated_until"),
        _RATING_BUCKET_MICROS,
    )
    return rated_attempts.groupBy("site", *MONTH_KEYS).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("core_score").isNull()).alias("unrated_attempts"),
        F.sum(core_seconds()).alias("core_seconds"),
        F.sum(core_seconds() * F.coalesce("core_score", F.lit(0))).alias("work_units"),
    )


def lost_core_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core time spent on failed attempts per site and month, and its share of total core time.

    Failure counts weight an immediate crash the same as one after two days; this shows where failures cost the most.
    """
    lost_core_seconds = F.sum(F.when(F.col("failed"), core_seconds()).otherwise(0))
    return (
        _read_billable_attempts(spark, data_dir, "site")
        .groupBy("site", *MONTH_KEYS)
        .agg(
            F.count_if("failed").alias("failed_attempts"),
            lost_core_seconds.alias("lost_core_seconds"),
            (lost_core_seconds / F.sum(core_seconds())).alias("lost_share"),
        )
    )


def resource_request_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilization of requested memory and TTL per executable, and count jobs that exceed their request."""
    requested = (
        read_descriptions(spark, data_dir)
        .groupBy("job_id")
        .agg(
            F.min("executable").alias("executable"),
            F.max("requirements.memory_mb").alias("memory_mb"),
            F.max("requirements.ttl_s").alias("ttl_s"),
        )
    )
    peak_usage = (
        read_traces(spark, data_dir)
        .groupBy("job_id")
        .agg(
            F.max("max_rss_mb").alias("max_rss_mb"),
            F.max("wall_time").alias("wall_time"),
        )
    )
    memory, ttl, rss, wall_time = map(
        F.col, ("memory_mb", "ttl_s", "max_rss_mb", "wall_time")
    )
    return (
        requested.join(peak_usage, "job_id")
        .filter((memory > 0) & (ttl > 0) & (rss > 0) & (wall_time > 0))
        .groupBy("executable")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(rss > memory).alias("over_memory"),
            F.count_if(wall_time > ttl).alias("over_ttl"),
            F.avg(rss / memory).alias("mean_memory_use"),
            F.avg(wall_time / ttl).alias("mean_ttl_use"),
        )
    )


def _read_billable_attempts(
    spark: SparkSession, data_dir: str, billing_key: str
) -> DataFrame:
    """Read deduplicated attempts with core time, a valid end and a non-null ``billing_key``, adding month keys."""
    return (
        read_traces(spark, data_dir)
        .filter(F.col(billing_key).isNotNull() & has_core_time() & has_valid_end())
        .groupBy("trace_id", billing_key, "cores", "wall_time", "finaltimestamp")
        .agg(F.bool_or(failed()).alias("failed"))
        .withColumns(month_keys("finaltimestamp", "ms"))
    )


def _read_running_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated attempts with a site, a positive core count and a valid run interval."""
    return (
        read_traces(spark, data_dir)
        .filter(F.col("site").isNotNull() & (F.col("cores") > 0) & has_valid_interval())
        .select("trace_id", "site", "cores", "startedtimestamp", "finaltimestamp")
        .distinct()
    )


def _aggregate_hourly_deltas(deltas: DataFrame) -> DataFrame:
    """Summarize core usage per site and hour from the first event to the last, relative to the hour's start."""
    hour_window = Window.partitionBy("site", "hour").orderBy("instant")
    running_sum = F.sum("step").over(
        hour_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level_stats = (
        deltas.withColumn("hour", truncating_div("instant", HOUR_MS))
        .withColumns(
            {"level": running_sum, "until": F.lead("instant").over(hour_window)}
        )
        .groupBy("site", "hour", "level")
        .agg(
            F.sum("step").alias("step"),
            F.min("instant").alias("first_at"),
            F.max("instant").alias("last_at"),
            F.sum(F.coalesce("until", "instant") - F.col("instant")).alias("ms"),
        )
    )
    return level_stats.groupBy("site", "hour").agg(
        F.sum("step").alias("step"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("level").alias("highest"),
        F.max_by("first_at", "level").alias("highest_at"),
        F.min("level").alias("lowest"),
        F.min_by("ms", "level").alias("ms_at_lowest"),
    )


def _build_rating_periods(ratings: DataFrame) -> DataFrame:
    """Build each rating's validity period in microseconds. A rating superseded by a correction has an empty period."""
    valid_until = F.lead("valid_from").over(
        Window.partitionBy("site").orderBy("valid_from", "rating_id")
    )
    start, end = clamp_to_plausible_range("valid_from", valid_until)
    scored_ratings = ratings.filter(F.col("core_score").isNotNull())
    return scored_ratings.select(
        "site", "core_score", start.alias("rated_from"), end.alias("rated_until")
    )
