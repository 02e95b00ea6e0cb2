"""Site operations reports: availability, slow hosts and input cache sizing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtarn.functions.attempts import has_valid_end, succeeded
from gridtarn.functions.columns import floor_div
from gridtarn.functions.epochs import (
    DAY_MS,
    MONTH_KEYS,
    epoch_date,
    is_plausible,
    month_keys,
    utc_micros,
)
from gridtarn.operators.joins import lookup_join
from gridtarn.operators.ordered import OrderedRows, exact_percentiles
from gridtarn.operators.union import union_by_name
from gridtarn.sources.inputs import read_descriptions, read_input, read_traces
from gridtarn.sources.scratch import materialize, snapshot

PROBE_EXECUTABLE = "/grid/bin/probe.sh"


def site_availability(
    spark: SparkSession, data_dir: str, probe: str = PROBE_EXECUTABLE
) -> DataFrame:
    """Compute probe-measured uptime and downtime per site and month, and how much of the downtime was announced.

    A probe result is valid until the next one, for at most 24 hours. ``reliability`` is ``availability``
    excluding announced downtime. Results and outages are converted to +1/-1 delta events on a per-site timeline,
    so overlapping outages count once and probes never need to be joined to outages.
    """
    probe_jobs = (
        read_descriptions(spark, data_dir)
        .filter(F.col("executable") == probe)
        .select("job_id")
        .distinct()
    )
    traces = (
        read_traces(spark, data_dir)
        .filter(has_valid_end())
        .dropna(subset=["site", "status"])
    )
    probes = lookup_join(traces, snapshot(probe_jobs), ["job_id"], "left_semi")
    results = probes.groupBy("site", F.col("finaltimestamp").alias("at")).agg(
        F.bool_and(succeeded()).alias("is_up")
    )
    results_with_next = (
        OrderedRows.of(results, "site", ["at"]).with_next("next", "at").rows
    )
    end = F.least("next.at", F.col("at") + DAY_MS)
    # A zero-delta event splits a result's interval at the start of the month in which it ends.
    month_start = F.greatest(
        F.unix_date(F.trunc(epoch_date(end, "ms"), "month")).cast("bigint") * DAY_MS,
        "at",
    )
    probe_state = F.when(F.col("is_up"), "up").otherwise("down")
    probe_deltas = results_with_next.select(
        "site", probe_state.alias("line"), _build_delta_events("at", end, month_start)
    )

    starts_at, ends_at = (
        floor_div(utc_micros(name), 1_000) for name in ("starts_at", "ends_at")
    )
    ends_at = F.coalesce(ends_at, F.lit(2**62))
    outages = read_input(spark, data_dir, "site_downtimes").filter(starts_at < ends_at)
    deltas = union_by_name(
        [
            probe_deltas,
            outages.select(
                "site",
                F.lit("announced").alias("line"),
                _build_delta_events(starts_at, ends_at),
            ),
        ]
    )

    states = ["up", "down", "announced"]
    timeline = OrderedRows.of(
        deltas.groupBy("site", "at").pivot("line", states).sum("step").fillna(0),
        "site",
        ["at"],
    )
    intervals = (
        timeline.with_running_sums({state: F.col(state) for state in states})
        .stored()
        .with_next("next", "at")
        .rows
    )
    is_up, is_down, is_announced = (F.col(state) > 0 for state in states)
    conditions = {
        "up_ms": is_up,
        "down_ms": is_down,
        "excused_ms": is_down & is_announced,
    }
    duration_ms = F.col("next.at") - F.col("at")
    observed_ms = F.col("up_ms") + F.col("down_ms")
    return (
        intervals.filter(is_up | is_down)
        .withColumns(month_keys("at", "ms"))
        .groupBy("site", *MONTH_KEYS)
        .agg(
            *(
                F.sum(F.when(condition, duration_ms).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("availability", F.col("up_ms") / observed_ms)
        .withColumn(
            "reliability", F.try_divide("up_ms", observed_ms - F.col("excused_ms"))
        )
    )


def slow_hosts(
    spark: SparkSession,
    data_dir: str,
    min_attempts: int = 20,
    min_slowdown: float = 1.25,
) -> DataFrame:
    """Compute each host's median slowdown over its successful attempts and flag slow hosts.

    Slowdown is an attempt's wall time divided by the median for the same executable and site.
    Medians are exact and use the lower middle value for even counts.
    """
    executables = (
        read_descriptions(spark, data_dir)
        .groupBy("job_id")
        .agg(F.min("executable").alias("executable"))
    )
    successes = read_traces(spark, data_dir).filter(
        succeeded() & (F.col("wall_time") > 0)
    )
    deduplicated = materialize(
        successes.select("trace_id", "job_id", "site", "host", "wall_time")
        .dropna()
        .distinct()
    )
    attempts = materialize(
        lookup_join(deduplicated, snapshot(executables.dropna()), ["job_id"]).select(
            F.struct("site", "executable").alias("program"),
            F.struct("site", "host").alias("machine"),
            "wall_time",
        )
    )
    medians = snapshot(exact_percentiles(attempts, "program", "wall_time", [50]))
    slowdowns = lookup_join(attempts, medians, ["program"]).withColumn(
        "slowdown", F.col("wall_time") / F.col("p50")
    )
    return exact_percentiles(slowdowns, "machine", "slowdown", [50]).select(
        "machine.*",
        F.col("row_count").alias("attempts"),
        F.col("p50").alias("median_slowdown"),
        ((F.col("row_count") >= min_attempts) & (F.col("p50") >= min_slowdown)).alias(
            "is_slow"
        ),
    )


def site_cache_sizing(
    spark: SparkSession, data_dir: str, keep_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Simulate an input file cache and report reads, hits and peak file count per site and retention period.

    Reads are sorted once per site and file, and reused for all retention periods. A file that expires before its
    next read is evicted and inserted again; the peak is the maximum running sum of these deltas. Deltas are summed
    within each day and then across days, so window size is bounded by the time range rather than the site's volume.
    """
    job_files = read_descriptions(spark, data_dir).select(
        "job_id", F.explode("input_files").alias("file")
    )
    traces = read_traces(spark, data_dir).filter(
        F.col("site").isNotNull() & is_plausible("startedtimestamp", "ms")
    )
    traces_by_start = traces.groupBy(
        "job_id", "site", F.col("startedtimestamp").alias("at")
    )
    attempts = materialize(
        traces_by_start.agg(F.count_distinct("trace_id").alias("reads"))
    )
    reads = lookup_join(attempts, snapshot(job_files.dropna().distinct()), ["job_id"])
    keyed_reads = reads.select(
        F.struct("site", "file").alias("copy"), "at", "job_id", "reads"
    )
    ordered_reads = OrderedRows.of(keyed_reads, "copy", ["at", "job_id"])
    deltas = _compute_cache_deltas(
        ordered_reads.with_next("next", "at", previous="previous").rows,
        sorted(set(keep_days)),
    )
    cache_stats = (
        OrderedRows.of(materialize(_aggregate_daily_deltas(deltas)), "cache", ["day"])
        .with_running_sum("held", F.col("step"))
        .rows.groupBy("cache.site", "cache.keep_days")
        .agg(
            F.sum("misses").alias("misses"),
            F.max(F.col("held") - F.col("step") + F.col("highest")).alias("peak"),
        )
    )
    read_totals = ordered_reads.rows.groupBy("copy.site").agg(
        F.sum("reads").alias("file_reads")
    )
    hits = F.col("file_reads") - F.col("misses")
    return cache_stats.join(read_totals, "site").select(
        "site",
        "keep_days",
        "file_reads",
        hits.alias("hits"),
        (hits / F.col("file_reads")).alias("hit_rate"),
        F.col("peak").alias("peak_files"),
    )


def _compute_cache_deltas(reads: DataFrame, keep_days: Sequence[int]) -> DataFrame:
    """Return ``step`` deltas per site, retention and timestamp: positive for insertions, negative for evictions.

    Files are counted per timestamp before exploding by retention period. Files that stay cached produce no rows.
    """
    gaps = {
        "entering": F.col("at") - F.col("previous.at"),
        "leaving": F.col("next.at") - F.col("at"),
    }

    def is_expired(gap: Column, days: int) -> Column:
        return gap.isNull() | ((gap > 0) & (gap >= days * DAY_MS))

    def count_cache_changes(days: int) -> Column:
        counts = (
            F.count_if(is_expired(gap, days)).alias(name) for name, gap in gaps.items()
        )
        return F.struct(F.lit(days).alias("keep_days"), *counts)

    expires_at = F.col("read_at") + F.col("keep_days").cast("bigint") * DAY_MS
    file_count = F.when(F.col("step") > 0, F.col("entering")).otherwise(
        F.col("leaving")
    )
    return (
        reads.filter(
            is_expired(gaps["entering"], min(keep_days))
            | is_expired(gaps["leaving"], min(keep_days))
        )
        .groupBy("copy.site", F.col("at").alias("read_at"))
        .agg(F.inline(F.array(*map(count_cache_changes, keep_days))))
        .select("*", _build_delta_events("read_at", expires_at))
        .filter(file_count > 0)
        .select("site", "keep_days", "at", (F.col("step") * file_count).alias("step"))
    )


def _aggregate_daily_deltas(deltas: DataFrame) -> DataFrame:
    """Compute ``misses``, net ``step`` and ``highest`` file count per cache and day, relative to the day's start."""
    group_keys = "day", "site", "keep_days"
    # On timestamp ties, evictions sort before insertions so that expired files do not count toward the peak.
    day_window = (
        Window.partitionBy(*group_keys)
        .orderBy("at", "step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        deltas.withColumn("day", floor_div("at", DAY_MS))
        .withColumn("level", F.sum("step").over(day_window))
        .groupBy(*group_keys)
        .agg(
            F.sum(F.greatest("step", F.lit(0))).alias("misses"),
            F.sum("step").alias("step"),
            F.max("level").alias("highest"),
        )
        .select(
            F.struct("site", "keep_days").alias("cache"),
            "day",
            "misses",
            "step",
            "highest",
        )
    )


def _build_delta_events(*timestamps: str | Column) -> Column:
    """Generate ``(at, step)`` rows: +1 at the first timestamp, -1 at the second, and 0 at an optional third."""
    ts_cols = (F.col(ts) if isinstance(ts, str) else ts for ts in timestamps)
    return F.inline(
        F.array(
            *(
                F.struct(ts.alias("at"), F.lit(delta).alias("step"))
                for ts, delta in zip(ts_cols, (1, -1, 0))
            )
        )
    )
