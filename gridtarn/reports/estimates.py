"""Sketch-based reports whose memory usage and shuffle size do not grow with cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.functions.attempts import has_valid_end
from gridtarn.functions.epochs import MONTH_KEYS, month_keys
from gridtarn.lake import Lake
from gridtarn.operators.union import union_by_name
from gridtarn.sources.inputs import read_descriptions, read_traces
from gridtarn.sources.sketches import distinct_sketch, sketch_merge_salt

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Enough hash buckets that those without a popular file stay well below the popularity threshold.
_REQUEST_COUNTERS = 2**13


def approx_wall_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 wall time per site. Each is an observed value, not an interpolation."""
    quantiles = F.percentile_approx("wall_time", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    quantile_cols = (
        quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])
    )
    return (
        read_traces(spark, data_dir)
        .filter(F.col("wall_time") >= 0)
        .groupBy("site")
        .agg(F.count("*").alias("row_count"), *quantile_cols)
    )


def build_monthly_sketches(traces: DataFrame) -> DataFrame:
    """Build monthly row counts and job and host HLL sketches (up to 16 KiB) from traces with a valid end time."""
    return (
        traces.filter(has_valid_end())
        .withColumns(month_keys("finaltimestamp", "ms"))
        .groupBy(*MONTH_KEYS, sketch_merge_salt())
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("job_id").alias("jobs"),
            distinct_sketch("host").alias("hosts"),
        )
        .groupBy(*MONTH_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(F.hll_union_agg(name).alias(name) for name in ("jobs", "hosts")),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year (null month) and overall (null year) from monthly sketches."""
    agg_exprs = [F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")]
    agg_exprs += [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("jobs", "hosts")
    ]
    # A rollup would omit the grand total row on empty input.
    period_estimates = sketches.groupingSets([MONTH_KEYS, ["year"]], *MONTH_KEYS).agg(
        *agg_exprs
    )
    return union_by_name([period_estimates, sketches.agg(*agg_exprs)])


def approx_distinct_jobs(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write ``processed/monthly_sketches`` and use it to estimate distinct jobs and hosts per period."""
    sketches = build_monthly_sketches(read_traces(spark, data_dir))
    return estimate_distinct_counts(
        (lake or Lake.scratch(spark)).save_processed("monthly_sketches", sketches)
    )


def popular_input_files(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return input files with more than ``min_share`` of all requests, as candidates for additional replicas.

    The first pass hashes paths into a fixed number of buckets and counts requests per bucket. A heavy hitter's
    bucket must itself exceed the threshold, so the second pass counts only paths in those buckets. This avoids
    shuffling the long tail of rare paths, and the counts are exact.
    """
    requests = (
        read_descriptions(spark, data_dir)
        .select(F.explode("input_files").alias("input_file"))
        .dropna()
    )
    bucket = F.pmod(F.xxhash64("input_file"), F.lit(_REQUEST_COUNTERS))
    bucket_counts = dict(requests.groupBy(bucket).count().collect())
    total = sum(bucket_counts.values())
    return (
        requests.filter(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, count in bucket_counts.items()
                    if count > total * min_share
                ]
            )
        )
        .groupBy("input_file")
        .agg(
            F.count("*").alias("requests_estimate"),
            F.lit(total).cast("bigint").alias("total_requests"),
        )
        .filter(F.col("requests_estimate") > total * min_share)
    )
