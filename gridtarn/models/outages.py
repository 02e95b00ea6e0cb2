"""Detect announced and unannounced site outages at hourly granularity, using only traces."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridtarn.errors import LakeError
from gridtarn.functions.attempts import failed
from gridtarn.functions.columns import truncating_div
from gridtarn.functions.epochs import (
    HOUR_MS,
    epoch_time,
    is_plausible,
    clamp_to_plausible_range,
    utc_literal,
)
from gridtarn.lake import Lake
from gridtarn.models.features import TRAINING_CUTOFF, load_model, save_model
from gridtarn.models.quality import (
    MAX_ITERATIONS,
    TOLERANCE,
    area_under_roc,
    save_quality_metrics,
)
from gridtarn.operators.joins import overlap_join
from gridtarn.sources.inputs import read_input, read_traces
from gridtarn.sources.scratch import materialize
from gridtarn.sources.storage import join

# An hour may have only one attempt, so features also cover windows of these sizes before and after it.
_WINDOW_HOURS = (1, 4, 12, 36)
# Pseudo-count of attempts used to smooth a window's failure rate toward the site's baseline.
_PRIOR_ATTEMPTS = 1.0
_HOUR_MICROS = HOUR_MS * 1_000


def site_hours(traces: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute ``attempts`` and failure rate deviations from baseline (``surprise_*``) per registered site and start hour.

    The windows run over hourly aggregates, so partition size is bounded by the time range.
    """
    hourly_df = (
        traces.filter(
            F.col("status").isNotNull() & is_plausible("startedtimestamp", "ms")
        )
        .groupBy(
            "site",
            truncating_div("startedtimestamp", HOUR_MS).alias("hour"),
            "trace_id",
        )
        .agg(F.bool_or(failed()).alias("failed"))
        .groupBy("site", "hour")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        .join(sites, "site", "left_semi")
    )
    site_window = Window.partitionBy("site")
    baseline_rate = (F.sum("failures").over(site_window) + 1) / (
        F.sum("attempts").over(site_window) + 2
    )

    def excess_failure_rate(window: WindowSpec) -> Column:
        failures, attempts = (
            F.coalesce(F.sum(name).over(window), F.lit(0))
            for name in ("failures", "attempts")
        )
        return (failures + _PRIOR_ATTEMPTS * baseline_rate) / (
            attempts + _PRIOR_ATTEMPTS
        ) - baseline_rate

    frames = [
        (0, 0),
        *((-hours, -1) for hours in _WINDOW_HOURS),
        *((1, hours) for hours in _WINDOW_HOURS),
    ]
    windows = (site_window.orderBy("hour").rangeBetween(*frame) for frame in frames)
    return hourly_df.withColumns(
        {
            f"surprise_{i}": excess_failure_rate(window)
            for i, window in enumerate(windows)
        }
    )


def detect_site_outages(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return a logistic regression ``outage_score`` and the ``announced`` label for each hour from the cutoff on.

    ``announced`` is null during an open-ended outage. The model is trained on hours that end by the cutoff and
    saved as ``models/site_outages``. Outage end times from the cutoff on are masked in training to avoid leakage.
    """
    lake = lake or Lake.scratch(spark)
    hourly_df = materialize(
        site_hours(
            read_traces(spark, data_dir), read_input(spark, data_dir, "grid_sites")
        )
    )
    hourly_df = hourly_df.withColumn(
        "hour_start", epoch_time(F.col("hour") * HOUR_MS, "ms")
    )
    outages_df = read_input(spark, data_dir, "site_downtimes")
    cutoff_ts = utc_literal(cutoff)
    censored_outages_df = outages_df.withColumn(
        "ends_at", F.when(F.col("ends_at") < cutoff_ts, F.col("ends_at"))
    )
    pre_cutoff_df = hourly_df.filter(
        F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= cutoff_ts
    )
    train_df = materialize(
        _with_announced(pre_cutoff_df, censored_outages_df).dropna(subset="announced")
    )
    if train_df.isEmpty():
        raise LakeError(f"there is no hour before {cutoff:%Y-%m-%d} to learn from")

    assembler = VectorAssembler(
        inputCols=[name for name in hourly_df.columns if "surprise" in name],
        outputCol="features",
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=max_iterations, tol=tolerance
    )
    path = join(lake.root, "models", "site_outages")
    labeled_df = train_df.withColumn("label", F.col("announced").cast("double"))
    model = save_model(
        spark, Pipeline(stages=[assembler, estimator]).fit(labeled_df), path
    )

    predictions_df = load_model(path).transform(
        _with_announced(hourly_df.filter(F.col("hour_start") >= cutoff_ts), outages_df)
    )
    score = vector_to_array(F.col("probability"))[1].alias("outage_score")
    scored_df = materialize(
        predictions_df.select("site", "hour_start", "attempts", "announced", score)
    )
    save_quality_metrics(
        lake,
        "site_outages",
        model,
        {"area_under_roc": area_under_roc(scored_df, "outage_score", "announced")},
    )
    return scored_df


def _with_announced(hourly_df: DataFrame, outages_df: DataFrame) -> DataFrame:
    start, end = clamp_to_plausible_range("starts_at", "ends_at")
    intervals_df = outages_df.select(
        "site", start, end, F.col("ends_at").isNotNull()
    ).toDF("site", "since", "until", "ended")
    hour_bounds = F.col("hour") * _HOUR_MICROS, (F.col("hour") + 1) * _HOUR_MICROS
    overlaps_df = overlap_join(
        hourly_df.select("site", "hour"),
        intervals_df,
        "site",
        hour_bounds,
        ("since", "until"),
        7 * 24 * _HOUR_MICROS,
    )
    outage_hours_df = overlaps_df.groupBy("site", "hour").agg(
        F.bool_or("ended").alias("ended")
    )
    announced = F.when(F.col("ended").isNull(), False).when(F.col("ended"), True)
    return (
        hourly_df.join(outage_hours_df, ["site", "hour"], "left")
        .withColumn("announced", announced)
        .drop("ended")
    )
