"""Cluster successful attempts by resource usage, to inform queue design and default resource requests."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.functions.attempts import (
    core_seconds,
    has_core_time,
    has_cpu_time,
    succeeded,
)
from gridtarn.sources.inputs import read_traces
from gridtarn.sources.scratch import snapshot

_FEATURES = ("log_wall", "log_memory", "efficiency")


def cluster_resource_profiles(
    spark: SparkSession, data_dir: str, classes: int = 6, seed: int = 0
) -> DataFrame:
    """Return each successful attempt's wall time, memory and CPU efficiency features and its k-means ``profile``.

    Features are scaled to unit variance. Profiles are numbered in ascending order of wall time.
    """
    stddevs = {name: F.stddev_pop(name) for name in _FEATURES}
    attempts = snapshot(
        _resource_usage_features(read_traces(spark, data_dir)), **stddevs
    )
    if attempts.rows == 0:
        return attempts.frame.withColumn("profile", F.lit(0))
    scaled_features = F.array(
        *(F.col(name) / (attempts.metrics[name] or 1.0) for name in _FEATURES)
    )
    features_df = attempts.frame.withColumn(
        "features", array_to_vector(scaled_features)
    )

    model = KMeans(k=classes, seed=seed, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    profile_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        "trace_id", *_FEATURES, profile_ids[F.col("prediction")].alias("profile")
    )


def _resource_usage_features(traces: DataFrame) -> DataFrame:
    valid_df = traces.filter(
        succeeded() & has_core_time() & (F.col("max_rss_mb") > 0) & has_cpu_time()
    )
    max_exprs = (
        F.max(name).alias(name)
        for name in ("cores", "wall_time", "max_rss_mb", "cpu_time")
    )
    return (
        valid_df.groupBy("trace_id")
        .agg(*max_exprs)
        .select(
            "trace_id",
            F.log("wall_time").alias("log_wall"),
            F.log("max_rss_mb").alias("log_memory"),
            F.least(F.col("cpu_time") / core_seconds(), F.lit(1.0)).alias("efficiency"),
        )
    )
