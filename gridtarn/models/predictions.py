"""Predict job failure and wall time from submission-time features.

Both models are trained on jobs submitted before a cutoff, saved under ``models/`` in the lake, and evaluated
on later jobs. Evaluation metrics are logged and written to a table alongside the model.
"""

import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.functions.attempts import failed, succeeded
from gridtarn.lake import Lake
from gridtarn.models.features import (
    TRAINING_CUTOFF,
    job_history,
    load_model,
    train_and_save,
)
from gridtarn.models.quality import (
    MAX_ITERATIONS,
    TOLERANCE,
    area_under_roc,
    save_quality_metrics,
)
from gridtarn.sources.storage import join

# Ridge penalties expressed as a number of jobs, so coefficients of rare owners and packages shrink toward zero.
_FAILURE_PRIOR = 100.0
_WALL_TIME_PRIOR = 10.0

_MAX_WALL_TIME = 2**31 - 1


def with_failure_risk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``risk``: the probability that a job has at least one failed attempt."""
    return model.transform(features_df).select(
        *features_df.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def with_predicted_seconds(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped to the range of wall times a trace can store."""
    log_seconds = F.greatest(
        F.least("prediction", F.lit(math.log(_MAX_WALL_TIME))), F.lit(0.0)
    )
    return model.transform(features_df).select(
        *features_df.columns, F.exp(log_seconds).alias("predicted_seconds")
    )


def predict_job_failure(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the logistic regression failure ``risk`` and the ``had_failure`` label for each held-out job."""
    lake = lake or Lake.scratch(spark)
    path = join(lake.root, "models", "job_failure")
    history = job_history(spark, data_dir, F.bool_or(failed()), cutoff)
    label = F.col("outcome").cast("double")
    estimator = LogisticRegression(
        family="binomial", standardization=False, maxIter=max_iterations, tol=tolerance
    )
    estimator.setRegParam(_FAILURE_PRIOR / history.earlier_count)
    model = train_and_save(estimator, history.earlier.withColumn("label", label), path)

    scored_df = with_failure_risk(load_model(path), history.later)
    save_quality_metrics(
        lake,
        "job_failure",
        model,
        {"area_under_roc": area_under_roc(scored_df, "risk", "outcome")},
    )
    return scored_df.select("job_id", F.col("outcome").alias("had_failure"), "risk")


def predict_wall_time(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each held-out job's ``predicted_seconds`` and the ``actual_seconds`` of its longest successful attempt.

    The target is log-transformed because wall times span orders of magnitude and grow as a power of input size.
    """
    lake = lake or Lake.scratch(spark)
    path = join(lake.root, "models", "wall_time")
    max_successful_wall_time = F.max(
        F.when(succeeded() & (F.col("wall_time") > 0), F.col("wall_time"))
    )
    history = job_history(spark, data_dir, max_successful_wall_time, cutoff)
    estimator = LinearRegression(
        standardization=False, maxIter=max_iterations, tol=tolerance
    )
    estimator.setRegParam(_WALL_TIME_PRIOR / history.earlier_count)
    model = train_and_save(
        estimator, history.earlier.withColumn("label", F.log("outcome")), path
    )

    scored_df = with_predicted_seconds(load_model(path), history.later)
    median = history.earlier.agg(F.percentile_approx("outcome", 0.5)).first()[0]
    predictions = {
        "mean_log_error": F.col("predicted_seconds"),
        "mean_log_error_of_median": F.lit(median),
    }
    errors_df = scored_df.agg(
        *(
            F.avg(F.abs(F.log(prediction / F.col("outcome")))).alias(name)
            for name, prediction in predictions.items()
        )
    )
    save_quality_metrics(lake, "wall_time", model, errors_df.first().asDict())
    return scored_df.select(
        "job_id", F.col("outcome").alias("actual_seconds"), "predicted_seconds"
    )
