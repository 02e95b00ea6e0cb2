"""Submission-time features and outcome labels for job models."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.errors import LakeError
from gridtarn.functions.epochs import (
    epoch_micros,
    is_plausible,
    utc_literal,
    utc_micros,
)
from gridtarn.sources.inputs import read_descriptions, read_jobs, read_traces
from gridtarn.sources.publishing import ROOT_PATHS, LiveFolder
from gridtarn.sources.scratch import materialize
from gridtarn.sources.storage import join

TRAINING_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)

# Numeric features are divided by a typical value, which is also used to impute missing values.
_NUMERIC_FEATURE_BASELINES = {
    "input_bytes": 2**30,
    "cores": 1,
    "memory_mb": 4_096,
    "ttl_s": 14_400,
}

# Repeating a feature reduces its effective ridge penalty. Executable and owner drive a job's outcome; sites
# and packages mostly correlate with them, so they should need more samples to gain weight.
_CATEGORICAL_FEATURE_WEIGHTS = {
    "executable": 3,
    "owner_id": 3,
    "site": 1,
    "priority": 1,
}

# Feature hashing needs no vocabulary, so model size stays fixed as owner and package cardinality grows.
_NUM_HASH_FEATURES = 2**14


@dataclass(frozen=True)
class JobHistory:
    """Job features and ``outcome``, split by submission time into training (``earlier``) and test (``later``) sets."""

    earlier: DataFrame
    earlier_count: int
    later: DataFrame


def submission_features(descriptions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return categorical (``traits``) and log-scaled numeric features per job with a description and submission time.

    To avoid leakage, no post-submission data is used: no status, cost, update time or trace.
    """
    deduped_descriptions = (
        descriptions.select("*", "requirements.*")
        .groupBy("job_id")
        .agg(
            *(F.min(name).alias(name) for name in ("executable", "site")),
            *(
                F.max(name).alias(name)
                for name in ("packages", *_NUMERIC_FEATURE_BASELINES)
            ),
        )
    )
    valid_submit_time = F.when(
        is_plausible("job_submit_timestamp", "s"), F.col("job_submit_timestamp")
    )
    deduped_jobs = jobs.groupBy("job_id").agg(
        F.min(valid_submit_time).alias("submitted"),
        *(F.min(name).alias(name) for name in ("owner_id", "priority")),
    )
    categorical_features = F.concat(
        *(
            F.array_repeat(F.concat_ws("=", F.lit(name), name), weight)
            for name, weight in _CATEGORICAL_FEATURE_WEIGHTS.items()
        ),
        F.coalesce("packages", F.array()),
    )
    return deduped_descriptions.join(
        deduped_jobs.filter(F.col("submitted").isNotNull()), "job_id"
    ).select(
        "job_id",
        "submitted",
        categorical_features.alias("traits"),
        *(
            F.coalesce(F.log(F.col(name) / baseline), F.lit(0.0)).alias(f"log_{name}")
            for name, baseline in _NUMERIC_FEATURE_BASELINES.items()
        ),
    )


def job_history(
    spark: SparkSession, data_dir: str, outcome: Column, cutoff: datetime
) -> JobHistory:
    """Join features to ``outcome``, an aggregate over each job's traces. Unlabeled jobs are excluded from training."""
    outcomes_df = (
        read_traces(spark, data_dir).groupBy("job_id").agg(outcome.alias("outcome"))
    )
    features_df = submission_features(
        read_descriptions(spark, data_dir), read_jobs(spark, data_dir)
    )
    jobs_df = materialize(features_df.join(outcomes_df, "job_id", "left"))
    is_test = epoch_micros("submitted", "s") >= utc_micros(utc_literal(cutoff))
    train_df = jobs_df.filter(~is_test & F.col("outcome").isNotNull())
    train_count = train_df.count()
    if train_count == 0:
        raise LakeError(
            f"no job submitted before {cutoff:%Y-%m-%d} has an outcome to learn from"
        )
    return JobHistory(train_df, train_count, jobs_df.filter(is_test))


def train_and_save(
    estimator: Estimator, train_df: DataFrame, path: str
) -> PipelineModel:
    """Fit an estimator on submission features with a ``label`` column, and save the model."""
    stages = [
        HashingTF(
            inputCol="traits", outputCol="trait_slots", numFeatures=_NUM_HASH_FEATURES
        ),
        VectorAssembler(
            inputCols=[
                "trait_slots",
                *(f"log_{name}" for name in _NUMERIC_FEATURE_BASELINES),
            ],
            outputCol="features",
        ),
        estimator,
    ]
    return save_model(
        train_df.sparkSession, Pipeline(stages=stages).fit(train_df), path
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> PipelineModel:
    """Stage the model, replacing the one at ``path`` only after the write completes."""
    LiveFolder(spark, path).publish(
        lambda staging_dir: model.save(join(staging_dir, "model")), replacing=ROOT_PATHS
    )
    return model


def load_model(path: str) -> PipelineModel:
    """Load a saved model. Models from ``train_and_save`` expect the output of ``submission_features``."""
    return PipelineModel.load(join(path, "model"))
