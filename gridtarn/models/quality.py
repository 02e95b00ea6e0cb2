"""Evaluate a model on held-out data and store the metrics alongside it."""

import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.lake import Lake
from gridtarn.sources.frames import create_metadata_df

log = logging.getLogger(__name__)

# Training stops when an iteration improves by less than the tolerance. The cap only guards against non-convergence.
MAX_ITERATIONS = 500
TOLERANCE = 1e-5


def area_under_roc(df: DataFrame, score_column: str, label_column: str) -> float | None:
    """Compute ROC AUC over rows with a non-null score and boolean label, or return None if there are none."""
    labeled_df = df.select(
        score_column, F.col(label_column).cast("double").alias("label")
    ).dropna()
    return (
        None
        if labeled_df.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
            labeled_df
        )
    )


def save_quality_metrics(
    lake: Lake, name: str, model: PipelineModel, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and write them to ``models/<name>_quality``, along with the training iteration count."""
    iterations = model.stages[-1].summary.totalIterations
    max_iterations = model.stages[-1].getMaxIter()
    if iterations >= max_iterations:
        log.warning(
            "the %s model had not converged after %s iterations", name, max_iterations
        )
    metrics = {
        **metrics,
        "iterations": float(iterations),
        "converged": float(iterations < max_iterations),
    }
    log.info("quality of the %s model on later rows: %s", name, metrics)
    metrics_df = create_metadata_df(
        lake.spark, metrics.items(), "measure string, value double"
    )
    lake.table("models", f"{name}_quality").replace(metrics_df)
