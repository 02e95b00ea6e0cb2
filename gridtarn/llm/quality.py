"""Document quality classifier using regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk toward the pooled
covariance and toward a diagonal matrix (Friedman 1989), so a feature that is nearly constant in one class cannot
dominate the prediction. Training only aggregates sums and cross-products of the labelled rows, so it takes one pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.functions.columns import column
from gridtarn.llm.columns import PassthroughColumns, text_or_empty
from gridtarn.llm.ranks import HASH_RANGE, shuffle_hash
from gridtarn.llm.shipping import ship_package
from gridtarn.llm.text_statistics import STATISTICS, text_statistics
from gridtarn.llm.words import text_chunks
from gridtarn.operators.joins import lookup_join
from gridtarn.sources.scratch import Snapshot, snapshot

KEEP_THRESHOLD = 0.3

# Added to every variance so that the density is defined even for features that are constant in training.
_VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_normaliser: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor).T,
            np.log(np.diag(factor)).sum() + len(mean) / 2 * np.log(2 * np.pi),
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((points - self.mean) @ self.whitening).sum(
            axis=1
        )
        return -squared_mahalanobis / 2 - self.log_normaliser


@dataclass(frozen=True)
class QualityModel:
    """Class distributions for bad (label 0) and good (label 1) documents, and the log prior odds of label 1."""

    bad: Gaussian
    good: Gaussian
    log_prior_odds: float

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from ``moments[label]``, the per-class sum of outer products of ``(1, *features)``."""
        counts = moments[:, 0, 0]
        overall_mean, overall_cov = _mean_and_covariance(moments.sum(axis=0))
        class_stats = [
            (
                _mean_and_covariance(class_moments)
                if counts.all()
                else (overall_mean, overall_cov)
            )
            for class_moments in moments
        ]
        pooled_cov = np.average(
            [class_cov for _, class_cov in class_stats], axis=0, weights=counts + 1
        )
        diagonal = np.diag(shrinkage * np.diag(overall_cov) + _VARIANCE_FLOOR)
        bad, good = (
            Gaussian.of(
                mean,
                (1 - shrinkage) * ((1 - pooling) * class_cov + pooling * pooled_cov)
                + diagonal,
            )
            for mean, class_cov in class_stats
        )
        return cls(bad, good, float(np.log((counts[1] + 1) / (counts[0] + 1))))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        log_odds = (
            self.good.log_density(features)
            - self.bad.log_density(features)
            + self.log_prior_odds
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.5,
    shrinkage: float = 0.02,
    max_labels: int | None = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1, using only features of their text.

    ``pooling`` moves each class covariance toward the pooled covariance, and ``shrinkage`` toward the overall
    variances. Rows with a null label or id are ignored, labels are deduplicated, and a document with both labels
    counts in both classes. If either class has no examples, the model predicts the smoothed prior for every text.

    Labels are downsampled to about ``max_labels`` by a hash of their ids. With the default limit they can be
    broadcast, so no text is shuffled. Pass None to use all labels, which may require a shuffle join.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must be between 0 and 1")
    if max_labels is not None and max_labels < 1:
        raise ValueError("max_labels must be at least 1, or None")
    ship_package(documents.sparkSession)
    dim = len(STATISTICS) + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, dim, dim))
        for chunk in text_chunks(batches):
            design_matrix = np.column_stack(
                [np.ones(len(chunk)), text_statistics(chunk["text"])]
            )
            for label in (0, 1):
                class_rows = design_matrix[chunk["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    parsed_labels = labels.select(
        column(id_column).alias("doc_id"),
        column(label_column).try_cast("int").alias("label"),
    )
    texts = documents.select(
        column(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    moments = np.zeros((2, dim, dim))
    with _sample_labels(
        parsed_labels.filter(F.col("label").isin(0, 1)).distinct(), max_labels
    ) as sampled_labels:
        partial_sums = lookup_join(texts, sampled_labels, ["doc_id"]).mapInArrow(
            sum_moments, "cell bigint, value double"
        )
        for flat_idx, value in partial_sums.groupBy("cell").sum("value").collect():
            moments.flat[flat_idx] = value
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = KEEP_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Each row is scored on its full text, without a shuffle. Null text is treated as empty. Existing columns with
    these names are overwritten.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.probability(text_statistics(chunk["text"]))
                        for chunk in chunks
                    ),
                ]
            )
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter on the score and again for the output.
    scored_df = documents.withColumn(
        "score", predict_proba.asNondeterministic()(text_or_empty(text_column))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = KEEP_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as good, preserving the input schema."""
    passthrough = PassthroughColumns(documents)
    scored_df = score_quality(
        passthrough.beside(text=column(text_column)), model, threshold=threshold
    )
    return passthrough.restore(scored_df.filter(F.col("predicted") == 1))


def _sample_labels(labels: DataFrame, max_labels: int | None) -> Snapshot:
    all_labels = snapshot(labels)
    if max_labels is None or all_labels.rows <= max_labels:
        return all_labels
    with all_labels:
        return snapshot(
            all_labels.frame.filter(
                shuffle_hash("doc_id") < HASH_RANGE * max_labels // all_labels.rows
            )
        )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count = max(moments[0, 0], 1)
    mean = moments[0, 1:] / count
    return mean, moments[1:, 1:] / count - np.outer(mean, mean)
