"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns. ``sf_dir`` is the data directory containing ``documents`` and ``labels``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from gridtarn.llm.jaccard import JaccardJoin
from gridtarn.llm.mixing import mix_sources
from gridtarn.llm.pii import find_personal_data
from gridtarn.llm.quality import keep_good
from gridtarn.llm.queries import packing_manifest, standard_quality_model
from gridtarn.sources.inputs import read_input
from gridtarn.sources.scratch import snapshot

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier. Null text is scored as empty; without labels, all rows are kept."""
    return keep_good(docs, standard_quality_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Rows with no words are kept."""
    return JaccardJoin().deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and update ``n_chars``. No rows are dropped, and null text stays null."""
    return find_personal_data(docs).redacted(
        "n_chars" if "n_chars" in docs.columns else None
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight, preserving ids. Each document appears zero to three times."""
    return mix_sources(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to each document chunk. Upsampled documents are packed once per occurrence."""
    return packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is kept as Parquet in shared storage until the next is written."""
    docs = read_input(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        result = snapshot(stage(spark, docs, sf_dir))
        log.info("the stage %s gave %s rows", name, result.rows)
        if previous:
            previous.discard()
        docs, previous = result.frame, result
    return docs
