"""Queries that run the corpus operators with default settings on the tables in a data directory.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Each query reads its tables in full and
returns a compact summary of the operator's output, with digests in place of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtarn.llm.columns import text_or_empty
from gridtarn.llm.identifiers import RECOGNISERS, format_spans
from gridtarn.llm.jaccard import JaccardJoin
from gridtarn.llm.language_model import train_language_model
from gridtarn.llm.mixing import mix_sources
from gridtarn.llm.neighbours import build_index, search_index
from gridtarn.llm.norm_buckets import top_inner_products
from gridtarn.llm.packing import tokenize_and_split, pack_pieces
from gridtarn.llm.pii import find_personal_data
from gridtarn.llm.quality import QualityModel, fit_quality_model, score_quality
from gridtarn.llm.sharding import assign_shards
from gridtarn.llm.url_filter import UrlFilter
from gridtarn.llm.vectors import select_valid_vectors
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.inputs import read_input
from gridtarn.sources.scratch import materialize

QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo 5, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def standard_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier on the labels outside the test fold."""
    return fit_quality_model(
        documents,
        read_input(spark, data_dir, "labels").filter(~in_fold(QUALITY_TEST_FOLD)),
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each piece's position in the packed 4,096-token sequences and the CRC-32 of its token ids."""
    return pack_pieces(
        tokenize_and_split(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts per known format, a digest of their spans, and all PII spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    spans_df = find_personal_data(read_input(spark, data_dir, "documents")).spans()
    return spans_df.select(
        "doc_id",
        *map(count_spans, RECOGNISERS),
        F.sha2(format_spans(F.col("base_spans")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its component at Jaccard threshold 0.8."""
    return JaccardJoin().components(read_input(spark, data_dir, "documents"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five others by inner product, after quantizing to steps of 1/256."""
    quantized = F.transform("embedding", lambda component: F.floor(256 * component))
    vectors = select_valid_vectors(
        read_input(spark, data_dir, "embeddings")
    ).withColumn("embedding", quantized)
    matches = top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)
    return matches.withColumn("score", F.col("score").try_cast("bigint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained outside the test fold and a unigram baseline."""
    documents = read_input(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_TEST_FOLD)
    model = train_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of each document piece."""
    return packing_manifest(read_input(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = read_input(spark, data_dir, "documents")
    scored = score_quality(
        documents.select("doc_id", "text"),
        standard_quality_model(spark, documents, data_dir),
    )
    return scored.select(
        "doc_id", in_fold(QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling 1, 2, 3 and at most three epochs."""
    usage = mix_sources(read_input(spark, data_dir, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of every 100th vector. Zero vectors are excluded."""
    vectors = read_input(spark, data_dir, "embeddings").filter(
        F.exists("embedding", lambda component: component != 0)
    )
    return search_index(
        materialize(build_index(vectors)),
        vectors.filter(F.col("vec_id") % 100 == 0),
        10,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching default rule and verdict. Pages that match no rule are allowed."""
    url_filter = UrlFilter.of(
        create_metadata_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    return url_filter.judge(read_input(spark, data_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, co-locating duplicates by text hash."""
    text = text_or_empty("text")
    records = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(materialize(records), 8, key="text_hash", size="size").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
