"""Shared vector search helpers: input validation, query blocking and merging of per-shard results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtarn.functions.columns import column
from gridtarn.sources.scratch import Snapshot

HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return ``(vec_id, embedding)`` in double precision, dropping null ids and null or non-finite vectors.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = F.col("embedding")
    vectors_df = df.select(
        column(id_column).cast("bigint").alias("vec_id"),
        column(vector_column).cast("array<double>").alias("embedding"),
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return (
        vectors_df.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy("vec_id")
        .agg(F.min(vector).alias("embedding"))
    )


def block_count(vectors: Snapshot, rows_per_block: int) -> int:
    if rows_per_block < 1:
        raise ValueError("a block must hold at least one row")
    return max(1, -(-vectors.rows // rows_per_block))


def block_by_id(num_blocks: int) -> Column:
    """Assign each vector to a block by hashing only its id, so duplicate vectors do not cause skew."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def explode_blocks(num_blocks: int) -> Column:
    """Replicate each row once per block."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def top_k_hits(hits: DataFrame, k: int, sort_order: Column) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` hits per query, breaking ties by lowest id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(sort_order, "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def as_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    list_arrays = [vectors.combine_chunks() for vectors in columns]
    lengths_by_column = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(lengths.max(initial=1) for lengths in lengths_by_column)
    matrices = [np.zeros((len(vectors), width)) for vectors in list_arrays]
    for matrix, vectors, lengths in zip(
        matrices, list_arrays, lengths_by_column, strict=True
    ):
        matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrices


def hits_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Flatten per-query rows of ids and scores into a ``HITS_SCHEMA`` table. Infinite scores mark empty slots."""
    rows, cols = np.nonzero(np.isfinite(scores))
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[rows, cols],
            "score": scores[rows, cols],
        }
    )
