"""Exact top-k inner product search with norm buckets, based on LEMP (Teflioudi, Gemulla and Mykytiuk 2015).

An inner product is the product of two norms and a cosine. Once a query has k results, the k-th best score sets a
cosine threshold for each bucket of vectors with similar norms. If that threshold exceeds 1, the bucket and all
lower-norm buckets are skipped. Otherwise the bucket is pruned by coordinates if the threshold is high or by norm
if it is low, and the remaining candidates are verified.

The same pruning applies across tasks. Shards are range-partitioned by norm. The highest-norm shard is searched
first, and each query is then routed only to the shards that could still improve its results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.llm.shipping import ship_package
from gridtarn.llm.vectors import (
    HITS_SCHEMA,
    as_matrices,
    top_k_hits,
    block_by_id,
    block_count,
    explode_blocks,
    hits_table,
    select_valid_vectors,
)
from gridtarn.operators.joins import lookup_join
from gridtarn.sources.scratch import materialize, snapshot

# A bucket ends where norms drop below this fraction of its maximum norm, subject to these size limits.
_LENGTH_RATIO = 0.9
_LEAST_BUCKET = 32
_LARGEST_BUCKET = 512
_QUERY_BATCH_SIZE = 1024
# Added to cosine bounds so that rounding error never prunes a valid result or a tie.
_PRUNING_TOLERANCE = 1e-6


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    exclude_same_id: bool = True,
    shard_rows: int = 8192,
    query_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the highest inner products, up to ``k`` per query.

    Ties go to the smaller id. Rows are filtered by ``select_valid_vectors``, and vectors with fewer dimensions are
    zero-padded. Scores are doubles, and are exact for integer vectors as long as they stay below 2**53. Each task
    holds about ``shard_rows`` items and ``query_rows`` queries; neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(items.sparkSession)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    valid_queries = snapshot(
        select_valid_vectors(queries, id_column, vector_column).withColumn("norm", norm)
    )
    num_blocks = block_count(valid_queries, query_rows)
    with snapshot(
        select_valid_vectors(items, id_column, vector_column).withColumn("norm", norm)
    ) as valid_items:
        num_shards = block_count(valid_items, shard_rows)
        # Range boundaries are sampled, so snapshot the rows to keep shard ids stable across reads and retries.
        partitioned_df = valid_items.frame.repartitionByRange(
            num_shards, F.desc("norm"), "vec_id"
        )
        sharded_items = snapshot(
            partitioned_df.withColumn("shard", F.spark_partition_id()),
            last=F.max("shard"),
        )

    def search_shard(query_block: pa.Table, shard_items: pa.Table) -> pa.Table:
        query_vectors, item_vectors = as_matrices(
            query_block["embedding"], shard_items["embedding"]
        )
        query_ids = query_block["vec_id"].to_numpy()
        min_scores = query_block["floor"].to_numpy()
        buckets = NormBuckets(shard_items["vec_id"].to_numpy(), item_vectors)
        return hits_table(
            query_ids,
            *buckets.search(
                query_vectors, k, min_scores, query_ids if exclude_same_id else None
            ),
        )

    def search(queries_df: DataFrame, items_df: DataFrame) -> DataFrame:
        query_groups = queries_df.withColumn("block", block_by_id(num_blocks)).groupBy(
            "shard", "block"
        )
        item_groups = items_df.withColumn("block", explode_blocks(num_blocks)).groupBy(
            "shard", "block"
        )
        return query_groups.cogroup(item_groups).applyInArrow(search_shard, HITS_SCHEMA)

    shard = F.col("shard")
    neg_inf = F.lit(float("-inf"))
    initial_queries = valid_queries.frame.withColumns(
        {"shard": F.lit(0), "floor": neg_inf}
    )
    initial_hits = materialize(
        search(initial_queries, sharded_items.frame.filter(shard == 0))
    )
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    min_scores_df = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score
    )
    bounded_queries = valid_queries.frame.join(
        min_scores_df, "vec_id", "left"
    ).withColumn("floor", F.coalesce("floor", neg_inf))

    remaining_items = sharded_items.frame.filter(shard > 0)
    shard_max_norms = snapshot(
        remaining_items.groupBy("shard").agg(F.max("norm").alias("longest"))
    )
    all_shards = explode_blocks((sharded_items.metrics["last"] or 0) + 1)
    query_shard_pairs = lookup_join(
        bounded_queries.withColumn("shard", all_shards), shard_max_norms, ["shard"]
    )
    routed_queries = query_shard_pairs.filter(
        F.col("norm") * F.col("longest") * (1 + _PRUNING_TOLERANCE) >= F.col("floor")
    )
    return top_k_hits(
        initial_hits.union(search(routed_queries, remaining_items)), k, F.desc("score")
    )


@dataclass
class PruningCounts:
    """Counts of query-bucket pairs per pruning method, and of candidate vector pairs left after pruning."""

    by_length: int = 0
    by_coordinates: int = 0
    candidates: int = 0


class NormBuckets:
    """The vectors of one shard, sorted and bucketed by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._norms, self._directions = _norms_and_directions(self._vectors)
        self.counts = PruningCounts()
        self._buckets, start = [], 0
        while start < len(ids):
            num_similar = (
                np.searchsorted(
                    -self._norms, -_LENGTH_RATIO * self._norms[start], "right"
                )
                - start
            )
            self._buckets.append(
                slice(
                    start, start + np.clip(num_similar, _LEAST_BUCKET, _LARGEST_BUCKET)
                )
            )
            start = self._buckets[-1].stop

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores at or above its minimum score. Unused slots score ``-inf``."""
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        norms, directions = _norms_and_directions(queries)
        # A query's focus coordinates are its top 25% by magnitude.
        focus_mask = (
            np.argsort(np.argsort(-np.abs(directions), axis=1), axis=1)
            <= (queries.shape[1] - 1) // 4
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            for bucket in self._buckets:
                thresholds = np.maximum(min_scores[rows], scores[rows, -1])
                can_improve = (
                    norms[rows] * self._norms[bucket.start] * (1 + _PRUNING_TOLERANCE)
                    >= thresholds
                )
                rows = rows[can_improve]
                if not len(rows):
                    break
                candidate_mask = self._prune(
                    bucket,
                    thresholds[can_improve],
                    norms[rows],
                    directions[rows],
                    focus_mask[rows],
                )
                if excluded_ids is not None:
                    candidate_mask &= excluded_ids[rows, None] != self._ids[bucket]
                self._verify(
                    bucket,
                    candidate_mask,
                    queries,
                    rows,
                    thresholds[can_improve],
                    ids,
                    scores,
                )
        return ids, scores

    def _prune(
        self,
        bucket: slice,
        thresholds: np.ndarray,
        norms: np.ndarray,
        directions: np.ndarray,
        focus_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the bucket's query-item pairs whose inner product upper bound meets the threshold."""
        norm_products = norms[:, None] * self._norms[bucket]
        cosine_bounds = np.ones_like(norm_products)
        # Coordinate pruning only helps if the local threshold (score threshold / largest norm product)
        # exceeds the cosine that the query could reach on its non-focus coordinates alone.
        query_residuals = np.linalg.norm(directions * ~focus_mask, axis=1)
        use_coords = thresholds > query_residuals * norm_products[:, 0]
        item_directions = self._directions[bucket]
        item_residuals = np.sqrt(~focus_mask[use_coords] @ np.square(item_directions).T)
        cosine_bounds[use_coords] = (directions * focus_mask)[
            use_coords
        ] @ item_directions.T + query_residuals[use_coords, None] * item_residuals
        self.counts.by_coordinates += int(use_coords.sum())
        self.counts.by_length += int((~use_coords).sum())
        return (
            norm_products * (cosine_bounds + _PRUNING_TOLERANCE) >= thresholds[:, None]
        )

    def _verify(
        self,
        bucket: slice,
        candidate_mask: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
        thresholds: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Compute exact inner products for the candidates and update the top-k ``ids`` and ``scores`` in place."""
        self.counts.candidates += int(candidate_mask.sum())
        query_idx = np.flatnonzero(candidate_mask.any(axis=1))
        item_idx = np.flatnonzero(candidate_mask.any(axis=0))
        products = queries[rows[query_idx]] @ self._vectors[bucket][item_idx].T
        hit_rows, hit_cols = np.nonzero(
            candidate_mask[np.ix_(query_idx, item_idx)]
            & (products >= thresholds[query_idx, None])
        )
        updated_rows = np.unique(rows[query_idx[hit_rows]])
        k = scores.shape[1]
        all_rows = np.concatenate(
            [np.repeat(updated_rows, k), rows[query_idx[hit_rows]]]
        )
        all_ids = np.concatenate(
            [ids[updated_rows].ravel(), self._ids[bucket][item_idx[hit_cols]]]
        )
        all_scores = np.concatenate(
            [scores[updated_rows].ravel(), products[hit_rows, hit_cols]]
        )
        order = np.lexsort((all_ids, -all_scores, all_rows))
        top_k = order[
            np.searchsorted(all_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        ids[updated_rows], scores[updated_rows] = all_ids[top_k], all_scores[top_k]


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]
